"""Column weights against solving the dense system with NumPy."""

import numpy as np
import pytest

from tessera.operators import regression
from tessera.operators.regression import fit_column_weights
from tessera.plans import folder_queries


def dense_weights(cells, target, penalty=0.1):
    """Weights, column lengths and the target's length."""
    rows, columns = (sorted({c[k] for c in cells}) for k in (0, 1))
    a = np.zeros((len(rows), len(columns)))
    at = [{x: k for k, x in enumerate(ids)} for ids in (rows, columns)]
    for i, j, v in cells:
        a[at[0][i], at[1][j]] += v or 0
    y = np.array([target.get(i, 0.0) for i in rows])
    lengths = np.sqrt((a * a).sum(0))
    kept = lengths >= 1e-9
    a, lengths = a[:, kept], lengths[kept]
    weights = np.linalg.solve(a.T @ a + penalty * np.diag(lengths**2), a.T @ y)
    return dict(zip(np.array(columns)[kept].tolist(), zip(weights, lengths))), np.sqrt(y @ y)


def check(found, cells, target):
    expected, y_length = dense_weights(cells, target)
    rows = found.collect()
    assert len(rows) == len(expected) and {r.j for r in rows} == set(expected)
    for r in rows:
        weight, length = expected[r.j]
        assert abs(r.weight - weight) * length <= 0.01 * y_length + 1e-12


@pytest.mark.parametrize("scale", [1.0, 1000.0])
def test_random_matrix(spark, scale):
    draw = np.random.default_rng(5)
    cells = [(int(i), int(j), float(v)) for i, j, v in zip(
        draw.integers(0, 40, 300), draw.integers(0, 25, 300), draw.normal(size=300) * scale)]
    cells += [(0, 99, None), (1, 98, 2.0), (1, 98, -2.0), (50, 3, 1.0)]  # two columns of zeros, a row without a target
    target = {i: float(v) for i, v in enumerate(draw.normal(size=45))}
    found = fit_column_weights(spark, spark.createDataFrame(cells, "i long, j long, v double"),
                               spark.createDataFrame(list(target.items()), "i long, y double"))
    check(found, cells, target)


def test_no_cells_and_no_target(spark):
    m = spark.createDataFrame([(0, 1, 2.0)], "i long, j long, v double")
    none = spark.createDataFrame([], "i long, y double")
    assert [tuple(r) for r in fit_column_weights(spark, m, none).collect()] == [(1, 0.0)]
    assert fit_column_weights(spark, m.limit(0), none).count() == 0


def test_whole_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    cells = [tuple(r) for r in spark.read.parquet(f"{folder}/m_cells.parquet").select("i", "j", "v").collect()]
    target = {}
    for r in spark.read.parquet(f"{folder}/n_cells.parquet").where("j = 0 AND v IS NOT NULL").collect():
        target[r.i] = target.get(r.i, 0.0) + r.v
    found = folder_queries.fit_column_weights(spark, folder)
    assert found.dtypes == [("j", "bigint"), ("weight", "double")]
    check(found, cells, target)


def test_rows_of_very_different_weight_take_few_steps(spark, monkeypatch):
    """A few rows that hold most cells must not slow the solution down."""
    draw = np.random.default_rng(8)
    rows = np.minimum(draw.zipf(1.3, 4000), 900) - 1
    cells = [(int(i), int(j), float(v)) for i, j, v in zip(rows, draw.integers(0, 800, 4000), draw.normal(size=4000))]
    target = {i: float(v) for i, v in enumerate(draw.normal(size=900))}
    steps = []
    stored = regression.snapshot
    monkeypatch.setattr(regression, "snapshot", lambda df, path: steps.append(path) or stored(df, path))
    found = fit_column_weights(spark, spark.createDataFrame(cells, "i long, j long, v double"),
                               spark.createDataFrame(list(target.items()), "i long, y double"))
    check(found, cells, {i: y for i, y in target.items() if i in set(rows.tolist())})
    assert len(steps) <= 30
