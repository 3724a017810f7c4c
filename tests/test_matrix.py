"""Matrix operators: the recorded small product, edge cases, plans and strategies."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import matrix

SCHEMA = "i BIGINT, j BIGINT, v DOUBLE"

# The small matrices and their recorded product (one i,j,v cell per tuple).
SMALL_M = [(1, 1, -2.0), (0, 0, 5.0), (2, 2, 6.0), (0, 1, -3.0), (3, 2, 7.0), (0, 2, -1.0),
           (1, 0, 3.0), (1, 2, 4.0), (2, 0, 1.0), (3, 0, -4.0), (3, 1, 2.0)]
SMALL_N = [(1, 0, 3.0), (0, 0, 5.0), (1, 2, -2.0), (2, 0, 9.0), (0, 1, -3.0), (0, 2, -1.0),
           (1, 1, 8.0), (2, 1, 4.0)]
SMALL_PRODUCT = [(0, 0, 7.0), (0, 1, -43.0), (0, 2, 1.0), (1, 0, 45.0), (1, 1, -9.0), (1, 2, 1.0),
                 (2, 0, 59.0), (2, 1, 21.0), (2, 2, -1.0), (3, 0, 49.0), (3, 1, 56.0), (3, 2, 0.0)]


def df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def cells(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_small_product_matches_recorded(spark):
    assert cells(matrix.matrix_multiply(df(spark, SMALL_M), df(spark, SMALL_N))) == SMALL_PRODUCT


def test_small_product_stats(spark):
    row = matrix.matrix_product_stats(df(spark, SMALL_M), df(spark, SMALL_N)).first()
    assert (row.n_cells, row.avg_value) == (12, 15.5)


@pytest.mark.parametrize("m,n,expected", [
    ([(0, 0, 1.0), (0, 1, 1.0)], [(0, 0, 2.0), (1, 0, -2.0)], [(0, 0, 0.0)]),
    ([(0, 0, 1.0), (0, 0, 2.0)], [(0, 0, 4.0)], [(0, 0, 12.0)]),
    ([(0, 1, 1.0)], [(2, 0, 1.0)], []),
])
def test_product_edge_cases(spark, m, n, expected):
    assert cells(matrix.matrix_multiply(df(spark, m), df(spark, n))) == expected


def test_empty_product_stats(spark):
    row = matrix.matrix_product_stats(df(spark, [(0, 1, 1.0)]), df(spark, [(2, 0, 1.0)])).first()
    assert (row.n_cells, row.avg_value) == (0, None)


def test_sparse_mean_of_self_product(spark):
    m = df(spark, [(0, 0, 2.0), (1, 1, 4.0)])
    row = matrix.matrix_product_stats(m, m).first()
    assert (row.n_cells, row.avg_value) == (2, 10.0)


def test_null_values_keep_cells(spark):
    # A cell reached only through NULL factors exists with a NULL value.
    m = df(spark, [(0, 0, None), (1, 0, 2.0)])
    n = df(spark, [(0, 5, 3.0)])
    assert cells(matrix.matrix_multiply(m, n)) == [(0, 5, None), (1, 5, 6.0)]


def test_product_matches_dense_numpy(spark):
    rng = np.random.default_rng(7)
    m_rows = [(int(i), int(j), float(rng.integers(-5, 6))) for i, j in rng.integers(0, 12, size=(60, 2))]
    n_rows = [(int(i), int(j), float(rng.integers(-5, 6))) for i, j in rng.integers(0, 12, size=(60, 2))]
    dense_m, dense_n = np.zeros((12, 12)), np.zeros((12, 12))
    has_m, has_n = np.zeros((12, 12), bool), np.zeros((12, 12), bool)
    for i, j, v in m_rows:
        dense_m[i, j] += v
        has_m[i, j] = True
    for i, j, v in n_rows:
        dense_n[i, j] += v
        has_n[i, j] = True
    product = dense_m @ dense_n
    exists = (has_m.astype(int) @ has_n.astype(int)) > 0
    expected = sorted((i, j, float(product[i, j])) for i, j in zip(*np.nonzero(exists)))
    got = cells(matrix.matrix_multiply(df(spark, m_rows), df(spark, n_rows)))
    assert got == expected


def test_strategies_agree(spark):
    m, n = df(spark, SMALL_M), df(spark, SMALL_N)
    assert cells(matrix.matrix_multiply(m, n, broadcast_max_rows=100)) == SMALL_PRODUCT
    assert cells(matrix.matrix_multiply(m, n, strategy="merge")) == SMALL_PRODUCT
    assert cells(matrix.matrix_multiply(m, n, strategy="shuffle_hash")) == SMALL_PRODUCT
    # Salting every index: hot rows spread over four buckets, result unchanged.
    assert cells(matrix.matrix_multiply(m, n, salted_buckets=4, hot_min_products=1)) == SMALL_PRODUCT


def test_broadcast_falls_back_above_bound(spark):
    m, n = df(spark, SMALL_M), df(spark, SMALL_N)
    joined = matrix.join_cells_broadcast(m, n, max_rows=3)
    assert "ResolvedHint" not in joined._jdf.queryExecution().analyzed().toString()
    assert joined.count() == matrix.join_cells(m, n).count() == 29


def test_product_plan_has_partial_sum_and_no_python(spark):
    plan = matrix.matrix_multiply(df(spark, SMALL_M), df(spark, SMALL_N))._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoop" not in plan
    assert "Python" not in plan


def test_union_tagged_and_stats(spark):
    m, n = df(spark, SMALL_M), df(spark, SMALL_N)
    union = matrix.union_tagged(m, n)
    assert union.schema.simpleString() == "struct<tag:smallint,i:bigint,j:bigint,v:double>"
    assert union.groupBy("tag").count().orderBy("tag").collect()[1]["count"] == len(SMALL_N)
    row = matrix.matrix_stats(df(spark, [(0, 0, 1.0), (0, 0, 1.0), (1, 1, None)])).first()
    assert (row.n_cells, row.avg_value) == (3, 1.0)


def test_duplicates_profile_fanout(spark):
    m = df(spark, [(0, 0, 1.0), (0, 0, 1.0), (0, 0, 2.0), (1, 1, None), (1, 1, None), (2, 3, 0.0)])
    dups = cells(matrix.duplicate_coordinates(m))
    assert dups == [(0, 0, 3, 2, 4.0), (1, 1, 2, 0, None)]
    profile = matrix.matrix_profile({"m": m}).first().asDict()
    assert profile == {"matrix": "m", "n_rows": 6, "n_coords": 3, "n_i": 3, "n_j": 3, "min_i": 0, "max_i": 2,
                       "min_j": 0, "max_j": 3, "n_null_v": 2, "n_zero_v": 1}
    fan = cells(matrix.product_join_fanout(df(spark, SMALL_M), df(spark, SMALL_N)))
    assert sum(r[3] for r in fan) == matrix.partial_products(df(spark, SMALL_M), df(spark, SMALL_N)).count()


def test_flatten_key_and_sort(spark):
    grouped = df(spark, SMALL_PRODUCT).select(F.struct("i", "j").alias("key"), "v")
    assert matrix.flatten_key(grouped).columns == ["i", "j", "v"]
    ordered = [tuple(r) for r in matrix.sort_cells(df(spark, list(reversed(SMALL_PRODUCT)))).collect()]
    assert ordered == SMALL_PRODUCT


def test_approx_quantiles_are_actual_values(spark):
    values = [(0, k, float(k)) for k in range(1, 1001)]
    row = matrix.approx_value_quantiles(df(spark, values), {"p01": 0.01, "p50": 0.5, "p99": 0.99}).first()
    assert abs(row.p01 - 10) <= 10 and abs(row.p50 - 500) <= 10 and abs(row.p99 - 990) <= 10


def test_hot_index_salting_keeps_the_product(spark):
    # Index 0 holds most rows of both operands (a hot shared index).
    m_rows = [(i, 0, float(i % 7 - 3)) for i in range(60)] + [(i, 1 + i % 5, 1.0) for i in range(20)]
    n_rows = [(0, j, float(j % 5 - 2)) for j in range(60)] + [(1 + j % 5, j, 2.0) for j in range(20)]
    m, n = df(spark, m_rows), df(spark, n_rows)
    hot = [r.k for r in matrix.hot_indices(m, n, min_products=1, max_keys=2).collect()]
    assert hot == [0]
    plain = cells(matrix.matrix_multiply(m, n))
    salted = cells(matrix.matrix_multiply(m, n, salted_buckets=8, hot_min_products=100))
    assert salted == plain
    assert matrix.partial_products(m, n, salted_buckets=8, hot_min_products=100).count() == \
        matrix.partial_products(m, n).count()


def test_join_partitions_from_measured_fanout(spark):
    m, n = df(spark, SMALL_M), df(spark, SMALL_N)
    assert matrix.suggest_join_partitions(m, n, products_per_partition=10) == 3
    product = matrix.matrix_multiply(m, n, join_partitions=3)
    assert cells(product) == SMALL_PRODUCT
    plan = product._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 2 and "], 3" in plan


def test_repeated_copies_are_merged_before_the_join(spark):
    # One coordinate stored 200 times in each operand: 40,000 pairs unmerged.
    m = df(spark, [(0, 0, 1.0)] * 200 + [(1, 0, None), (1, 1, 2.0)])
    n = df(spark, [(0, 5, 3.0)] * 200 + [(1, 5, None)])
    merged = cells(matrix.matrix_multiply(m, n))
    unmerged = cells(matrix.matrix_multiply(m, n, merge_repeats=False))
    assert merged == unmerged == [(0, 5, 120000.0), (1, 5, None)]
    assert matrix.partial_products(m, n).count() == 200 * 200 + 200 + 1
