"""Components by day against a separate components run for every day."""

import datetime as dt
import random
from pathlib import Path

import pyarrow.parquet as pq

from tessera.operators import graph, growth
from tessera.operators.growth import component_growth, labels_by_day

EDGES, VERTICES = "a long, b long, day date", "id long, day date"


def day(k):
    return dt.date(2026, 1, 1) + dt.timedelta(days=k)


def test_every_day_equals_its_own_run(spark):
    draw = random.Random(1)
    edges = [(draw.randrange(90), draw.randrange(90), day(draw.randrange(5))) for _ in range(95)]
    edges += [(k, k + 1, day(draw.randrange(5))) for k in range(200, 240)]
    vertices = [(v, d) for a, b, d in edges for v in (a, b)] + [(500, day(6)), (500, day(2))]
    e, v = spark.createDataFrame(edges, EDGES), spark.createDataFrame(vertices, VERTICES)
    found = {r.day: tuple(r)[1:] for r in component_growth(spark, e, v).collect()}
    assert set(found) == {d for _, d in vertices}
    for d in found:
        run = graph.connected_components(
            spark, e.where(e.day <= d).selectExpr("a AS src", "b AS dst"), v.where(v.day <= d).select("id"))
        sizes = [r["count"] for r in run.groupBy("component").count().collect()]
        assert found[d] == (sum(sizes), len(sizes), max(sizes))


def test_labels_change_when_a_smaller_id_is_met(spark):
    edges = [(3, 2, day(1)), (2, 1, day(4)), (1, 3, day(5)), (3, 2, day(3))]
    vertices = [(v, day(0)) for v in (1, 2, 3)]
    found = labels_by_day(spark, spark.createDataFrame(edges, EDGES), spark.createDataFrame(vertices, VERTICES))
    assert {tuple(r) for r in found.collect()} == {
        (1, day(0), 1), (2, day(0), 2), (2, day(4), 1), (3, day(0), 3), (3, day(1), 2), (3, day(4), 1)}


def test_stored_tables_stay_small(spark, folder, monkeypatch):
    # Met in this order, every vertex of the chain changes its label day by day.
    chain = [(k, k + 1, day(60 - k)) for k in range(60)]
    vertices = [(k, day(0)) for k in range(61)]
    monkeypatch.setattr(growth, "scratch_folder", lambda spark, purpose: f"{folder}/{purpose}")
    found = labels_by_day(spark, spark.createDataFrame(chain, EDGES), spark.createDataFrame(vertices, VERTICES)).collect()
    expected = {(k, day(0), k) for k in range(61)} | {(k, day(60 - low), low) for k in range(1, 61) for low in range(k)}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    stored = sum(pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet"))
    assert 0 < stored < len(expected)


def test_no_lines(spark):
    assert component_growth(spark, spark.createDataFrame([], EDGES), spark.createDataFrame([], VERTICES)).count() == 0
