"""Stored snapshots and rounds: only committed rounds count, nothing is overwritten."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.operators import graph
from tessera.sources.snapshots import RoundStore, path_exists, snapshot


def test_snapshot_round_trip_and_no_overwrite(spark, folder):
    df = spark.range(5).select(F.col("id"), (F.col("id") * 2).alias("twice"))
    path = os.path.join(folder, "snap")
    back = snapshot(df, path)
    assert sorted(map(tuple, back.collect())) == [(k, 2 * k) for k in range(5)]
    assert path_exists(spark, path)
    with pytest.raises(Exception):
        snapshot(df, path)


def test_half_written_round_is_ignored(spark, folder):
    store = RoundStore(spark, folder)
    store.write(0, spark.range(3))
    store.write(1, spark.range(4))
    # A round whose write died before committing: files but no _SUCCESS marker.
    half = os.path.join(folder, "round-000000002-" + "0" * 32)
    os.makedirs(half)
    spark.range(10).write.parquet(os.path.join(folder, "scratch"))
    for name in os.listdir(os.path.join(folder, "scratch")):
        if name.startswith("part-"):
            os.link(os.path.join(folder, "scratch", name), os.path.join(half, name))
    assert sorted(store.finished()) == [0, 1]
    last, table = store.latest()
    assert last == 1 and table.count() == 4
    assert store.latest_before(1)[0] == 0
    assert len(store.all_before(2)) == 2


def test_single_round_helpers(spark):
    vertices = spark.createDataFrame([(0,), (1,), (2,)], "id BIGINT")
    seeded = {r.id: r.distance for r in graph.seed_distances(vertices, source=1).collect()}
    assert seeded == {0: None, 1: 0, 2: None}
    assert [r.id for r in graph.reachable(graph.seed_distances(vertices, source=1)).collect()] == [1]
    row = spark.createDataFrame([(5, [7, None, 3])], "distance BIGINT, candidates ARRAY<BIGINT>").select(
        graph.best_candidate(F.col("distance"), F.col("candidates")).alias("best")
    ).first()
    assert row.best == 3
    edges = spark.createDataFrame([(0, 4, 1), (2, 1, 1)], "src BIGINT, weight BIGINT, dst BIGINT")
    looked_up = sorted(map(tuple, graph.lookup_source_distance(edges, graph.seed_distances(vertices, source=0)).collect()))
    assert looked_up == [(0, 1, 4, 0), (2, 1, 1, None)]
    lists = graph.collect_in_edges(edges)
    attached = graph.attach_in_edges(graph.seed_distances(vertices, source=1), lists).first()
    assert attached.id == 1 and attached.distance == 0 and len(attached.in_edges) == 2
