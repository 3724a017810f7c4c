"""Components by contraction, on random graphs, long chains and one giant component with a hub."""

import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.contraction import contracted_components, contraction_levels
from tessera.operators.graph import connected_components
from tessera.sources.snapshots import RoundStore


def plain_components(edges, vertices):
    near = {v: set() for v in vertices}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        waiting = [start]
        while waiting:
            v = waiting.pop()
            if v not in found:
                found[v] = start
                waiting += near[v]
    return found


@pytest.mark.parametrize("n,m,seed", [(80, 50, 1), (60, 200, 2)])
def test_random_graphs(spark, n, m, seed):
    draw = random.Random(seed)
    ids = draw.sample(range(-(10**15), 10**15), n)
    edges = [(draw.choice(ids), draw.choice(ids)) for _ in range(m)]
    edges += [edges[0], edges[0][::-1], (ids[3], ids[3])]
    found = contracted_components(
        spark, spark.createDataFrame(edges, "src long, dst long"), spark.createDataFrame([(v,) for v in ids * 2], "id long"))
    rows = found.collect()
    assert {r.id: r.component for r in rows} == plain_components(edges, ids) and len(rows) == n


def test_no_edges(spark):
    none = spark.createDataFrame([], "src long, dst long")
    assert contracted_components(spark, none).count() == 0
    assert {tuple(r) for r in contracted_components(spark, none, spark.range(3)).collect()} == {(0, 0), (1, 1), (2, 2)}


def test_a_giant_component_shrinks_fast_and_has_no_common_key(spark, folder):
    # A chain through all vertices, and a hub with 100 neighbours.
    chain = spark.range(5000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    hub = spark.range(100).select(F.lit(0).cast("long").alias("src"), (F.col("id") * 50).alias("dst"))
    levels = contraction_levels(chain.unionByName(hub), None, f"{folder}/levels")
    sizes = [level.count() for level in levels]
    assert sizes[0] == 5001 and sizes[-1] == 1 and len(sizes) <= 12
    assert all(after < before for before, after in zip(sizes, sizes[1:]))
    # Labels are looked up by the vertex joined: as many rows a key as a vertex has others near it, not a component.
    assert levels[0].groupBy("head").count().agg(F.max("count")).first()[0] <= 500


def test_a_stopped_run_resumes_from_its_stored_rounds(spark, folder):
    chain = spark.range(3000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert connected_components(spark, chain, state_folder=folder, stop_after_rounds=2) is None
    stored = RoundStore(spark, folder, prefix="level").finished()
    assert sorted(stored) == [0, 1]
    assert {r.component for r in connected_components(spark, chain, state_folder=folder).collect()} == {0}
    after = RoundStore(spark, folder, prefix="level").finished()
    assert stored.items() <= after.items()
    # Each round stores what is left of the graph and not every vertex again.
    assert sum(spark.read.parquet(level).count() for level in after.values()) < 3 * 3001
    with pytest.raises(ValueError, match="another run"):
        connected_components(spark, chain.limit(5), state_folder=folder)
