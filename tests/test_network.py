"""Graph measures against plain restatements on small random graphs."""

import random
from itertools import combinations

import numpy as np

from tessera.operators import network


def _edges(spark, rng, n, m):
    rows = [(rng.randrange(n), rng.randrange(n)) for _ in range(m)]
    return rows, spark.createDataFrame(rows, "src long, dst long")


def test_page_rank_solves_its_equation(spark):
    rows, edges = _edges(spark, random.Random(5), 30, 60)
    n = 33  # three vertices without any link
    links = np.zeros((n, n))
    for src, dst in rows:
        links[dst, src] += 1
    out = links.sum(axis=0)
    follow = np.where(out > 0, links / np.maximum(out, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * follow, np.full(n, 0.15 / n))
    got = {r.id: r.rank for r in network.page_rank(spark, edges, spark.range(n)).collect()}
    assert len(got) == n and abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[v] - want[v]) <= 1e-3 * want[v] for v in range(n))


def test_page_rank_without_links_is_even(spark):
    none = spark.createDataFrame([], "src long, dst long")
    assert [r.rank for r in network.page_rank(spark, none, spark.range(4)).collect()] == [0.25] * 4


def test_component_reach_counts_the_way_from_the_smallest_vertex(spark):
    # A chain 1-2-3-4, a pair joined both ways and a vertex alone.
    edges = spark.createDataFrame([(2, 1), (2, 3), (4, 3), (8, 7), (7, 8)], "src long, dst long")
    found = network.component_reach(spark, edges, spark.createDataFrame([(9,), (1,)], "id long"))
    assert sorted(map(tuple, found.collect())) == [(1, 4, 3, 6), (7, 2, 1, 2), (9, 1, 0, 0)]


def test_ranks_pass_on_gains_only(spark, monkeypatch):
    # Behind the ring of two, ranks grow for ever; on the row of vertices they are soon complete.
    ring, row = [(0, 1), (1, 0)], [(k, k + 1) for k in range(10, 18)]
    stored, write = [], network.RoundStore.write
    monkeypatch.setattr(network.RoundStore, "write", lambda *args: stored.append(write(*args)) or stored[-1])
    edges = spark.createDataFrame(ring + row, "src long, dst long")
    vertices = spark.createDataFrame([(k,) for k in [0, 1, *range(10, 19)]], "id long")
    ranks = {r.id: r["rank"] for r in network.page_rank(spark, edges, vertices).collect()}
    sizes = [table.count() for table in stored]
    assert sizes[:3] == [10, 5, 2] and set(sizes[3:]) == {2}
    own = {0: 1 / 0.15, 1: 1 / 0.15} | {10 + k: (1 - 0.85 ** (k + 1)) / 0.15 for k in range(9)}
    assert all(abs(ranks[k] * sum(own.values()) / x - 1) < 1e-3 for k, x in own.items())


def test_triangles_of_links_with_repeats_loops_and_nulls(spark, folder):
    rng = random.Random(11)
    rows = [(rng.randrange(25), rng.randrange(25)) for _ in range(150)]
    rows += [(0, k) for k in range(40)] + [(k, 0) for k in range(30)] + [(90, 90), (91, None), (None, 0), (None, None)]
    spark.createDataFrame(rows, "src long, dst long").write.parquet(f"{folder}/links")
    near = {v: set() for row in rows for v in row}
    for src, dst in rows:
        if None not in (src, dst) and src != dst:
            near[src].add(dst)
            near[dst].add(src)
    want = {}
    for v, others in near.items():
        closed, possible = sum(b in near[a] for a, b in combinations(others, 2)), len(others) * (len(others) - 1) / 2
        want[v] = (len(others), closed, closed / possible if possible else None)
    found = network.triangle_counts(spark.read.parquet(f"{folder}/links"))
    rows_found = found.collect()
    assert len(rows_found) == len(want) and {r.id: tuple(r)[1:] for r in rows_found} == want
    # One scan for all pairs of neighbours and one for the vertices.
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 2
