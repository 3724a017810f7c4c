"""Strong components against a plain search, on random directed graphs."""

import random

import pytest

from tessera.operators.strong_components import strongly_connected_components


def plain_components(vertices, edges):
    out = {v: {v} for v in vertices}
    for a, b in edges:
        out[a].add(b)
    reach = {}
    for v in vertices:
        seen, todo = {v}, [v]
        while todo:
            new = out[todo.pop()] - seen
            seen |= new
            todo += new
        reach[v] = seen
    return {v: min(w for w in reach[v] if v in reach[w]) for v in vertices}


@pytest.mark.parametrize("n,m,seed", [(70, 85, 1), (25, 200, 3)])
def test_random_graphs(spark, n, m, seed):
    draw = random.Random(seed)
    ids = draw.sample(range(-1000, 10**15), n)
    edges = [(draw.choice(ids), draw.choice(ids)) for _ in range(m)]
    circle = ids[:7]
    edges += [*zip(circle, circle[1:] + circle[:1]), edges[0], (ids[0], ids[0])]
    alone = 5_000_000_000
    found = strongly_connected_components(
        spark, spark.createDataFrame(edges, "src long, dst long"), spark.createDataFrame([(alone,)], "id long"))
    rows = {r.id: r.component for r in found.collect()}
    used = {v for e in edges for v in e} | {alone}
    assert rows == plain_components(used, edges)


def test_graphs_without_circles_or_edges(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(20)], "src long, dst long")
    assert all(r.id == r.component for r in strongly_connected_components(spark, chain).collect())
    assert strongly_connected_components(spark, chain.limit(0)).count() == 0
