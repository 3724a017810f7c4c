"""Spanning forests against adding one pair after the other, on random graphs."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tessera.operators import spanning_forest
from tessera.operators.spanning_forest import minimum_spanning_forest
from tessera.plans import folder_queries

SCHEMA = "src long, dst long, weight long"


def plain_forest(links):
    least = {}
    for a, b, w in links:
        if w is not None and a != b:
            pair = min(a, b), max(a, b)
            least[pair] = min(w, least.get(pair, w))
    above = {}

    def root(v):
        while v in above:
            v = above[v]
        return v

    forest = set()
    for w, a, b in sorted((w, *pair) for pair, w in least.items()):
        one, other = root(a), root(b)
        if one != other:
            above[one] = other
            forest.add((a, b, w))
    return forest


@pytest.mark.parametrize("n,m,weights,seed", [(60, 55, 9, 1), (40, 300, 2, 2)])
def test_random_graphs(spark, n, m, weights, seed):
    draw = random.Random(seed)
    ids = draw.sample(range(-1000, 10**15), n)
    links = [(draw.choice(ids), draw.choice(ids), draw.randint(-weights, weights)) for _ in range(m)]
    links += [links[0], (ids[0], ids[1], None), (ids[2], ids[2], -5)]
    found = minimum_spanning_forest(spark, spark.createDataFrame(links, SCHEMA)).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_forest(links)


@pytest.mark.parametrize("weights", [10**6, 3])
def test_heavy_pairs_are_stored_once(spark, folder, monkeypatch, weights):
    draw = random.Random(3)
    links = [(a, b, draw.randint(0, weights)) for a in range(70) for b in range(a)]
    monkeypatch.setattr(spanning_forest, "FEW_PAIRS", 100, raising=False)
    monkeypatch.setattr(spanning_forest, "scratch_folder", lambda spark, purpose: f"{folder}/{purpose}")
    found = minimum_spanning_forest(spark, spark.createDataFrame(links, SCHEMA)).collect()
    assert len(found) == 69 and {tuple(r) for r in found} == plain_forest(links)
    stored = sum(pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet"))
    assert 0 < stored < 2 * len(links)


def test_long_chain_and_no_links(spark):
    # Each vertex's cheapest pair leads to the next one, so pointers run through the whole chain.
    chain = [(k, k + 1, -k) for k in range(50)]
    found = minimum_spanning_forest(spark, spark.createDataFrame(chain, SCHEMA))
    assert {tuple(r) for r in found.collect()} == set(chain)
    assert minimum_spanning_forest(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_whole_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    links = spark.read.parquet(f"{folder}/links.parquet").select("src", "dst", "weight").collect()
    found = folder_queries.minimum_spanning_forest(spark, folder)
    assert found.dtypes == [("a", "bigint"), ("b", "bigint"), ("weight", "bigint")]
    assert {tuple(r) for r in found.collect()} == plain_forest(links)
