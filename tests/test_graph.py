"""Graph jobs: small fixtures, edge cases, resume, and brute-force comparisons."""

import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import graph
from tessera.operators.propagation import NegativeCycleError, prepare_edges
from tessera.sources.snapshots import RoundStore

# The small adjacency list: each line is an id followed by the neighbours it lists.
SMALL_ADJACENCY = [[3, 2, 1], [2, 4, 3], [1, 3, 4, 6], [5, 6], [6, 5, 7, 1], [0, 8, 9], [4, 2, 1], [8, 0], [9, 0],
                   [7, 6]]
# The small weighted graph as src, weight, dst lines.
SMALL_LINKS = [(3, 3, 2), (4, 1, 3), (1, 1, 2), (1, 3, 0), (0, 6, 3), (2, 2, 3), (0, 2, 1), (0, 5, 2)]


def adjacency(spark, lines):
    return spark.createDataFrame([(line[0], line[1:]) for line in lines], "id BIGINT, neighbors ARRAY<BIGINT>")


def links(spark, rows):
    return spark.createDataFrame(rows, "src BIGINT, weight BIGINT, dst BIGINT")


def as_dict(frame, key="id", value="component"):
    return {r[key]: r[value] for r in frame.collect()}


def parity_labels(spark, lines, rounds):
    adj = adjacency(spark, lines)
    return graph.connected_components(spark, graph.adjacency_to_edges(adj), vertices=adj.select("id"),
                                      max_rounds=rounds, symmetrize_edges=False)


def test_small_graph_rounds(spark):
    after_one = as_dict(parity_labels(spark, SMALL_ADJACENCY, 1))
    assert [after_one[v] for v in range(10)] == [0, 1, 2, 1, 1, 5, 1, 6, 0, 0]
    after_five = as_dict(parity_labels(spark, SMALL_ADJACENCY, 5))
    assert [after_five[v] for v in range(10)] == [0, 1, 1, 1, 1, 1, 1, 1, 0, 0]
    sizes = as_dict(graph.count_by_label(parity_labels(spark, SMALL_ADJACENCY, 5)), "component", "size")
    assert sizes == {0: 3, 1: 7}


def test_round_limit_on_a_chain(spark):
    chain = [[k, k + 1] for k in range(7)]
    sizes = as_dict(graph.count_by_label(parity_labels(spark, chain, 5)), "component", "size")
    assert sizes == {0: 6, 1: 1, 2: 1}
    adj = adjacency(spark, chain)
    converged = graph.component_sizes(spark, graph.adjacency_to_edges(adj), vertices=adj.select("id"))
    assert as_dict(converged, "component", "size") == {0: 8}


def test_isolated_and_listed_only_vertices(spark):
    assert as_dict(graph.count_by_label(parity_labels(spark, [[7]], 5)), "component", "size") == {7: 1}
    assert as_dict(graph.count_by_label(parity_labels(spark, [[5, 1]], 5)), "component", "size") == {5: 2}
    adj = adjacency(spark, [[5, 1]])
    default = graph.component_sizes(spark, graph.adjacency_to_edges(adj), vertices=adj.select("id"))
    assert as_dict(default, "component", "size") == {1: 2}


def test_null_neighbours_and_repeats(spark):
    adj = spark.createDataFrame([(1, [2, None, 2]), (1, [3]), (4, [])], "id BIGINT, neighbors ARRAY<BIGINT>")
    edges = sorted(tuple(r) for r in graph.adjacency_to_edges(adj).collect())
    assert edges == [(1, 2), (1, 2), (1, 3)]
    quality = {r.id: (r.kind, r.n_declared, r.n_listed) for r in graph.adjacency_quality(adj).collect()}
    assert quality == {1: ("repeated", 2, 0), 2: ("undeclared", 0, 2), 3: ("undeclared", 0, 1)}


def _distances(spark, rows, **options):
    return as_dict(graph.shortest_paths(spark, links(spark, rows), **options), "id", "distance")


def test_small_weighted_graph(spark):
    for hops, expected in [(1, [0, 2, 5, 6]), (2, [0, 2, 3, 6]), (3, [0, 2, 3, 5]), (None, [0, 2, 3, 5])]:
        got = _distances(spark, SMALL_LINKS, max_hops=hops)
        assert [got[v] for v in range(4)] == expected and 4 not in got


def test_hop_limit_and_cheaper_longer_route(spark):
    chain = [(k, 1, k + 1) for k in range(5)]
    assert 5 not in _distances(spark, chain, max_hops=4)
    assert _distances(spark, chain)[5] == 5
    assert _distances(spark, chain + [(0, 10, 5)], max_hops=4)[5] == 10
    assert _distances(spark, chain + [(0, 10, 5)])[5] == 5


def test_source_without_incoming_edge_and_null_weights(spark):
    assert _distances(spark, [(0, 2, 1)]) == {0: 0, 1: 2}
    assert _distances(spark, [(0, None, 1), (0, 3, 2)]) == {0: 0, 2: 3}


def test_negative_cycle(spark):
    assert _distances(spark, [(0, 1, 1), (1, -2, 0)], max_hops=4) == {0: -2, 1: 0}
    with pytest.raises(NegativeCycleError):
        _distances(spark, [(0, 1, 1), (1, -2, 0)])
    check = graph.negative_cycle_check(spark, links(spark, [(0, 1, 1), (1, -2, 0), (5, -1, 5)])).first()
    assert (check.reachable_negative_cycle, check.n_reached) == (True, 2)
    check = graph.negative_cycle_check(spark, links(spark, [(0, 1, 1), (5, -1, 5)])).first()
    assert (check.reachable_negative_cycle, check.n_reached) == (False, 2)


def _bellman_ford(rows, source=0):
    dist = {source: 0}
    for _ in range(len(rows) + 1):
        changed = False
        for s, w, d in rows:
            if w is not None and s in dist and (d not in dist or dist[s] + w < dist[d]):
                dist[d] = dist[s] + w
                changed = True
        if not changed:
            return dist
    raise AssertionError("negative cycle in generated graph")


def _union_find(edges, vertices):
    parent = {v: v for v in vertices}

    def root(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = root(a), root(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: root(v) for v in vertices}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_graphs_against_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = [(rnd.randrange(40), rnd.choice([None, 0, 1, 2, 5, 9]), rnd.randrange(40)) for _ in range(90)]
    rows += [(0, 7, rnd.randrange(40)) for _ in range(10)]
    # Small broadcast bound and partitions: exercises the salted shuffle path too.
    got = _distances(spark, rows, broadcast_rows=0, partitions=4)
    assert got == _bellman_ford(rows)
    lines = {}
    for s, _, d in rows:
        lines.setdefault(s, [s]).append(d)
    lines[77] = [77]
    adj = adjacency(spark, list(lines.values()))
    labels = graph.connected_components(spark, graph.adjacency_to_edges(adj), vertices=adj.select("id"),
                                        broadcast_rows=0, partitions=4)
    vertices = {v for s, _, d in rows for v in (s, d)} | {77}
    assert as_dict(labels) == _union_find([(s, d) for s, _, d in rows], vertices)


def test_stopped_run_resumes_to_same_result(spark, folder):
    rows = [(k, 1, k + 1) for k in range(12)] + [(0, 30, 12)]
    first = graph.shortest_paths(spark, links(spark, rows), state_folder=folder, stop_after_rounds=3)
    assert first is None
    resumed = as_dict(graph.shortest_paths(spark, links(spark, rows), state_folder=folder), "id", "distance")
    assert resumed == _bellman_ford(rows)


def test_a_stored_round_has_only_the_vertices_that_changed(spark, folder):
    # A long chain, on which one vertex changes in each round.
    rows = [(k, 1, k + 1) for k in range(12)]
    found = as_dict(graph.shortest_paths(spark, links(spark, rows), state_folder=folder), "id", "distance")
    assert found == _bellman_ford(rows)
    rounds = RoundStore(spark, folder).finished()
    assert [spark.read.parquet(rounds[k]).count() for k in sorted(rounds)] == [1] * 13 + [0]


def test_single_round_steps(spark):
    adj = adjacency(spark, SMALL_ADJACENCY)
    seeds = graph.seed_labels(graph.declared_vertices(adj))
    one = as_dict(graph.propagate_labels(graph.adjacency_to_edges(adj), seeds))
    assert [one[v] for v in range(10)] == [0, 1, 2, 1, 1, 5, 1, 6, 0, 0]
    start = spark.createDataFrame([(0, 0)], "id BIGINT, distance BIGINT")
    relaxed = as_dict(graph.relax_edges(links(spark, SMALL_LINKS), start), "id", "distance")
    assert relaxed == {0: 0, 1: 2, 2: 5, 3: 6}
    nested = {r.id: (r.distance, [tuple(e) for e in r.in_edges])
              for r in graph.nested_relaxation_round(links(spark, SMALL_LINKS), start).collect()}
    assert nested[3] == (6, [(0, 6), (2, 2), (4, 1)])
    assert nested[0] == (0, [(1, 3)])


def test_degrees_hops_and_top_components(spark):
    deg = {r.id: (r.out_degree, r.in_degree, r.out_weight)
           for r in graph.vertex_degrees(links(spark, SMALL_LINKS + [(5, None, 5)])).collect()}
    assert deg[0] == (3, 1, 13) and deg[5] == (1, 1, None)
    hops = as_dict(graph.hop_distances(spark, links(spark, SMALL_LINKS)), "id", "hops")
    assert hops == {0: 0, 1: 1, 2: 1, 3: 1}
    sizes = spark.createDataFrame([(c, s) for c, s in [(5, 2), (1, 7), (0, 7), (9, 1)]], "component BIGINT, size BIGINT")
    top = [tuple(r) for r in graph.largest_components(sizes, 3).collect()]
    assert top == [(1, 0, 7), (2, 1, 7), (3, 5, 2)]
    count = graph.component_count(sizes).first()
    assert tuple(count) == (4, 17, 7)


def test_in_edge_lists_sorted_with_null_first(spark):
    rows = [(3, None, 1), (3, 2, 1), (2, 9, 1), (3, 1, 1)]
    lists = graph.collect_in_edges(links(spark, rows)).first()
    assert [tuple(e) for e in lists.in_edges] == [(2, 9), (3, None), (3, 1), (3, 2)]
    assert lists.id == 1


def test_negative_cycle_found_early_by_predecessors(spark):
    # A long chain leads to a three-vertex cycle of weight -1; the bound on
    # rounds alone would need as many rounds as reached vertices.
    chain = [(k, 1, k + 1) for k in range(30)]
    cycle = [(30, 0, 31), (31, 0, 32), (32, -1, 30)]
    tail = [(32, 1, 100 + k) for k in range(200)]
    with pytest.raises(NegativeCycleError, match="round 64:"):
        _distances(spark, chain + cycle + tail)
    # A negative self-loop: caught early by the weight floor.
    with pytest.raises(NegativeCycleError, match="round [1-8]:"):
        _distances(spark, [(0, 1, 1), (1, -1, 1)] + [(1, 1, 10 + k) for k in range(50)])


def test_no_false_cycle_on_a_deep_tree(spark):
    # Parents change often on this graph (many parallel routes of falling cost).
    rows = [(k, 5, k + 1) for k in range(40)] + [(0, 1, k) for k in range(2, 40, 3)] + [(k, 0, k + 2) for k in range(40)]
    assert _distances(spark, rows) == _bellman_ford(rows)


def test_hub_vertex_is_salted_and_exact(spark):
    # Vertex 0 holds most edges: it is a hub for 4 partitions, and with no
    # broadcast allowed its frontier row is copied to every salt bucket.
    rnd = random.Random(5)
    rows = [(0, rnd.randint(1, 9), 1 + k) for k in range(120)]
    rows += [(1 + rnd.randrange(120), rnd.randint(0, 4), 1 + rnd.randrange(120)) for _ in range(40)]
    edges = links(spark, rows).select("src", "dst", F.col("weight").alias("w"))
    cached, hubs, partitions = prepare_edges(edges, "min", 4)
    assert hubs == [0] and partitions == 4
    assert cached.where("src = 0").select("salt").distinct().count() > 1
    cached.unpersist()
    assert _distances(spark, rows, broadcast_rows=0, partitions=4) == _bellman_ford(rows)
    lines = {}
    for s, _, d in rows:
        lines.setdefault(s, [s]).append(d)
    adj = adjacency(spark, list(lines.values()))
    labels = graph.connected_components(spark, graph.adjacency_to_edges(adj), vertices=adj.select("id"),
                                        broadcast_rows=0, partitions=4)
    vertices = {v for s, _, d in rows for v in (s, d)}
    assert as_dict(labels) == _union_find([(s, d) for s, _, d in rows], vertices)


def test_round_plan_never_reshuffles_the_cached_edges(spark):
    from tessera.operators import propagation

    edges = links(spark, SMALL_LINKS).select("src", "dst", F.col("weight").alias("w"))
    cached, hubs, partitions = prepare_edges(edges, "min", 4)
    frontier = spark.createDataFrame([(0, 0)], "id BIGINT, value BIGINT")
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        shuffled = propagation._frontier_offers(frontier, cached, hubs, 10, partitions, broadcast_rows=1)
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan and "InMemoryTableScan" in plan
        # Above the cache scan (below it is how the cache was built) there is
        # one exchange: the frontier's, into the cached edges' partitioning.
        above_cache = plan[: plan.index("InMemoryTableScan")]
        assert above_cache.count("Exchange hashpartitioning") == 1
        broadcast = propagation._frontier_offers(frontier, cached, hubs, 1, partitions, broadcast_rows=1)
        plan = broadcast._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan
        assert "Exchange hashpartitioning" not in plan[: plan.index("InMemoryTableScan")]
        assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, broadcast.collect())) == [
            (1, 2, 0), (2, 5, 0), (3, 6, 0)]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
        cached.unpersist()
