"""Graph operators over adjacency lists and weighted edge tables.

Tables:

* Adjacency ``(id, neighbors ARRAY<BIGINT>)``: one row per declared vertex
  line; an id may be declared on several lines, all of which count.
* Edges ``(src, dst)``: one row per listed neighbour.
* Weighted edges ``(src, weight, dst)``: one row per edge line.
* Labels ``(id, component)``, Distances ``(id, distance)``, Sizes
  ``(component, size)``.

The iterative jobs run on ``propagate_minimum`` (see ``propagation``); the
single-round steps below are the same operations, exposed for users who need
one round or want to inspect it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.contraction import contracted_components
from tessera.operators.propagation import NegativeCycleError, propagate_minimum

__all__ = [
    "NegativeCycleError",
    "adjacency_quality",
    "adjacency_to_edges",
    "attach_in_edges",
    "best_candidate",
    "collect_in_edges",
    "component_count",
    "component_sizes",
    "connected_components",
    "count_by_label",
    "hop_distances",
    "largest_components",
    "lookup_source_distance",
    "min_label",
    "negative_cycle_check",
    "neighbor_labels",
    "nested_relaxation_round",
    "propagate_labels",
    "reachable",
    "relax_edges",
    "seed_distances",
    "seed_labels",
    "shortest_paths",
    "sort_vertices",
    "union_label_offers",
    "vertex_degrees",
    "weakly_connected_components",
]


# ---------------------------------------------------------------- edges and seeds


def adjacency_to_edges(adjacency: DataFrame) -> DataFrame:
    """One directed ``(src, dst)`` row per non-null listed neighbour, repeats kept."""
    exploded = adjacency.select(F.col("id").alias("src"), F.explode("neighbors").alias("dst"))
    return exploded.where(F.col("dst").isNotNull())


def declared_vertices(adjacency: DataFrame) -> DataFrame:
    """Distinct declared ids ``(id)``."""
    return adjacency.select("id").distinct()


def all_vertices(edges: DataFrame, extra: DataFrame | None = None) -> DataFrame:
    """Distinct ids among edge endpoints and an optional ``(id)`` table."""
    ids = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    if extra is not None:
        ids = ids.unionByName(extra.select("id"))
    return ids.distinct()


def symmetrize(edges: DataFrame) -> DataFrame:
    """Both directions of every edge."""
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def seed_labels(vertices: DataFrame) -> DataFrame:
    """Each vertex labelled with its own id."""
    return vertices.select("id", F.col("id").alias("component"))


def seed_distances(vertices: DataFrame, source: int = 0) -> DataFrame:
    """0 for the source, NULL (unreached) for every other vertex."""
    return vertices.select("id", F.when(F.col("id") == source, F.lit(0).cast("bigint")).alias("distance"))


# ---------------------------------------------------------------- one round, step by step


def neighbor_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Each vertex's label offered to every neighbour it lists."""
    return edges.join(labels.withColumnRenamed("id", "src"), "src").select(
        F.col("dst").alias("id"), "component"
    )


def union_label_offers(labels: DataFrame, offers: DataFrame) -> DataFrame:
    """A vertex's own label competing with the labels offered to it."""
    return labels.select("id", "component").unionByName(offers.select("id", "component"))


def min_label(offers: DataFrame) -> DataFrame:
    """Smallest label per vertex."""
    return offers.groupBy("id").agg(F.min("component").alias("component"))


def propagate_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """One synchronous round of smallest-label spreading along the edges."""
    return min_label(union_label_offers(labels, neighbor_labels(edges, labels)))


def lookup_source_distance(edges: DataFrame, distances: DataFrame) -> DataFrame:
    """Each edge with its source's distance, NULL when the source is unreached."""
    d = distances.select(F.col("id").alias("src"), "distance")
    return edges.join(d, "src", "left").select("src", "dst", "weight", "distance")


def candidate_distance() -> F.Column:
    """Upstream distance plus edge weight; NULL stays NULL."""
    return F.col("distance") + F.col("weight")


def relax_edges(edges: DataFrame, distances: DataFrame) -> DataFrame:
    """One synchronous relaxation of every edge with a non-null weight."""
    usable = edges.where(F.col("weight").isNotNull())
    offers = lookup_source_distance(usable, distances).where(F.col("distance").isNotNull()).select(
        F.col("dst").alias("id"), candidate_distance().alias("distance")
    )
    both = distances.select("id", "distance").unionByName(offers)
    return both.groupBy("id").agg(F.min("distance").alias("distance"))


def reachable(distances: DataFrame) -> DataFrame:
    """Only vertices with a distance."""
    return distances.where(F.col("distance").isNotNull())


def sort_vertices(df: DataFrame, key: str = "id") -> DataFrame:
    """Rows in ascending numeric order of ``key``."""
    return df.orderBy(key)


# ---------------------------------------------------------------- nested incoming-edge lists


def collect_in_edges(edges: DataFrame) -> DataFrame:
    """One row per destination with its sorted ``(src, weight)`` list, repeats kept.

    The nested form puts a vertex's whole in-list in one row, so it suits
    inspection and export; the iterative jobs use the flat edge table.
    """
    return edges.groupBy(F.col("dst").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("src", "weight"))).alias("in_edges")
    )


def attach_in_edges(distances: DataFrame, in_edges: DataFrame) -> DataFrame:
    """Each vertex's distance next to its incoming-edge list (one-to-one)."""
    return in_edges.join(distances.select("id", "distance"), "id", "left").select("id", "distance", "in_edges")


def best_candidate(current: F.Column, candidates: F.Column) -> F.Column:
    """The least of a current distance and an array of candidate distances (NULLs skipped)."""
    usable = F.filter(candidates, lambda c: c.isNotNull())
    return F.least(current, F.array_min(usable))


def nested_relaxation_round(edges: DataFrame, distances: DataFrame) -> DataFrame:
    """One relaxation on incoming-edge lists: ``(id, distance, in_edges)``.

    For each destination, candidates are the source distance plus weight over
    its incoming edges with a reached source and a non-null weight; the best
    is kept if it beats the current distance.  Candidates are looked up and
    reduced by a flat join and a partial-then-final minimum on the edge table,
    so a vertex with a huge in-list is not processed in one task; the lists
    are attached at the end.
    """
    best = (
        lookup_source_distance(edges.where(F.col("weight").isNotNull()), distances)
        .where(F.col("distance").isNotNull())
        .groupBy(F.col("dst").alias("id"))
        .agg(F.min(candidate_distance()).alias("best"))
    )
    lists = attach_in_edges(distances, collect_in_edges(edges))
    return lists.join(best, "id", "left").select(
        "id", best_candidate(F.col("distance"), F.array("best")).alias("distance"), "in_edges"
    )


# ---------------------------------------------------------------- whole iterative jobs


def _label_edges(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst", F.lit(0).cast("bigint").alias("w"))


def spread_labels(spark: SparkSession, edges: DataFrame, seeds: DataFrame, max_rounds: int | None = None,
                  state_folder: str | None = None, **options) -> DataFrame:
    """Each vertex takes the smallest seed label reaching it along directed edges.

    ``seeds`` is ``(id, component)``.  With ``max_rounds`` only walks of that
    many edges count; otherwise the run continues until no label changes.
    Vertices no seed reaches have no row.  Returns None if the run was told
    to stop early (``stop_after_rounds``); a call with the same
    ``state_folder`` resumes it.
    """
    out = propagate_minimum(
        spark, _label_edges(edges), seeds.select("id", F.col("component").alias("value")),
        combine="any", max_rounds=max_rounds, state_folder=state_folder, **options,
    )
    return None if out is None else out.select("id", F.col("value").alias("component"))


def connected_components(spark: SparkSession, edges: DataFrame, vertices: DataFrame | None = None,
                         max_rounds: int | None = None, symmetrize_edges: bool = True,
                         state_folder: str | None = None, **options) -> DataFrame:
    """Label vertices by the smallest seed id that reaches them.

    Defaults: edges count both ways and every vertex (edge endpoints plus the
    optional ``vertices``) is a seed, run to convergence, giving each vertex
    the smallest id of its connected component.  This is done by contracting the
    graph (see ``contraction``), and stored rounds are levels of the contraction.
    A run with other ``options`` spreads labels round by round instead.

    Reference-parity options: ``symmetrize_edges=False`` with ``vertices`` set
    to the declared ids (which then are the only seeds) and ``max_rounds=5``.
    """
    if symmetrize_edges and max_rounds is None and not options.keys() - {"stop_after_rounds"}:
        return contracted_components(spark, edges, vertices, state_folder, **options)
    if symmetrize_edges:
        used = symmetrize(edges)
        # Both directions are present, so every endpoint appears as a source.
        ids = used.select(F.col("src").alias("id"))
        if vertices is not None:
            ids = ids.unionByName(vertices.select("id"))
        seeds = seed_labels(ids.distinct())
    else:
        used = edges
        seeds = seed_labels(vertices if vertices is not None else all_vertices(edges))
    return spread_labels(spark, used, seeds, max_rounds=max_rounds, state_folder=state_folder, **options)


def weakly_connected_components(spark: SparkSession, links: DataFrame, **options) -> DataFrame:
    """Components of a weighted directed graph with weights and direction ignored."""
    return connected_components(spark, links.select("src", "dst"), **options)


def count_by_label(labels: DataFrame) -> DataFrame:
    """Vertices per label: ``(component, size)``."""
    return labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))


def component_sizes(spark: SparkSession, edges: DataFrame, **options) -> DataFrame:
    """Sizes of the components found by ``connected_components`` with the same options."""
    return count_by_label(connected_components(spark, edges, **options))


def component_count(sizes: DataFrame) -> DataFrame:
    """``(n_components, n_vertices, largest)`` from a sizes table."""
    return sizes.agg(
        F.count(F.lit(1)).alias("n_components"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("n_vertices"),
        F.coalesce(F.max("size"), F.lit(0)).cast("bigint").alias("largest"),
    )


def largest_components(sizes: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` biggest components, ties to the smaller label, ranked from 1.

    The limit runs before the ranking window, so only ``top`` rows reach the
    single-partition window.
    """
    best = sizes.orderBy(F.col("size").desc(), F.col("component").asc()).limit(top)
    order = Window.orderBy(F.col("size").desc(), F.col("component").asc())
    return best.select(F.row_number().over(order).alias("rank"), "component", "size")


def _weighted(links: DataFrame) -> DataFrame:
    return links.where(F.col("weight").isNotNull()).select("src", "dst", F.col("weight").alias("w"))


def shortest_paths(spark: SparkSession, links: DataFrame, source: int = 0, max_hops: int | None = None,
                   state_folder: str | None = None, **options) -> DataFrame:
    """Least total weight from ``source`` over directed walks (Bellman-Ford).

    Edges with a NULL weight are ignored; parallel edges keep their least
    weight.  With ``max_hops`` only walks of at most that many edges count and
    negative cycles are harmless; without it the run continues to convergence
    and raises ``NegativeCycleError`` if a negative cycle is reachable.  The
    source is always reached at 0.  Unreached vertices have no row.
    """
    start = spark.range(1).select(F.lit(source).cast("bigint").alias("id"), F.lit(0).cast("bigint").alias("value"))
    out = propagate_minimum(
        spark, _weighted(links), start, combine="min", max_rounds=max_hops,
        state_folder=state_folder, detect_negative_cycles=max_hops is None, **options,
    )
    return None if out is None else out.select("id", F.col("value").alias("distance"))


def hop_distances(spark: SparkSession, links: DataFrame, source: int = 0, **options) -> DataFrame:
    """Fewest edges from ``source`` to each reachable vertex (breadth-first)."""
    start = spark.range(1).select(F.lit(source).cast("bigint").alias("id"), F.lit(0).cast("bigint").alias("value"))
    edges = links.select("src", "dst", F.lit(1).cast("bigint").alias("w"))
    out = propagate_minimum(spark, edges, start, combine="any", **options)
    return None if out is None else out.select("id", F.col("value").cast("int").alias("hops"))


def negative_cycle_check(spark: SparkSession, links: DataFrame, source: int = 0, **options) -> DataFrame:
    """``(reachable_negative_cycle, n_reached)`` for the graph's non-null-weight edges."""
    usable = links.where(F.col("weight").isNotNull())
    try:
        # Without a negative cycle the distances cover exactly the reachable vertices.
        n_reached = shortest_paths(spark, usable, source, **options).count()
        found = False
    except NegativeCycleError:
        n_reached = hop_distances(spark, usable, source, **options).count()
        found = True
    return spark.range(1).select(
        F.lit(found).alias("reachable_negative_cycle"), F.lit(n_reached).cast("bigint").alias("n_reached")
    )


# ---------------------------------------------------------------- profiles


def vertex_degrees(links: DataFrame) -> DataFrame:
    """In- and out-degree and the sum of outgoing non-null weights per vertex."""
    out = links.groupBy(F.col("src").alias("id")).agg(
        F.count(F.lit(1)).alias("out_degree"), F.sum("weight").alias("out_weight")
    )
    inc = links.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    both = out.join(inc, "id", "full_outer")
    return both.select(
        "id",
        F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
        F.col("out_weight").cast("bigint").alias("out_weight"),
    )


def adjacency_quality(adjacency: DataFrame) -> DataFrame:
    """Vertices listed but never declared, and ids declared on several lines."""
    declared = adjacency.groupBy("id").agg(F.count(F.lit(1)).alias("n_declared"))
    listed = adjacency_to_edges(adjacency).groupBy(F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).alias("n_listed")
    )
    both = declared.join(listed, "id", "full_outer").select(
        "id",
        F.coalesce("n_declared", F.lit(0)).alias("n_declared"),
        F.coalesce("n_listed", F.lit(0)).alias("n_listed"),
    )
    flagged = both.where((F.col("n_declared") == 0) | (F.col("n_declared") >= 2))
    kind = F.when(F.col("n_declared") == 0, F.lit("undeclared")).otherwise(F.lit("repeated"))
    return flagged.select("id", kind.alias("kind"), "n_declared", "n_listed")
