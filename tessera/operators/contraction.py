"""Connected components by contracting the graph.

Each round gives every vertex a pseudo-random rank.  Each vertex points to the
one of least rank among itself and its neighbours, and joins the vertex that this
one points to.  Vertices that join the same one become a single vertex of the
next, smaller graph.  Edges within it go, and
edges that have become equal count once.  A few rounds therefore leave no
edges, whatever the graph's diameter.

Ranks are 64-bit hashes of single 64-bit numbers, and such hashes never collide:
equal ranks mean equal vertices.  So a rank also serves as the vertex's id in the
next graph, and each round draws new ranks by hashing again.

Each level keeps which vertex joined which, with the smallest original id that a
vertex stands for.  The way back leads labels from the smallest graph to the
largest.  At each level a vertex looks up the one it joined.  So many vertices
look up the same one only where it has that many neighbours, and never because
their component is large.  Adaptive execution splits such a key's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.propagation import same_run
from tessera.session import scratch_folder
from tessera.sources.snapshots import RoundStore, snapshot

# Levels that labels pass in one query; the optimizer's time grows steeply with the joins of a query.
LEVELS_PER_PLAN = 3


def _pairs(a: str, b: str) -> tuple[F.Column, F.Column]:
    return F.least(a, b).alias("a"), F.greatest(a, b).alias("b")


def _joined(pairs: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(id, least, head)``: the rank of the vertex that each one joins, NULL for those without neighbours.

    ``vertices`` is ``(id, least)`` and may repeat ids.
    """
    seen = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("other")),
                                          F.struct(F.col("b").alias("id"), F.col("a").alias("other")))).alias("way"))
    none = F.lit(None).cast("bigint")
    offers = seen.select("way.id", none.alias("least"), F.xxhash64("way.other").alias("rank"))
    merged = offers.unionByName(vertices.select("id", "least", none.alias("rank"))).groupBy("id").agg(
        F.min("least").alias("least"), F.min("rank").alias("rank"))
    pointers = merged.select(
        "id", "least", F.when(F.col("rank").isNotNull(), F.least("rank", F.xxhash64("id"))).alias("pointer"))
    ahead = pointers.where("pointer IS NOT NULL").select(F.xxhash64("id").alias("pointer"), F.col("pointer").alias("head"))
    return pointers.join(ahead, "pointer", "left").select("id", "least", "head")


def _contracted(pairs: DataFrame, level: DataFrame) -> DataFrame:
    """The pairs between different vertices of the next graph, each once."""
    heads = level.where("head IS NOT NULL")
    ends = pairs.join(heads.select(F.col("id").alias("a"), F.col("head").alias("head_a")), "a").join(
        heads.select(F.col("id").alias("b"), F.col("head").alias("head_b")), "b")
    return ends.where("head_a <> head_b").select(*_pairs("head_a", "head_b")).distinct()


def contraction_levels(edges: DataFrame, vertices: DataFrame | None, folder: str,
                       stop_after_rounds: int | None = None) -> list[DataFrame] | None:
    """The stored levels ``(id, least, head)`` of the contraction, the original vertices first.

    ``head`` is the vertex of the next level that a vertex joined, NULL once its component has become one vertex.
    Levels that ``folder`` already holds are not worked out again.  None if ``stop_after_rounds`` new ones were not enough.
    """
    spark = edges.sparkSession
    rounds, graphs = RoundStore(spark, folder, prefix="level"), RoundStore(spark, folder, prefix="pairs")
    levels = [spark.read.parquet(stored) for _, stored in sorted(rounds.finished().items())]
    n_before = len(levels)

    def pairs_of(level: int) -> DataFrame:
        stored = graphs.finished().get(level)
        if stored:
            return spark.read.parquet(stored)
        if level:
            return graphs.write(level, _contracted(pairs_of(level - 1), levels[level - 1]))
        return graphs.write(0, edges.where("src <> dst").select(*_pairs("src", "dst")).distinct())

    pairs = pairs_of(max(n_before - 1, 0))
    while not levels or not pairs.isEmpty():
        if stop_after_rounds is not None and len(levels) - n_before >= stop_after_rounds:
            return None
        if levels:
            pairs = pairs_of(len(levels))
            below = levels[-1].where("head IS NOT NULL").select(F.col("head").alias("id"), "least")
        else:
            ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
            ids = ends if vertices is None else ends.unionByName(vertices.select("id"))
            below = ids.where("id IS NOT NULL").select("id", F.col("id").alias("least"))
        levels.append(rounds.write(len(levels), _joined(pairs, below)))
    return levels


def contracted_components(spark: SparkSession, edges: DataFrame, vertices: DataFrame | None = None,
                          state_folder: str | None = None, stop_after_rounds: int | None = None) -> DataFrame | None:
    """``(id, component)``: the smallest id of each vertex's connected component.

    ``edges`` is ``(src, dst)`` and counts both ways; repeats and self-loops don't matter.  ``vertices`` (``id``) adds
    vertices without edges.  With ``state_folder`` a run goes on after the last round that an earlier one on the same
    input stored there.  A run told to end after ``stop_after_rounds`` new rounds returns None if more are needed.
    """
    if state_folder is not None:
        same_run(spark, edges, edges.limit(0) if vertices is None else vertices, state_folder, method="contraction")
    levels = contraction_levels(edges, vertices, state_folder or scratch_folder(spark, "contraction"), stop_after_rounds)
    if levels is None:
        return None
    folder = scratch_folder(spark, "labels")
    *larger, smallest = levels
    labels = smallest.select("id", F.col("least").alias("component"))
    for k in reversed(range(len(larger))):
        above = labels.select(F.col("id").alias("head"), "component")
        labels = larger[k].join(above, "head", "left").select("id", F.coalesce("component", "least").alias("component"))
        if k % LEVELS_PER_PLAN == 0:
            labels = snapshot(labels, f"{folder}/labels-{k}")
    return labels
