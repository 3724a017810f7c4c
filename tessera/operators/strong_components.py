"""Strongly connected components of a directed graph.

Two vertices belong together when each can reach the other.  The job repeats
two steps on the edges that may still lie on a cycle:

* Trimming: a vertex without an incoming or without an outgoing edge lies on
  no cycle and goes with its edges.  In sparse graphs this removes most of
  the graph at once.
* Colouring in both directions: every vertex learns the smallest id that
  reaches it and the smallest id that it reaches.  Where both are the same id,
  the vertex belongs with that id.  Vertices that belong together always have
  equal colours, so edges between different colours are dropped, and what is
  left falls into parts that are coloured anew.

The least id of every part settles its whole component, so each repetition
finishes at least one component per part, and few repetitions are needed.
Both directions spread in the same rounds of ``propagate_minimum``, which gives
the job its partitioned edges and stored rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.graph import all_vertices
from tessera.operators.propagation import propagate_minimum
from tessera.session import scratch_folder
from tessera.sources.snapshots import snapshot

# Trimming goes on while it removes at least this share of the edges.
WORTH_TRIMMING = 0.1


def _on_both_sides(edges: DataFrame) -> DataFrame:
    """The edges between vertices that have both an incoming and an outgoing edge."""
    ends = edges.select(F.col("src").alias("id"), F.lit(1).alias("leaves"), F.lit(0).alias("enters")).unionByName(
        edges.select(F.col("dst").alias("id"), F.lit(0).alias("leaves"), F.lit(1).alias("enters")))
    through = ends.groupBy("id").agg(F.max("leaves").alias("leaves"), F.max("enters").alias("enters")).where(
        "leaves = 1 AND enters = 1")
    return edges.join(through.select(F.col("id").alias("src")), "src", "left_semi").join(
        through.select(F.col("id").alias("dst")), "dst", "left_semi").select("src", "dst")


def trim(edges: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Drop edges at vertices on no cycle, as long as many go at once; the rest, stored under ``folder``, and its size."""
    n_edges, step = edges.count(), 0
    while n_edges:
        step += 1
        edges = snapshot(_on_both_sides(edges), f"{folder}/trim-{step}")
        before, n_edges = n_edges, edges.count()
        if before - n_edges < WORTH_TRIMMING * before:
            break
    return edges, n_edges


def _colours(spark: SparkSession, edges: DataFrame, state_folder: str, **options) -> DataFrame:
    """``(id, reached_by, reaches)``: the smallest ids that lead to a vertex and that it leads to.

    Every vertex stands in the spreading graph twice, once for each direction.
    """
    def side(mark: str, column: str) -> F.Column:
        return F.concat(F.lit(mark), F.col(column).cast("string"))

    no_weight = F.lit(0).cast("bigint").alias("w")
    both = edges.select(side(">", "src").alias("src"), side(">", "dst").alias("dst"), no_weight).unionByName(
        edges.select(side("<", "dst").alias("src"), side("<", "src").alias("dst"), no_weight))
    vertices = all_vertices(edges)
    seeds = vertices.select(side(">", "id").alias("id"), F.col("id").alias("value")).unionByName(
        vertices.select(side("<", "id").alias("id"), F.col("id").alias("value")))
    spread = propagate_minimum(spark, both, seeds, combine="any", state_folder=state_folder, **options)
    forward = F.col("id").startswith(">")
    return spread.groupBy(F.substring("id", 2, 20).cast("bigint").alias("id")).agg(
        F.min(F.when(forward, F.col("value"))).alias("reached_by"),
        F.min(F.when(~forward, F.col("value"))).alias("reaches"))


def strongly_connected_components(spark: SparkSession, edges: DataFrame, vertices: DataFrame | None = None,
                                  **options) -> DataFrame:
    """``(id, component)``: the smallest id among the vertices that reach each other with ``id``.

    ``edges`` is ``(src, dst)``; repeats and self-loops don't matter.  ``vertices`` (``id``) adds vertices without
    edges.  ``options`` go to ``propagate_minimum``.
    """
    folder = scratch_folder(spark, "strong-components")
    left = snapshot(edges.where("src <> dst").select("src", "dst").distinct(), f"{folder}/edges")
    found, part = None, 0
    while True:
        part += 1
        left, n_edges = trim(left, f"{folder}/{part}")
        if not n_edges:
            break
        coloured = snapshot(_colours(spark, left, f"{folder}/{part}/colours", **options), f"{folder}/{part}/coloured")
        settled = coloured.where("reached_by = reaches").select("id", F.col("reaches").alias("component"))
        found = settled if found is None else found.unionByName(settled)
        open_colours = coloured.where("reached_by <> reaches").select("id", F.struct("reached_by", "reaches").alias("c"))
        left = left.join(open_colours.withColumnsRenamed({"id": "src", "c": "one"}), "src").join(
            open_colours.withColumnsRenamed({"id": "dst", "c": "other"}), "dst").where("one = other").select("src", "dst")
        left = snapshot(left, f"{folder}/{part}/left")
    ids = all_vertices(edges, vertices)
    if found is None:
        return ids.select("id", F.col("id").alias("component"))
    return ids.join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
