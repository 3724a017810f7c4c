"""The cheapest links that keep a weighted graph connected.

Pairs of vertices are ordered by weight and then by their ids, so no two are
equal and the forest is unique.  All parts grow at once: each takes the first
pair in that order that leads out of it, parts joined by such pairs become one,
and pairs within a part are dropped.  Every repetition at least halves the parts
that have a pair left, so a graph of a billion vertices takes 30 at most.

Most pairs of a dense graph are heavy ones within parts that lighter pairs join.
So the lightest pairs, about as many as there are vertices, are worked off first.
The others then wait for one look at the parts of their ends, and few are left.

The pairs that parts take never form a circle, except that two parts may take
the same pair.  So they point from part to part towards one root, which is found
by following pointers twice as far in each step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.contraction import LEVELS_PER_PLAN
from tessera.session import scratch_folder
from tessera.sources.snapshots import snapshot

# So few pairs are worked off at once; sorting light from heavy ones would only take more jobs.
FEW_PAIRS = 10_000


def cheapest_pairs(links: DataFrame) -> DataFrame:
    """``(a, b, weight)`` with ``a < b``: the least weight of the links between two vertices, in either direction."""
    return links.where("src <> dst AND weight IS NOT NULL").groupBy(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(F.min("weight").alias("weight"))


def first_ways_out(pairs: DataFrame, *order: str) -> DataFrame:
    """``(part, other, ...)``: the first pair that leads out of each part, and the part it leads to.

    ``pairs`` is ``(part_a, part_b, ...)``; its columns ``order`` put the pairs in order, and no two are equal in them.
    """
    def seen_from(part: str, other: str) -> DataFrame:
        return pairs.select(F.col(part).alias("part"), F.struct(*order, F.col(other).alias("other")).alias("way"))

    ways = seen_from("part_a", "part_b").unionByName(seen_from("part_b", "part_a"))
    return ways.groupBy("part").agg(F.min("way").alias("way")).select("part", "way.*")


def _roots(pointers: DataFrame, folder: str) -> DataFrame:
    """``pointers`` (``part``, ``root``) with every ``root`` followed to its end."""
    step = 0
    while True:
        step += 1
        ahead = pointers.select(F.col("part").alias("root"), F.col("root").alias("next"))
        pointers = snapshot(pointers.join(ahead, "root").select(
            "part", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")), f"{folder}/step-{step}")
        if pointers.where("moved").isEmpty():
            return pointers.select("part", "root")


def merged_parts(ways: DataFrame, folder: str) -> DataFrame:
    """``(part, root, ...)``: the part that names all those joined by first ways out, and the way that ``part`` took.

    A root takes no way.
    """
    ways = snapshot(ways, f"{folder}/ways")
    back = ways.select(F.col("part").alias("other"), F.col("other").alias("back"))
    # Of two parts that take the same pair, the smaller one is the root.
    is_root = (F.col("back") == F.col("part")) & (F.col("part") < F.col("other"))
    taken = ways.select("part", "other").join(back, "other").select(
        "part", F.when(is_root, F.col("part")).otherwise(F.col("other")).alias("root"))
    return _roots(snapshot(taken, f"{folder}/taken"), f"{folder}/roots").join(ways.drop("other"), "part")


def _between_roots(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs between parts that are still apart, with the parts' new names; a part without a root keeps its own."""
    renamed = pairs.join(roots.withColumnsRenamed({"part": "part_a", "root": "root_a"}), "part_a", "left").join(
        roots.withColumnsRenamed({"part": "part_b", "root": "root_b"}), "part_b", "left").select(
        "a", "b", "weight", F.coalesce("root_a", "part_a").alias("part_a"), F.coalesce("root_b", "part_b").alias("part_b"))
    return renamed.where("part_a <> part_b")


def _last_roots(steps: list[DataFrame], folder: str) -> DataFrame:
    """``(part, root)`` of the parts before the first of ``steps``, which each hold one merging's ``(part, root)``."""
    *earlier, roots = steps
    for k, step in reversed(list(enumerate(earlier))):
        last = roots.select(F.col("part").alias("root"), F.col("root").alias("last"))
        roots = step.join(last, "root", "left").select("part", F.coalesce("last", "root").alias("root"))
        if k % LEVELS_PER_PLAN == 0:
            roots = snapshot(roots, f"{folder}/roots-{k}")
    return roots


def _light_limit(pairs: DataFrame) -> int | None:
    """A weight that about as many pairs keep within as there are parts; None if there are few more pairs than that."""
    n_pairs, n_parts = pairs.agg(F.count(F.lit(1)), F.approx_count_distinct("part_a")).first()
    if n_pairs <= FEW_PAIRS or n_pairs <= 2 * n_parts:
        return None
    return pairs.agg(F.percentile_approx("weight", n_parts / n_pairs)).first()[0]


def minimum_spanning_forest(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(a, b, weight)``: the pairs that no path of earlier pairs joins, ordered by weight, ``a`` and ``b``.

    ``links`` is ``(src, dst, weight)``.  Direction, repeats and self-loops don't matter, links without a weight are left
    out, and weights may be negative.
    """
    folder = scratch_folder(spark, "spanning-forest")
    heavy = snapshot(cheapest_pairs(links), f"{folder}/pairs").select(
        "*", F.col("a").alias("part_a"), F.col("b").alias("part_b"))
    forest = heavy.select("a", "b", "weight").limit(0)
    part, n_left, is_sieved = 0, heavy.count(), True
    while n_left:
        limit = _light_limit(heavy) if is_sieved else None
        pairs = heavy if limit is None else heavy.where(F.col("weight") <= limit)
        heavy = None if limit is None else heavy.where(F.col("weight") > limit)
        steps = []
        while not pairs.isEmpty():
            part += 1
            ways = first_ways_out(pairs, "weight", "a", "b")
            merged = snapshot(merged_parts(ways, f"{folder}/{part}"), f"{folder}/{part}/merged")
            forest = forest.unionByName(merged.where("root <> part").select("a", "b", "weight"))
            steps.append(merged.select("part", "root"))
            pairs = snapshot(_between_roots(pairs, steps[-1]), f"{folder}/{part}/pairs")
        if heavy is None:
            break
        heavy = snapshot(_between_roots(heavy, _last_roots(steps, f"{folder}/{part}")), f"{folder}/{part}/heavy")
        before, n_left = n_left, heavy.count()
        # Where light pairs join too few parts, all others follow at once, so that there are never many repetitions.
        is_sieved = n_left <= before / 2
    return forest
