"""How a graph's components grow as its edges arrive day by day.

A component is named by its smallest vertex id, so a vertex changes its label
only when its component meets one with a smaller id.  Each vertex therefore
needs a short list of ``(day, label)`` entries: from that day on, the label is
the smallest id it is connected to.

The lists of all days come from one contraction of the graph.  Until the day of
its first edge a vertex is alone; from then on it shares the component of the
vertex at the other end.  So all vertices are joined along their first edges at
once, and each group becomes a single vertex of the next, smaller graph.  It
keeps the smallest id that the group had on each day.  At least half of the
vertices that have edges go each time, whatever the graph's diameter and however
many days there are.  On the way back every vertex keeps its own entries up to
the day on which it was joined, and takes the group's from then on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.contraction import LEVELS_PER_PLAN
from tessera.operators.spanning_forest import first_ways_out, merged_parts
from tessera.session import scratch_folder
from tessera.sources.snapshots import snapshot


def _is_before(day: F.Column, other: F.Column) -> F.Column:
    """Whether a day comes first; an unknown day comes before all others."""
    return F.struct(day.alias("day")) < F.struct(other.alias("day"))


def _entry_lists(entries: DataFrame) -> DataFrame:
    """``(id, own)``: each vertex's entries ``(day, label)`` in order, without those that are no improvement."""
    daily = entries.groupBy("id", "day").agg(F.min("label").alias("label"))
    in_order = F.array_sort(F.collect_list(F.struct("day", "label")))
    return daily.groupBy("id").agg(in_order.alias("own")).select("id", F.aggregate(
        "own", F.slice("own", 1, 1),
        lambda kept, entry: F.when(entry["label"] < F.element_at(kept, -1)["label"], F.concat(kept, F.array(entry)))
        .otherwise(kept)).alias("own"))


def _with_groups_entries() -> F.Column:
    """A vertex's ``own`` entries before the day ``since`` and its group's (``shared``) from that day on."""
    since = F.col("since")
    alone = F.filter("own", lambda entry: _is_before(entry["day"], since))
    later = F.filter("shared", lambda entry: _is_before(since, entry["day"]))
    met = F.array_min(F.transform(
        F.filter("shared", lambda entry: ~_is_before(since, entry["day"])), lambda entry: entry["label"]))
    known = F.exists(alone, lambda entry: entry["label"] <= met)
    then = F.array(F.struct(since.alias("day"), met.alias("label")))
    return F.when(F.col("root").isNull(), F.col("own")).when(F.col("root") == F.col("id"), F.col("shared")).otherwise(
        F.concat(alone, F.when(known, F.slice(then, 1, 0)).otherwise(then), later))


def labels_by_day(spark: SparkSession, edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(id, day, label)``: the smallest id that a vertex is connected to from that day on, until its next entry.

    ``edges`` is ``(a, b, day)`` without direction, ``vertices`` is ``(id, day)``; the first day of each counts.
    """
    folder = scratch_folder(spark, "labels-by-day")

    def first_days(pairs: DataFrame, a: str, b: str) -> DataFrame:
        return snapshot(pairs.where(F.col(a) != F.col(b)).groupBy(F.least(a, b).alias("part_a"), F.greatest(a, b).alias("part_b"))
                        .agg(F.min("day").alias("day")), f"{folder}/{len(levels)}/pairs")

    # Each level holds (id, own, root, since): the entries of a vertex, and the group that it joins on a day.
    levels: list[DataFrame] = []
    pairs = first_days(edges, "a", "b")
    own = vertices.groupBy("id").agg(F.min("day").alias("day")).select(
        "id", F.array(F.struct("day", F.col("id").alias("label"))).alias("own"))
    while not pairs.isEmpty():
        step = f"{folder}/{len(levels)}"
        groups = merged_parts(first_ways_out(pairs, "day", "part_a", "part_b"), step).select(
            F.col("part").alias("id"), "root", F.when(F.col("root") != F.col("part"), F.col("day")).alias("since"))
        levels.append(snapshot(own.join(groups, "id", "left"), f"{step}/level"))
        joined = levels[-1].where("root IS NOT NULL")
        heads = joined.select("id", "root")
        pairs = first_days(
            pairs.join(heads.withColumnsRenamed({"id": "part_a", "root": "root_a"}), "part_a")
            .join(heads.withColumnsRenamed({"id": "part_b", "root": "root_b"}), "part_b"), "root_a", "root_b")
        own = _entry_lists(joined.select(F.col("root").alias("id"), "since", F.explode("own").alias("entry")).select(
            "id", F.greatest("entry.day", "since").alias("day"), "entry.label"))
    labels = own
    for k in reversed(range(len(levels))):
        shared = labels.select(F.col("id").alias("root"), F.col("own").alias("shared"))
        labels = levels[k].join(shared, "root", "left").select("id", _with_groups_entries().alias("own"))
        if k and k % LEVELS_PER_PLAN == 0:
            labels = snapshot(labels, f"{folder}/labels-{k}")
    return labels.select("id", F.explode("own").alias("entry")).select("id", "entry.*")


def component_growth(spark: SparkSession, edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(day, n_vertices, n_components, largest)`` at the end of every day on which a vertex or an edge arrived.

    ``edges`` (``a``, ``b``, ``day``) and ``vertices`` (``id``, ``day``) may repeat; every end of an edge must be
    among the vertices by that day.
    """
    labels = snapshot(labels_by_day(spark, edges, vertices), f"{scratch_folder(spark, 'growth')}/labels")
    days = vertices.select("day").unionByName(edges.select("day")).distinct()
    # A vertex joins its label's component on the entry's day and leaves it on the day of its next entry.
    until = F.lead("day").over(Window.partitionBy("id").orderBy("day"))
    stays = labels.select("id", "label", "day", until.alias("until"))
    moves = stays.select("label", "day", F.lit(1).alias("n"), (F.col("id") == F.col("label")).cast("int").alias("named"),
                         F.lit(0).alias("gone")).unionByName(
        stays.where("until IS NOT NULL").select(
            "label", F.col("until").alias("day"), F.lit(-1).alias("n"), F.lit(0).alias("named"),
            (F.col("id") == F.col("label")).cast("int").alias("gone")))
    changes = moves.groupBy("label", "day").agg(
        F.sum("n").alias("n"), F.sum("named").alias("named"), F.sum("gone").alias("gone"))
    so_far = Window.partitionBy("label").orderBy("day")
    sizes = changes.select("day", F.sum("n").over(so_far).alias("size"), "n", (F.col("named") - F.col("gone")).alias("more"))
    # The largest component never shrinks, so the largest size reached so far is that of the day.
    daily = sizes.groupBy("day").agg(F.sum("n").alias("n"), F.sum("more").alias("more"), F.max("size").alias("largest"))
    in_order = Window.orderBy("day")
    return days.join(daily, "day", "left").select(
        "day", F.sum(F.coalesce("n", F.lit(0))).over(in_order).cast("bigint").alias("n_vertices"),
        F.sum(F.coalesce("more", F.lit(0))).over(in_order).cast("bigint").alias("n_components"),
        F.max("largest").over(in_order).cast("bigint").alias("largest"))
