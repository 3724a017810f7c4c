"""Results kept current as lines land, with ``foreachBatch`` and versioned state.

Every job here keeps its state as numbered versions under a state folder: the
micro-batch ``b`` reads the last committed version before ``b``, adds what
batch ``b`` brought, and commits version ``b`` in a fresh folder (see
``RoundStore``).  Spark replays a batch that did not finish with the same
input, and the replay again starts from the versions before ``b``, so a stop
at any point neither loses nor double-counts lines.  Nothing is overwritten
or deleted.

* Product: ``dC = dM x (N + dN) + M x dN``; only ``dC`` is stored per batch,
  and the product (and its count and mean) is the sum of all changes.
* Components: new edges join current labels; the small graph of labels they
  connect is solved with the batch components job, and labels are remapped.
  Components only merge, so labels only fall: a batch stores just the labels
  it changes or adds, and a vertex's label is the least one stored for it.
* Distances: previous distances restart Bellman-Ford with only the sources
  of new edges (and the source vertex) sending.  Distances only fall.
* Landing counts: per (dataset, day, file) partial counts are merged, so
  distinct files per day stay exact.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.dates import utc_day
from tessera.functions.text import line_is_valid
from tessera.operators import graph, matrix
from tessera.operators.propagation import propagate_minimum
from tessera.sources.snapshots import RoundStore
from tessera.sources.text_files import parse_adjacency_lines, parse_link_lines, parse_matrix_lines


def run_batches(lines: DataFrame, process: Callable[[DataFrame, int], None], checkpoint_folder: str,
                available_now: bool = True) -> StreamingQuery:
    """Start a ``foreachBatch`` query over a landed-lines stream."""
    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            process(batch, batch_id)
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_folder)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


class _Versions:
    """Versioned tables of one incremental job under ``state_folder``.

    Append-only tables (the cells or edges of each batch) are read as the
    union of their batch folders.  Every ``compact_every`` batches the union
    so far is also stored as one consolidated version, and later reads start
    from the last consolidated version, so the number of folders a batch
    reads stays bounded.
    """

    def __init__(self, spark: SparkSession, state_folder: str, compact_every: int = 16):
        self.spark = spark
        self.state_folder = state_folder.rstrip("/")
        self.compact_every = compact_every

    def store(self, name: str) -> RoundStore:
        return RoundStore(self.spark, f"{self.state_folder}/{name}", prefix="batch")

    def latest(self, name: str) -> DataFrame | None:
        found = self.store(name).latest()
        return None if found is None else found[1]

    def before(self, name: str, batch_id: int) -> DataFrame | None:
        found = self.store(name).latest_before(batch_id)
        return None if found is None else found[1]

    def union_before(self, name: str, batch_id: int) -> DataFrame | None:
        """All rows appended by batches before ``batch_id``."""
        compacted = self.store(f"{name}_compacted").latest_before(batch_id)
        start, frames = -1, []
        if compacted is not None:
            start, base = compacted
            frames.append(base)
        folders = [f for b, f in sorted(self.store(name).finished().items()) if start < b < batch_id]
        if folders:
            frames.append(self.spark.read.parquet(*folders))
        return _union(*frames)

    def append(self, name: str, batch_id: int, rows: DataFrame,
               combine: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """Store a batch's rows; every ``compact_every`` batches also store the union so far.

        ``combine`` reduces the union when it is compacted (for example, adds up
        the per-batch changes of a sum).
        """
        stored = self.store(name).write(batch_id, rows)
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            everything = _union(self.union_before(name, batch_id), stored)
            if combine is not None:
                everything = combine(everything)
            # Stored as the state after this batch, so reads of later batches start here.
            self.store(f"{name}_compacted").write(batch_id, everything)
        return stored

    def union_all(self, name: str) -> DataFrame | None:
        """All rows appended so far."""
        return self.union_before(name, 1 << 62)

    def scratch(self, name: str, batch_id: int) -> str:
        return f"{self.state_folder}/{name}/work-{batch_id:09d}-{uuid.uuid4().hex}"


def _union(*frames: DataFrame | None) -> DataFrame | None:
    present = [f for f in frames if f is not None]
    if not present:
        return None
    out = present[0]
    for frame in present[1:]:
        out = out.unionByName(frame)
    return out


# ---------------------------------------------------------------- matrix product


class IncrementalProduct:
    """The product of all valid M and N lines seen so far, and its statistics."""

    def __init__(self, spark: SparkSession, state_folder: str, compact_every: int = 16):
        self.versions = _Versions(spark, state_folder, compact_every)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new = parse_matrix_lines(batch.where(F.col("dataset").isin("m", "n"))).select("dataset", "i", "j", "v")
        new = self.versions.append("cells", batch_id, new)
        old = self.versions.union_before("cells", batch_id)
        d_m = new.where(F.col("dataset") == "m")
        d_n = new.where(F.col("dataset") == "n")
        n_all = _union(old, new).where(F.col("dataset") == "n")
        parts = [matrix.matrix_multiply(d_m, n_all)]
        if old is not None:
            parts.append(matrix.matrix_multiply(old.where(F.col("dataset") == "m"), d_n))
        # Only this batch's change to the product is stored: new cells and the
        # amounts to add to existing ones.  Sums add up, so the product is the
        # sum over all stored changes (compacted every few batches).
        change = matrix.sum_cells(_union(*parts))
        self.versions.append("product_change", batch_id, change, combine=matrix.sum_cells)

    def product(self) -> DataFrame:
        changes = self.versions.union_all("product_change")
        if changes is None:
            return self.versions.spark.createDataFrame([], "i BIGINT, j BIGINT, v DOUBLE")
        return matrix.sum_cells(changes)

    def stats(self) -> DataFrame:
        return matrix.matrix_stats(self.product())


# ---------------------------------------------------------------- components


def _least_label(changes: DataFrame) -> DataFrame:
    return changes.groupBy("id").agg(F.min("component").alias("component"))


class IncrementalComponents:
    """Undirected component labels of all valid adjacency lines seen so far."""

    def __init__(self, spark: SparkSession, state_folder: str, compact_every: int = 16):
        self.spark = spark
        self.versions = _Versions(spark, state_folder, compact_every)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        adjacency = parse_adjacency_lines(batch.where(F.col("dataset") == "adjacency"))
        edges = graph.adjacency_to_edges(adjacency)
        vertices = graph.all_vertices(edges, adjacency.select("id"))
        labels = self._labels_before(batch_id)
        by_src = labels.select(F.col("id").alias("src"), F.col("component").alias("src_label"))
        by_dst = labels.select(F.col("id").alias("dst"), F.col("component").alias("dst_label"))
        # Edges between the components they touch; an unseen vertex stands for itself.
        linked = edges.join(by_src, "src", "left").join(by_dst, "dst", "left").select(
            F.coalesce("src_label", "src").alias("src"), F.coalesce("dst_label", "dst").alias("dst")
        )
        fresh = vertices.join(labels.select("id"), "id", "left_anti")
        merged = graph.connected_components(self.spark, linked, vertices=fresh).select(F.col("id").alias("component"), F.col("component").alias("merged"))
        # Only labels that change (merged components) or appear (new vertices)
        # are stored; a vertex's label is the least one stored for it.
        relabelled = labels.join(merged, "component").where(F.col("merged") < F.col("component")).select(
            "id", F.col("merged").alias("component")
        )
        added = fresh.join(merged.withColumnRenamed("component", "id"), "id", "left").select(
            "id", F.coalesce("merged", "id").alias("component")
        )
        self.versions.append("label_changes", batch_id, relabelled.unionByName(added), combine=_least_label)

    def _labels_before(self, batch_id: int) -> DataFrame:
        changes = self.versions.union_before("label_changes", batch_id)
        if changes is None:
            return self.spark.createDataFrame([], "id BIGINT, component BIGINT")
        return _least_label(changes)

    def labels(self) -> DataFrame:
        changes = self.versions.union_all("label_changes")
        if changes is None:
            return self.spark.createDataFrame([], "id BIGINT, component BIGINT")
        return _least_label(changes)

    def sizes(self) -> DataFrame:
        return graph.count_by_label(self.labels())


# ---------------------------------------------------------------- distances


class IncrementalDistances:
    """Least-weight distances from ``source`` over all valid edge lines seen so far."""

    def __init__(self, spark: SparkSession, state_folder: str, source: int = 0, compact_every: int = 16):
        self.spark = spark
        self.source = source
        self.versions = _Versions(spark, state_folder, compact_every)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new = parse_link_lines(batch.where(F.col("dataset") == "links")).select("src", "weight", "dst")
        new = self.versions.append("edges", batch_id, new)
        edges = _union(self.versions.union_before("edges", batch_id), new)
        previous = self.versions.before("distances", batch_id)
        senders = new.select(F.col("src").alias("id")).distinct().withColumn("sends", F.lit(True))
        source = self.spark.range(1).select(
            F.lit(self.source).cast("bigint").alias("id"), F.lit(0).cast("bigint").alias("value"),
            F.lit(True).alias("changed"),
        )
        start = source
        if previous is not None:
            start = previous.select("id", F.col("distance").alias("value")).join(senders, "id", "left").select(
                "id", "value", F.coalesce("sends", F.lit(False)).alias("changed")
            ).unionByName(source)
        out = propagate_minimum(
            self.spark, edges.select("src", "dst", F.col("weight").alias("w")), start, combine="min",
            detect_negative_cycles=True, state_folder=self.versions.scratch("rounds", batch_id),
        )
        self.versions.store("distances").write(batch_id, out.select("id", F.col("value").alias("distance")))

    def distances(self) -> DataFrame:
        found = self.versions.latest("distances")
        return self.spark.createDataFrame([], "id BIGINT, distance BIGINT") if found is None else found


# ---------------------------------------------------------------- landing counts


class LandingCounts:
    """Lines, distinct files and malformed lines per dataset and UTC landing day."""

    def __init__(self, spark: SparkSession, state_folder: str):
        self.versions = _Versions(spark, state_folder)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        partial = batch.select(
            "dataset", "file", utc_day(F.col("landed_at")).alias("day"),
            (~line_is_valid(F.col("dataset"), F.col("line"))).cast("bigint").alias("bad"),
        ).groupBy("dataset", "day", "file").agg(
            F.count(F.lit(1)).alias("n_lines"), F.sum("bad").alias("n_malformed")
        )
        merged = _union(self.versions.before("per_file", batch_id), partial).groupBy("dataset", "day", "file").agg(
            F.sum("n_lines").alias("n_lines"), F.sum("n_malformed").alias("n_malformed")
        )
        self.versions.store("per_file").write(batch_id, merged)

    def counts(self) -> DataFrame:
        per_file = self.versions.latest("per_file")
        if per_file is None:
            per_file = self.versions.spark.createDataFrame(
                [], "dataset STRING, day DATE, file STRING, n_lines BIGINT, n_malformed BIGINT")
        return per_file.groupBy("dataset", "day").agg(
            F.sum("n_lines").cast("bigint").alias("n_lines"),
            F.count(F.lit(1)).alias("n_files"),
            F.sum("n_malformed").cast("bigint").alias("n_malformed"),
        )
