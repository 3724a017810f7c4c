"""A stored matrix product that small batches of new cells keep up to date.

The product's cells lie in parts by row, each part in a folder of its own.  A
commit is a small table that names the folder of every part; the last finished
commit is the product.  Merging a batch rewrites only the parts that hold one of
the batch's rows, writes them to new folders, and then makes a new commit, so
readers see the product before or after a batch and never in between, and a run
that died half way leaves no trace in it.

A commit also names the batches merged so far and where the changes of each
are stored.  Merging a batch again changes nothing and returns the same changes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.matrix import matrix_multiply
from tessera.sources.snapshots import RoundStore, snapshot

CELL_SCHEMA = "i long, j long, v double"
# Cells in a part on average, when the number of parts is taken from the product's size.
CELLS_PER_PART = 5_000_000
# Cells that one task joins or sorts at most on average, so that they fit into its memory.
CELLS_PER_TASK = 500_000


def added(one: str, other: str) -> F.Column:
    """The sum of two values of which either may be NULL; NULL if both are."""
    return F.coalesce(F.col(one) + F.col(other), one, other)


class StoredProduct:
    """The product of one matrix with a growing other one, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._commits = RoundStore(spark, f"{self.root}/commits", prefix="commit")

    def _last(self) -> tuple[int, list]:
        last = self._commits.latest()
        if last is None:
            raise ValueError(f"no product is stored in {self.root}")
        # One row per part and batch.
        return last[0], last[1].collect()

    def _commit(self, number: int, entries: list[tuple[str, str, str]]) -> None:
        table = self.spark.createDataFrame(entries, "kind string, name string, folder string")
        self._commits.write(number, table.coalesce(1))

    def _tasks(self, n_cells: int) -> list[int]:
        """The number of tasks for so many cells; empty if the session's own number gives each few enough."""
        tasks = -(-n_cells // CELLS_PER_TASK)
        return [tasks] if tasks > int(self.spark.conf.get("spark.sql.shuffle.partitions")) else []

    def _write_parts(self, cells: DataFrame, parts: int, tasks: list[int]) -> dict[str, str]:
        """Store cells by part in a new folder, with any further columns; the folder of each part that has any."""
        folder = f"{self.root}/cells-{uuid.uuid4().hex}"
        part = F.pmod(F.xxhash64("i"), F.lit(parts)).cast("int")
        # Ranges keep a part's cells together, but a part with a very long row is still written by several tasks.
        stored = cells.withColumn("part", part).repartitionByRange(*tasks, "part", "i", "j")
        stored.write.mode("errorifexists").partitionBy("part").parquet(folder)
        present = self.spark.read.schema(f"{CELL_SCHEMA}, part int").parquet(folder).select("part").distinct().collect()
        return {str(row.part): f"{folder}/part={row.part}" for row in present}

    def create(self, product: DataFrame, parts: int | None = None) -> None:
        """Store ``product`` as the first commit; its size sets the number of parts unless that is given."""
        if self._commits.latest() is not None:
            raise ValueError(f"{self.root} already holds a product")
        tasks = []
        if parts is None:
            product = snapshot(product.select("i", "j", "v"), f"{self.root}/first-{uuid.uuid4().hex}")
            n_cells = product.count()
            parts, tasks = max(16, n_cells // CELLS_PER_PART), self._tasks(n_cells)
        folders = self._write_parts(product, parts, tasks)
        self._commit(0, [("parts", str(parts), ""), *(("part", name, folder) for name, folder in folders.items())])

    def _read(self, folders: list[str], schema: str = CELL_SCHEMA) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def cells(self) -> DataFrame:
        """The product ``(i, j, v)`` as of the last commit."""
        return self._read([e.folder for e in self._last()[1] if e.kind == "part"])

    def merge(self, batch: str, m: DataFrame, new_n: DataFrame, broadcast_max_rows: int = 2_000_000) -> DataFrame:
        """Add ``m`` times the new cells to the product; the changed cells ``(i, j, existed, old_v, new_v)``.

        ``batch`` names the new cells.  They are sent to all tasks if there are at most ``broadcast_max_rows``.
        """
        number, entries = self._last()
        changes_schema = "i long, j long, existed boolean, old_v double, new_v double"
        known = [e.folder for e in entries if e.kind == "batch" and e.name == batch]
        if known:
            return self.spark.read.schema(changes_schema).parquet(known[0])
        parts = next(int(e.name) for e in entries if e.kind == "parts")
        folders = {e.name: e.folder for e in entries if e.kind == "part"}
        added_cells = snapshot(matrix_multiply(m, new_n, broadcast_max_rows=broadcast_max_rows),
                               f"{self.root}/added-{uuid.uuid4().hex}")
        touched = {str(row[0]): row[1] for row in added_cells.groupBy(
            F.pmod(F.xxhash64("i"), F.lit(parts)).cast("int")).count().collect()}
        before = self._read([folders[p] for p in touched if p in folders])
        tasks = self._tasks(before.count() + sum(touched.values()))
        # One join gives both the new parts and the changes, which the parts' further columns tell.
        both = before.select("i", "j", F.col("v").alias("old_v"), F.lit(True).alias("existed")).repartition(
            *tasks, "i", "j").join(added_cells.select("i", "j", "v", F.lit(True).alias("changed")).repartition(
                *tasks, "i", "j"), ["i", "j"], "full")
        is_changed = F.coalesce("changed", F.lit(False))
        written = self._write_parts(both.select(
            "i", "j", added("old_v", "v").alias("v"), is_changed.alias("changed"),
            F.when(is_changed, F.coalesce("existed", F.lit(False))).alias("existed"),
            F.when(is_changed, F.col("old_v")).alias("old_v")), parts, tasks)
        folders |= written
        folder = f"{self.root}/changes-{uuid.uuid4().hex}"
        marked = f"{CELL_SCHEMA}, changed boolean, existed boolean, old_v double"
        changes = snapshot(self._read(list(written.values()), marked).where("changed").select(
            "i", "j", "existed", "old_v", F.col("v").alias("new_v")), folder)
        self._commit(number + 1, [
            *((e.kind, e.name, e.folder) for e in entries if e.kind != "part"),
            *(("part", name, path) for name, path in folders.items()), ("batch", batch, folder)])
        return changes
