"""Stored snapshots of intermediate tables, and rounds of iterative jobs.

Iterative jobs write each finished round to storage and read it back.  That
cuts the lineage (a lost executor recomputes at most one round), resets the
optimizer's size estimates, and lets a stopped run resume from the last
finished round.

A round is written to a fresh attempt folder ``<prefix>-<r>-<id>`` and counts as
finished only once Spark's job commit has left its ``_SUCCESS`` marker there.
Attempts that died half way are never read and never deleted.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder ``path`` and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _filesystem(spark, path)
    return bool(fs.exists(hadoop_path))


class RoundStore:
    """Finished rounds of one iterative run under a root folder."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "round"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self._pattern = re.compile(rf"^{re.escape(prefix)}-(\d{{9}})-[0-9a-f]{{32}}$")

    def finished(self) -> dict[int, str]:
        """Round number to folder, for every round whose write committed."""
        fs, root = _filesystem(self.spark, self.root)
        if not fs.exists(root):
            return {}
        rounds: dict[int, str] = {}
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            match = self._pattern.match(name)
            if not match or not status.isDirectory():
                continue
            folder = f"{self.root}/{name}"
            success = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder + "/_SUCCESS")
            if fs.exists(success):
                rounds.setdefault(int(match.group(1)), folder)
        return rounds

    def latest(self) -> tuple[int, DataFrame] | None:
        """The last finished round and its table, or None for a fresh run."""
        rounds = self.finished()
        if not rounds:
            return None
        last = max(rounds)
        return last, self.spark.read.parquet(rounds[last])

    def latest_before(self, round_no: int) -> tuple[int, DataFrame] | None:
        """The last finished round numbered below ``round_no``, or None."""
        earlier = {r: f for r, f in self.finished().items() if r < round_no}
        if not earlier:
            return None
        last = max(earlier)
        return last, self.spark.read.parquet(earlier[last])

    def all_before(self, round_no: int) -> list[str]:
        """Folders of every finished round numbered below ``round_no``, one per round."""
        return [f for r, f in sorted(self.finished().items()) if r < round_no]

    def write(self, round_no: int, df: DataFrame) -> DataFrame:
        """Store round ``round_no`` in a new attempt folder and read it back."""
        folder = f"{self.root}/{self.prefix}-{round_no:09d}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(folder)
        # The schema is known, so reading back needs no look at file footers.
        return self.spark.read.schema(df.schema).parquet(folder)
