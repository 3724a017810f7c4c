"""Streaming jobs over the landed-lines table of a table folder.

Each function reads ``raw_lines.parquet`` of ``data_dir`` as a file stream,
processes everything that has landed (``availableNow``), and returns the
final state.  Its checkpoint and state folders are new folders under the
session's checkpoint folder; running a job's pieces again with the same
folders continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import scratch_folder
from tessera.streaming.incremental import (
    IncrementalComponents,
    IncrementalDistances,
    IncrementalProduct,
    LandingCounts,
    run_batches,
)
from tessera.streaming.ingest import await_all, ingest_lines, landed_lines_stream

# A pattern that matches the table alone, as one file or as a folder of part files.  A plain
# path to a single file is not accepted as the source of a stream.
LANDED_LINES_TABLE = "raw_lines.parque[t]"


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_lines_stream(spark, f"{data_dir}/{LANDED_LINES_TABLE}")


def _ingest(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    root = scratch_folder(spark, f"ingest-{kind}")
    await_all(ingest_lines(_stream(spark, data_dir), kind, f"{root}/table", f"{root}/quarantine", f"{root}/checkpoints"))
    return spark.read.parquet(f"{root}/table")


def stream_ingest_matrix_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed cells of every valid landed M and N line, each line once."""
    return _ingest(spark, data_dir, "matrix")


def stream_ingest_link_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed edges of every valid landed edge line, each line once."""
    return _ingest(spark, data_dir, "links")


def stream_ingest_adjacency_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex lists of every valid landed adjacency line, each line once."""
    return _ingest(spark, data_dir, "adjacency")


def _run(spark: SparkSession, data_dir: str, job_class, name: str):
    root = scratch_folder(spark, name)
    job = job_class(spark, f"{root}/state")
    run_batches(_stream(spark, data_dir), job.process, f"{root}/checkpoint").awaitTermination()
    return job


def stream_matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product of all landed M and N lines, kept current batch by batch."""
    return _run(spark, data_dir, IncrementalProduct, "stream-product").product()


def stream_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell count and mean of the product of all landed M and N lines."""
    return _run(spark, data_dir, IncrementalProduct, "stream-product").stats()


def stream_component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component sizes of all landed adjacency lines."""
    return _run(spark, data_dir, IncrementalComponents, "stream-components").sizes()


def stream_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-weight distances from vertex 0 over all landed edge lines."""
    return _run(spark, data_dir, IncrementalDistances, "stream-distances").distances()


def landing_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, files and malformed lines per dataset and UTC landing day."""
    return _run(spark, data_dir, LandingCounts, "landing-counts").counts()
