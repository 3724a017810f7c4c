"""Exactly-once ingestion of landed text lines into typed tables.

A landed-lines stream has the columns ``line_id, dataset, file, line,
landed_at``.  Valid lines are appended to a typed table and rejected lines to
a quarantine table, each by its own streaming query writing Parquet through
Spark's file sink.  The sink records every committed batch in the table's
``_spark_metadata`` log and the query's checkpoint records the input it has
consumed, so a query stopped at any point and restarted neither loses nor
repeats a line.  Late and re-delivered files are simply new input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.sources.text_files import malformed_lines, parse_adjacency_lines, parse_link_lines, parse_matrix_lines

# Columns of a landed-lines table.
LANDED_LINES_SCHEMA = "line_id BIGINT, dataset STRING, file STRING, line STRING, landed_at TIMESTAMP"

_PARSERS = {
    "matrix": (("m", "n"), lambda lines: parse_matrix_lines(lines)),
    "links": (("links",), lambda lines: parse_link_lines(lines)),
    "adjacency": (("adjacency",), lambda lines: parse_adjacency_lines(lines)),
}


def landed_lines_stream(spark: SparkSession, folder: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of landed lines in ``folder`` as a stream, each new file picked up once."""
    reader = spark.readStream.schema(LANDED_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _start(df: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.outputMode("append").start()


def ingest_lines(lines: DataFrame, kind: str, table_path: str, quarantine_path: str, checkpoint_folder: str,
                 available_now: bool = True) -> list[StreamingQuery]:
    """Start the two ingest queries for one kind of line: ``matrix``, ``links`` or ``adjacency``.

    ``table_path`` receives the typed rows, ``quarantine_path`` the rejected
    lines ``(line_id, dataset, file, line)``.  With ``available_now`` the
    queries take everything landed so far and stop; otherwise they keep
    polling.  Restarting with the same folders continues where they ended.
    """
    datasets, parse = _PARSERS[kind]
    mine = lines.where(F.col("dataset").isin(*datasets))
    return [
        _start(parse(mine), table_path, f"{checkpoint_folder}/rows", available_now),
        _start(malformed_lines(mine), quarantine_path, f"{checkpoint_folder}/quarantine", available_now),
    ]


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait until every query has stopped (``available_now`` queries stop by themselves)."""
    for query in queries:
        query.awaitTermination()
