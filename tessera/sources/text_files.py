"""Readers and writers for the delimited text formats.

Input formats, one record per line, no header:

* matrix cells ``i,j,v``;
* adjacency lists ``id,n1,n2,...`` (a bare id has no neighbours);
* weighted edges ``src,weight,dst`` (the weight is the middle field).

Lines are read as text and checked with the column expressions of
``tessera.functions.text``, so every reader applies exactly the same rules as
the quarantine: a line either parses completely or is reported, never half
read.  A lines table has the columns ``line_id, file, line`` and, when it
mixes datasets, ``dataset``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import (
    adjacency_fields,
    cell_fields,
    delimited_line,
    line_is_valid,
    link_fields,
    parse_decimal,
    parse_integer,
    strip_one_cr,
)
from tessera.operators.graph import sort_vertices
from tessera.operators.matrix import sort_cells


class MalformedLineError(ValueError):
    """A strict reader met a line its fixed schema rejects."""


# ---------------------------------------------------------------- lines


def _text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines end at LF alone; a carriage return is part of the line and for the line checks to judge."""
    return spark.read.text(path, lineSep="\n")


def read_lines(spark: SparkSession, path: str | list[str], dataset: str | None = None) -> DataFrame:
    """Text files as a lines table ``(line_id, file, line[, dataset])``.

    ``line_id`` is unique within the read and stable for the same files.
    """
    paths = [path] if isinstance(path, str) else list(path)
    df = _text(spark, paths).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file"),
        F.col("value").alias("line"),
    )
    if dataset is not None:
        df = df.withColumn("dataset", F.lit(dataset))
    return df


def _dataset_of(lines: DataFrame, default: str) -> F.Column:
    return F.col("dataset") if "dataset" in lines.columns else F.lit(default)


def malformed_lines(lines: DataFrame, dataset: str | None = None) -> DataFrame:
    """Every line its dataset's schema rejects: ``(line_id, dataset, file, line)``.

    ``dataset`` names the format when the table has no ``dataset`` column.
    """
    ds = _dataset_of(lines, dataset or "")
    return lines.where(~line_is_valid(ds, F.col("line"))).select(
        "line_id", ds.alias("dataset"), "file", "line"
    )


def check_lines(lines: DataFrame, dataset: str | None = None) -> None:
    """Raise ``MalformedLineError`` naming one rejected line, if there is any."""
    bad = malformed_lines(lines, dataset).select("line_id", "file", "line").limit(1).collect()
    if bad:
        row = bad[0]
        raise MalformedLineError(
            f"malformed line {row['line_id']} in {row['file']}: {row['line']!r}"
        )


def parse_matrix_lines(lines: DataFrame) -> DataFrame:
    """Valid ``i,j,v`` lines as typed cells ``(line_id, dataset, i, j, v)``."""
    parsed = lines.select("line_id", _dataset_of(lines, "").alias("dataset"), cell_fields("line").alias("c"))
    return parsed.where("c.ok").select("line_id", "dataset", "c.i", "c.j", "c.v")


def parse_link_lines(lines: DataFrame) -> DataFrame:
    """Valid ``src,weight,dst`` lines as ``(line_id, src, weight, dst)``."""
    parsed = lines.select("line_id", link_fields("line").alias("e"))
    return parsed.where("e.ok").select("line_id", "e.src", "e.weight", "e.dst")


def parse_adjacency_lines(lines: DataFrame) -> DataFrame:
    """Valid ragged lines as ``(line_id, id, neighbors)``."""
    parsed = lines.select("line_id", adjacency_fields("line").alias("a"))
    return parsed.where("a.ok").select("line_id", "a.id", "a.neighbors")


def untyped_cells(lines: DataFrame) -> DataFrame:
    """Tolerant scan: the first three fields as strings and their typed readings.

    Every line gives a row; a field that is missing or does not parse is NULL.
    """
    parts = F.split(strip_one_cr("line"), ",", -1)
    x, y, z = (F.get(parts, k) for k in range(3))
    return lines.select(
        "line_id",
        x.alias("x"), y.alias("y"), z.alias("z"),
        parse_integer(x).alias("i"), parse_integer(y).alias("j"), parse_decimal(z).alias("v"),
    )


# ---------------------------------------------------------------- typed readers


def _read_typed(spark: SparkSession, path: str | list[str], dataset: str, strict: bool,
                quarantine_path: str | None) -> DataFrame:
    lines = read_lines(spark, path, dataset)
    if strict:
        check_lines(lines)
    elif quarantine_path is not None:
        malformed_lines(lines).write.mode("errorifexists").parquet(quarantine_path)
    return lines


def read_matrix(spark: SparkSession, path: str | list[str], strict: bool = True,
                quarantine_path: str | None = None) -> DataFrame:
    """Matrix text as ``(i, j, v)``.

    ``strict``: any malformed line raises ``MalformedLineError``.  Otherwise
    malformed lines are skipped and, with ``quarantine_path``, stored there.
    """
    lines = _read_typed(spark, path, "m", strict, quarantine_path)
    return parse_matrix_lines(lines).select("i", "j", "v")


def read_adjacency(spark: SparkSession, path: str | list[str], strict: bool = True,
                   quarantine_path: str | None = None) -> DataFrame:
    """Adjacency text as ``(id, neighbors)``."""
    lines = _read_typed(spark, path, "adjacency", strict, quarantine_path)
    return parse_adjacency_lines(lines).select("id", "neighbors")


def read_weighted_edges(spark: SparkSession, path: str | list[str], strict: bool = True,
                        quarantine_path: str | None = None) -> DataFrame:
    """Edge text ``src,weight,dst`` as ``(src, weight, dst)``."""
    lines = _read_typed(spark, path, "links", strict, quarantine_path)
    return parse_link_lines(lines).select("src", "weight", "dst")


def read_untyped(spark: SparkSession, path: str | list[str], names: tuple[str, ...] = ("x", "y", "z")) -> DataFrame:
    """Comma-separated text with named string fields, to be cast where used."""
    parts = F.split(strip_one_cr("value"), ",", -1)
    return _text(spark, path).select(*[F.get(parts, k).alias(name) for k, name in enumerate(names)])


# ---------------------------------------------------------------- writers


def _one_file(rows: DataFrame, *order: str) -> DataFrame:
    """All rows in one sorted partition, so that one task writes them to one file."""
    return rows.repartition(1).sortWithinPartitions(*order)


def write_matrix(m: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> None:
    """Cells as ``i,j,v`` lines, no header, ordered by ``i`` then ``j``; a NULL value is an empty field.

    ``single_file`` writes one part file, in a single task.
    """
    ordered = _one_file(m, "i", "j") if single_file else sort_cells(m)
    ordered.select(delimited_line("i", "j", "v").alias("line")).write.mode(mode).text(path)


def write_vertex_values(df: DataFrame, key: str, value: str, path: str, sep: str,
                        mode: str = "errorifexists", single_file: bool = False) -> None:
    """Two-column ``key<sep>value`` lines: TAB for component sizes, space for distances.  Ordered by ``key``."""
    ordered = _one_file(df, key) if single_file else sort_vertices(df, key)
    ordered.select(delimited_line(key, value, sep=sep).alias("line")).write.mode(mode).text(path)


def read_vertex_values(spark: SparkSession, path: str, sep: str, key: str, value: str) -> DataFrame:
    """Read back ``key<sep>value`` lines as two BIGINT columns."""
    parts = F.split(F.col("value"), sep, -1)
    return _text(spark, path).select(
        F.get(parts, 0).cast("bigint").alias(key), F.get(parts, 1).cast("bigint").alias(value)
    )


def read_matrix_text(spark: SparkSession, path: str) -> DataFrame:
    """Read back written ``i,j,v`` lines; an empty value is NULL."""
    return spark.read.schema("i BIGINT, j BIGINT, v DOUBLE").csv(path, mode="FAILFAST")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with their 1-based position in file order: ``(line_no, line)``.

    Numbering stays distributed: each input split counts its own lines, a
    small per-split table (one row per split, not per line) turns the counts
    into starting offsets, and every line adds its position within its split.
    Files are numbered one after another in path order.
    """
    raw = _text(spark, path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file", "block", "part").agg(
        F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("n")
    )
    order = F.struct("file", "block", "part")
    offsets = splits.select(
        "file", "block", "part", "first_pos",
        (F.sum("n").over(_split_order(order)) - F.col("n")).alias("offset"),
    )
    joined = raw.join(F.broadcast(offsets), ["file", "block", "part"])
    return joined.select(
        (F.col("offset") + F.col("pos") - F.col("first_pos") + 1).alias("line_no"), "line"
    )


def _split_order(order):
    from pyspark.sql import Window

    return Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
