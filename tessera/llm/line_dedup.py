"""Removing passages of whole lines that an earlier text already has.

Every three lines in a row form a window.  A window whose lines occur at more
than one place is kept where it comes first, by document id and then by
position, and its lines are removed everywhere else.  Windows overlap, so a
longer passage is covered by several of them and goes as a whole.  Where a
document repeats lines at once, the part that overlaps the first occurrence
stays.

Lines are compared without white space at their ends.  Blank lines form no
windows; they go with the passage around them.  Texts with fewer than three
lines stay as they are, and so do null texts.  Rows with the same id and text
count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tessera.llm.text_batches import map_texts, text_slices

WINDOW_LINES = 3


def line_windows(text: str, window_lines: int = WINDOW_LINES) -> list[tuple[bytes, int, int]]:
    """Hash, first and last line number of every window of a text."""
    lines = [(k, line) for k, raw in enumerate(text.split("\n")) if (line := raw.strip())]
    found = []
    for k in range(len(lines) - window_lines + 1):
        window = lines[k : k + window_lines]
        content = "\n".join(line for _, line in window).encode("utf-8", "surrogatepass")
        found.append((xxhash.xxh3_128_digest(content), window[0][0], window[-1][0]))
    return found


def cut_lines(text: str, covers: list[tuple[int, int]]) -> tuple[str, int]:
    """The text without the covered lines, and how many these are."""
    gone = set()
    done = -1
    for first, last in sorted(covers):
        gone.update(range(max(first, done + 1), last + 1))
        done = max(done, last)
    lines = text.split("\n")
    return "\n".join(line for k, line in enumerate(lines) if k not in gone), len(gone)


def repeated_windows(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """``(doc_id, text_hash, covers)``: the line ranges of each document that occurred before."""
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").where("text IS NOT NULL")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                rows = [(k, *w) for k, text in enumerate(part["text"].to_pylist())
                        for w in line_windows(text, window_lines)]
                places, hashes, firsts, lasts = zip(*rows) if rows else ((), (), (), ())
                of = pa.array(places, pa.int64())
                yield pa.record_batch(
                    [part["doc_id"].take(of), part["text_hash"].take(of), pa.array(hashes, pa.binary()),
                     pa.array(firsts, pa.int64()), pa.array(lasts, pa.int64())],
                    ["doc_id", "text_hash", "window", "first", "last"])

    found = map_texts(keyed, windows, "doc_id long, text_hash long, window binary, first long, last long")
    place = F.struct("doc_id", "text_hash", "first", "last")
    origins = found.groupBy("window").agg(F.min(place).alias("origin"), F.max(place).alias("end")).where("origin <> end")
    same_text = F.col("doc_id").eqNullSafe(F.col("origin.doc_id")) & (F.col("text_hash") == F.col("origin.text_hash"))
    later = found.join(origins.select("window", "origin"), "window").select(
        "doc_id", "text_hash",
        F.when(same_text, F.greatest("first", F.col("origin.last") + 1)).otherwise(F.col("first")).alias("first"),
        "last").where("first <= last")
    return later.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("first", "last")).alias("covers"))


def remove_repeated_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text`` and any others) with repeated passages cut from ``text``.

    ``removed_lines`` tells how many lines went; a column of that name in ``docs`` is replaced.
    """
    kept = docs.drop("removed_lines")
    found = repeated_windows(kept, window_lines).withColumnsRenamed({"doc_id": "of_doc", "text_hash": "of_text"})
    row = F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("row")
    paired = kept.select(row, "doc_id", F.xxhash64("text").alias("text_hash")).join(
        found, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_hash") == F.col("of_text")), "left")
    paired = paired.select("row.*", F.col("covers").alias("removed_lines"))
    text_at = kept.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                texts, counts = part["text"].to_pylist(), [0] * part.num_rows
                for k, covers in enumerate(part["removed_lines"].to_pylist()):
                    if covers:
                        texts[k], counts[k] = cut_lines(texts[k], [(c["first"], c["last"]) for c in covers])
                columns = [*part.columns[:-1], pa.array(counts, pa.int64())]
                columns[text_at] = pa.array(texts, pa.string())
                yield pa.record_batch(columns, part.schema.names)

    return map_texts(paired, cut, StructType([*kept.schema.fields]).add("removed_lines", LongType()))
