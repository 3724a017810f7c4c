"""Token ids stored as directly addressable codes.

An id is split into bytes.  Level 0 holds the lowest byte of every id, level 1
the next byte of those ids that have one, and so on.  A bitmap per level marks
the ids that go on in the next level, and a directory of running counts turns
a place in one level into the place in the next.  Any token can be read by a
few array look-ups, without decoding its block.

A folder of codes is a Parquet table of blocks, so Spark's writer commits it as
a whole, retries lost tasks, and any storage that Spark can write will do.
Texts lie in ascending order of their ids; a block holds a few megabytes of
text:

* ``shard``, ``block``: the writing task and the block's number within it;
* ``first_token``: tokens of the shard before this block;
* ``doc_ids``, ``lengths``: the block's texts, in order, and their tokens;
* ``levels``: per level ``chunks`` (bytes), ``more`` (the bitmap, lowest bit
  first) and ``ranks`` (set bits before every 64 bytes of the bitmap).

Null texts are empty.  Null ids come first, and texts with equal ids are
ordered by text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.text_batches import map_texts, text_slices
from tessera.llm.word_encoder import word_encoder
from tessera.session import scratch_folder

BLOCK_SCHEMA = """shard int, block int, first_token long, doc_ids array<long>, lengths array<long>,
    levels array<struct<chunks: binary, more: binary, ranks: binary>>"""
RANK_BYTES = 64
BLOCK_BYTES = 12 << 20


def to_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of an array of ids."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        higher = rest >> 8
        more = higher > 0
        bitmap = np.packbits(more, bitorder="little")
        padded = np.concatenate([bitmap, np.zeros(-len(bitmap) % RANK_BYTES, np.uint8)])
        counts = np.bitwise_count(padded).reshape(-1, RANK_BYTES).sum(axis=1, dtype=np.uint32)
        ranks = np.cumsum(counts, dtype=np.uint32) - counts
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "more": bitmap.tobytes(), "ranks": ranks.tobytes()})
        if not more.any():
            return levels
        rest = higher[more]


def all_tokens(levels: list[dict[str, bytes]]) -> np.ndarray:
    """Every id of a block."""
    rest = np.empty(0, np.uint32)
    for level in reversed(levels):
        ids = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(ids), bitorder="little").astype(bool)
        ids[more] |= rest << 8
        rest = ids
    return rest


def token_at(levels: list[dict[str, bytes]], place: int) -> int:
    """The id at a place of a block, read without decoding the others."""
    token, shift = 0, 0
    for level in levels:
        token |= level["chunks"][place] << shift
        byte, bit = divmod(place, 8)
        if not level["more"][byte] >> bit & 1:
            return token
        group = byte // RANK_BYTES
        before = level["more"][group * RANK_BYTES : byte] + bytes([level["more"][byte] & (1 << bit) - 1])
        rank = int.from_bytes(level["ranks"][4 * group : 4 * group + 4], "little")
        place, shift = rank + int.from_bytes(before, "little").bit_count(), shift + 8
    raise ValueError("the last level has an id that goes on")


def write_token_codes(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text, append ``end_id`` to it, and write all ids to a new ``folder``."""
    ordered = (
        docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = word_encoder(tokenizer_path), TaskContext.get().partitionId()
        block, written = 0, 0
        for batch in batches:
            for part in text_slices(batch, limit=BLOCK_BYTES):
                ids, offsets = encoder.encode(part["text"])
                lengths = np.diff(offsets) + 1
                row = {"shard": shard, "block": block, "first_token": written,
                       "doc_ids": part["doc_id"].to_pylist(), "lengths": lengths.tolist(),
                       "levels": to_levels(np.insert(ids, offsets[1:], end_id))}
                yield pa.RecordBatch.from_pylist([row], schema)
                block, written = block + 1, written + int(lengths.sum())

    level = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
    schema = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("first_token", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                        ("levels", pa.list_(level))])
    map_texts(ordered, blocks, BLOCK_SCHEMA).write.parquet(folder)


def _shard_starts(codes: DataFrame) -> DataFrame:
    """``(shard, shard_start)``: tokens in all earlier shards.  One row per writing task, so it is small."""
    totals = codes.groupBy("shard").agg(
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_start"))


def read_token_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every text of a folder: ``doc_id``, ``start`` (tokens of all texts before it) and ``token_ids``,
    its ids as little-endian unsigned 32-bit integers."""
    codes = spark.read.schema(BLOCK_SCHEMA).parquet(folder)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                ids = all_tokens(row["levels"])
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.record_batch(
                    [pa.array([row["shard"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(row["first_token"] + starts, pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    ["shard", "doc_id", "start", "token_ids"])

    found = codes.mapInArrow(texts, "shard int, doc_id long, start long, token_ids binary")
    return found.join(F.broadcast(_shard_starts(codes)), "shard").select(
        "doc_id", (F.col("start") + F.col("shard_start")).alias("start"), "token_ids")


def look_up_tokens(spark: SparkSession, folder: str, wanted: DataFrame) -> DataFrame:
    """The ids at places ``(doc_id, place)`` of single texts, places counted from 0: ``(doc_id, place, token)``.

    Places outside a text have no row.  Only the blocks asked for are read
    into Python, and their ids are not decoded.
    """
    codes = spark.read.schema(BLOCK_SCHEMA).parquet(folder)
    index = codes.select("shard", "block", F.posexplode("doc_ids").alias("k", "doc_id"), "lengths").select(
        "shard", "block", "doc_id", F.col("lengths")[F.col("k")].alias("length"),
        F.aggregate(F.slice("lengths", F.lit(1), F.col("k")), F.lit(0).cast("long"), lambda a, x: a + x).alias("start"))
    places = (
        wanted.select("doc_id", F.col("place").cast("long").alias("place")).join(index, "doc_id")
        .where("place >= 0 AND place < length")
        .select("shard", "block", "doc_id", "place", (F.col("start") + F.col("place")).alias("at"))
    )

    def pick(blocks: pa.Table, asked: pa.Table) -> pa.Table:
        levels = blocks["levels"].to_pylist()[0] if asked.num_rows else []
        tokens = [token_at(levels, at) for at in asked["at"].to_pylist()]
        return pa.table([asked["doc_id"], asked["place"], pa.array(tokens, pa.int64())], ["doc_id", "place", "token"])

    levels = spark.read.schema(BLOCK_SCHEMA).parquet(folder).select("shard", "block", "levels")
    return levels.groupBy("shard", "block").cogroup(
        places.groupBy("shard", "block")).applyInArrow(pick, "doc_id long, place long, token long")


def token_file_digests(spark: SparkSession, docs: DataFrame, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """Write all texts as token codes, read them back and report each text's place, length and checksum."""
    folder = scratch_folder(spark, "token-codes")
    write_token_codes(docs, folder, tokenizer_path, end_id)
    return read_token_codes(spark, folder).select(
        "doc_id", "start", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))
