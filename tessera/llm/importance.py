"""Choosing training text like a target by importance resampling.

Words and pairs of neighbouring words are hashed into a fixed number of
buckets.  Two generative models hold the buckets' frequencies: one of the
target texts, one of all texts.  A text's weight is the mean log ratio of its
buckets' probabilities under both models, times a sharpness.  Adding Gumbel noise to
the weights and taking the largest sums draws texts without replacement, each
with a chance in proportion to its exponentiated weight.

The target model learns from all documents labelled as targets, or from
``MOST_TARGETS`` of them chosen by a hash of their ids if there are more.  The
other model and the weights cover every text.

Noise depends on the document's id and a seed, so a draw can be repeated.
Texts that are null or have no words weigh 0, like a text that both models find
equally likely.  Rows with equal ids are drawn one by one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.text_batches import map_texts, python_values, text_slices
from tessera.session import scratch_folder
from tessera.sources.snapshots import snapshot

BUCKETS = 1 << 16
SHARPNESS = 20.0
SEED = 11
#: Labelled documents that the target model learns from at most.  Their ids are sent to every task.
MOST_TARGETS = 500_000


def ngram_buckets(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and every pair of words, and the text each belongs to."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = split.flatten().dictionary_encode()
    distinct = python_values(words.dictionary.cast(pa.binary()))
    hashes = np.fromiter(map(zlib.crc32, distinct), np.uint64, len(distinct))[words.indices.to_numpy(zero_copy_only=False)]
    text_of = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    real = hashes != 0  # white space at a text's ends leaves empty words
    hashes, text_of = hashes[real], text_of[real]
    pairs = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ hashes[1:]) * np.uint64(0xFF51AFD7ED558CCD) >> np.uint64(33)
    together = text_of[:-1] == text_of[1:]
    found = np.concatenate([hashes, pairs[together]]) % np.uint64(buckets)
    return found.astype(np.int64), np.concatenate([text_of, text_of[:-1][together]])


def log_ratios(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Per bucket, the log of its probability in texts with ``is_target`` over that in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, buckets), np.int64)
        for batch in batches:
            for part in text_slices(batch):
                found, text_of = ngram_buckets(part["text"], buckets)
                target = np.array(part["is_target"].to_pylist(), bool)[text_of]
                totals += [np.bincount(found, minlength=buckets), np.bincount(found[target], minlength=buckets)]
        used = np.flatnonzero(totals[0])
        yield pa.record_batch([pa.array(used), *map(pa.array, totals[:, used])], ["bucket", "everything", "target"])

    rows = map_texts(docs.select("text", "is_target"), count, "bucket long, everything long, target long").groupBy(
        "bucket").agg(F.sum("everything").alias("everything"), F.sum("target").alias("target")).toPandas()
    counts = np.full((2, buckets), 1.0)  # one more than seen, so that nothing is impossible
    counts[:, rows["bucket"].to_numpy(np.int64)] += rows[["everything", "target"]].to_numpy(float).T
    everything, target = counts / counts.sum(axis=1, keepdims=True)
    return np.log(target / everything)


def weigh(docs: DataFrame, ratios: np.ndarray, sharpness: float = SHARPNESS) -> DataFrame:
    """``(doc_id, log_weight)`` of every text."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found, text_of = ngram_buckets(part["text"], len(ratios))
                sums = np.bincount(text_of, weights=ratios[found], minlength=part.num_rows)
                sizes = np.bincount(text_of, minlength=part.num_rows)
                yield pa.record_batch([part["doc_id"], pa.array(sharpness * sums / np.maximum(sizes, 1))],
                                      ["doc_id", "log_weight"])

    return map_texts(docs.select("doc_id", "text"), score, "doc_id long, log_weight double")


def gumbel_top(spark: SparkSession, weights: DataFrame, share: float, seed: int = SEED) -> DataFrame:
    """Draw a ``share`` of the rows of ``weights`` (``doc_id``, ``log_weight``).

    Adds ``draw``, the weight with its noise, ``draw_rank`` from 1, and ``selected``.
    """
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = weights.withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform)))
    # Ranks without gathering rows: each sorted part counts its own, and the parts before it are added.
    place = F.monotonically_increasing_id()
    ordered = drawn.orderBy(F.desc("draw"), "doc_id").withColumns(
        {"part": F.shiftright(place, 33), "place": place.bitwiseAND(F.lit((1 << 33) - 1)) + 1})
    ordered = snapshot(ordered, f"{scratch_folder(spark, 'gumbel-top')}/ordered")
    sizes = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    wanted = round(share * ordered.count())
    rank = F.col("start") + F.col("place")
    return ordered.join(F.broadcast(starts), "part").select(  # one row per sorted part
        "doc_id", "log_weight", "draw", rank.alias("draw_rank"), (rank <= wanted).alias("selected"))


def resample(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Weigh and draw documents like those that ``labels`` (``doc_id``, ``quality``, ``toxic``) calls good and harmless.

    The share drawn is that of good and harmless documents among the labelled ones.
    """
    good = F.coalesce((F.col("quality") == 1) & (F.col("toxic") == 0), F.lit(False))
    judged = labels.groupBy("doc_id").agg(F.min(good).alias("is_target"))
    share = judged.agg(F.avg(F.col("is_target").cast("double"))).first()[0] or 0.0
    targets = judged.where("is_target").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_TARGETS)
    marked = docs.select("doc_id", "text").join(F.broadcast(targets), "doc_id", "left").select(
        "doc_id", "text", F.coalesce("is_target", F.lit(False)).alias("is_target"))
    return gumbel_top(spark, weigh(docs, log_ratios(marked)), share)
