"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes adds documents, takes them away, or replaces their counts.
Each becomes a signed row, so totals are plain sums and no batch ever rewrites
another.  A batch is added up before it is stored; a stored batch has one row
per group it touches.

``folder/changes`` holds the sums of every attempt to store a batch, and
``folder/batches`` one row per finished attempt.  Only finished attempts count,
and of several for one batch just one.  So a batch that is sent again, or that
died half way, changes nothing twice.

Null sources and languages form groups of their own; null counts are 0.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_batches import map_texts, text_slices
from tessera.llm.word_encoder import word_encoder
from tessera.session import scratch_folder
from tessera.sources.snapshots import path_exists, snapshot

GROUP = ["source", "lang", "tokenizer"]
#: A document without a count is taken to have so many characters a token.
CHARS_PER_TOKEN = 4


def count_tokens(docs: DataFrame, tokenizer_path: str, tokenizer: str) -> DataFrame:
    """``doc_id, source, lang, tokenizer, tokens`` of every text; null texts have none."""
    columns = docs.select("doc_id", "source", "lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            for part in text_slices(batch):
                _, offsets = encoder.encode(part["text"])
                yield pa.record_batch([*part.columns[:3], pa.array(np.diff(offsets))], ["doc_id", "source", "lang", "tokens"])

    counted = map_texts(columns, count, "doc_id long, source string, lang string, tokens long")
    return counted.withColumn("tokenizer", F.lit(tokenizer))


def added(counts: DataFrame) -> DataFrame:
    """Changes that bring new documents in."""
    return counts.select(*GROUP, F.lit(1).alias("documents"), F.coalesce("tokens", F.lit(0)).alias("tokens"))


def removed(counts: DataFrame) -> DataFrame:
    """Changes that take documents away; ``counts`` as they were added."""
    return added(counts).withColumns({"documents": -F.col("documents"), "tokens": -F.col("tokens")})


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace documents' counts or groups."""
    return removed(before).unionByName(added(after))


class TokenTotals:
    """The totals stored in a folder that this class alone writes to."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _finished(self) -> DataFrame:
        if not path_exists(self.spark, f"{self.folder}/batches"):
            return self.spark.createDataFrame([], "batch string, attempt string")
        return self.spark.read.schema("batch string, attempt string").parquet(f"{self.folder}/batches")

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Store a batch of changes; False if it was stored before."""
        if self._finished().where(F.col("batch") == batch).take(1):
            return False
        attempt = uuid.uuid4().hex
        sums = changes.groupBy(GROUP).agg(F.sum("documents").cast("long").alias("documents"),
                                          F.sum("tokens").cast("long").alias("tokens"))
        sums.write.parquet(f"{self.folder}/changes/attempt={attempt}")
        done = self.spark.createDataFrame([(batch, attempt)], "batch string, attempt string")
        done.coalesce(1).write.mode("append").parquet(f"{self.folder}/batches")
        return True

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, documents, tokens`` of every group that has documents or tokens left."""
        schema = "source string, lang string, tokenizer string, documents long, tokens long, attempt string"
        if not path_exists(self.spark, f"{self.folder}/changes"):
            return self.spark.createDataFrame([], schema).drop("attempt")
        changes = self.spark.read.schema(schema).parquet(f"{self.folder}/changes")
        counted = self._finished().groupBy("batch").agg(F.min("attempt").alias("attempt"))
        sums = changes.join(counted, "attempt", "left_semi").groupBy(GROUP).agg(
            F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents <> 0 OR tokens <> 0")


def corpus_token_totals(spark: SparkSession, docs: DataFrame, withdrawn: DataFrame, tokenizer_path: str,
                        tokenizer: str) -> DataFrame:
    """Totals of a whole corpus, first estimated from text lengths, then revised to exact counts.

    ``kept_documents`` and ``kept_tokens`` are what is left of them once the ``withdrawn`` documents (``doc_id``) are
    taken away."""
    folder = scratch_folder(spark, "token-totals")
    totals = TokenTotals(spark, f"{folder}/totals")
    length = F.coalesce("n_chars", F.length("text"), F.lit(0))
    estimates = docs.select("source", "lang", F.lit(tokenizer).alias("tokenizer"),
                            F.ceil(length / CHARS_PER_TOKEN).alias("tokens"))
    totals.commit("estimates", added(estimates))
    counts = snapshot(count_tokens(docs, tokenizer_path, tokenizer), f"{folder}/counts")
    totals.commit("exact counts", revised(estimates, counts))
    whole = snapshot(totals.totals(), f"{folder}/whole")
    totals.commit("withdrawn", removed(counts.join(withdrawn.select("doc_id").distinct(), "doc_id", "left_semi")))
    kept = totals.totals().withColumnsRenamed({"documents": "kept_documents", "tokens": "kept_tokens"})
    sums = ["documents", "tokens", "kept_documents", "kept_tokens"]
    return whole.unionByName(kept, allowMissingColumns=True).groupBy(GROUP).agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in sums])
