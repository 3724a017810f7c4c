"""The corpus pipeline: from raw documents to token ids.

Each stage takes the session, the documents its predecessor kept and the
folder of the corpus's tables, and returns the documents it keeps; the last
one returns their token ids.  Between stages the documents are written and
read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe_text, decontamination, language, line_dedup, simhash
from tessera.llm.corpus_queries import word_tokenizer
from tessera.session import scratch_folder
from tessera.sources.snapshots import snapshot


# Texts of this length whose letters fit no language's profile better than this are not prose.
JUDGED_CHARS = 200
MIN_LANGUAGE_SCORE = 0.25


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a known language and name it; text without letters, or far from every language, goes."""
    found = language.identify_language(docs, language.learn_profiles(docs))
    fits = (F.col("score") >= MIN_LANGUAGE_SCORE) | (F.length("text") < JUDGED_CHARS)
    found = found.where((F.col("lang_pred") != language.UNKNOWN) & fits)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of lines that an earlier document has."""
    cut = line_dedup.remove_repeated_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    return simhash.first_of_each_group(spark, docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark questions."""
    return decontamination.remove_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    path = word_tokenizer()
    return bpe_text.decode(bpe_text.encode(docs, path), path)


STAGES = [
    ("language_identification", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicate_removal", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is stored under the checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        docs = snapshot(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
