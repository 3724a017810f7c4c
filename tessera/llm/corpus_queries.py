"""The operators applied to a folder of Parquet tables.

Each function takes the session and the folder that holds ``documents.parquet``
and its companions, and works on whole tables.  The tokenizer files lie in the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import (
    bpe_text,
    decontamination,
    importance,
    language,
    language_model,
    line_dedup,
    nearest,
    simhash,
    token_codes,
    token_totals,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_tokenizer() -> str:
    """The tokenizer whose tokens part words at white space."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_totals_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens by source, language and tokenizer, of all documents and of those not labelled toxic."""
    toxic = _table(spark, folder, "labels").where("toxic = 1")
    path = word_tokenizer()
    name = os.path.basename(path).removesuffix(".json")
    return token_totals.corpus_token_totals(spark, _table(spark, folder, "documents"), toxic, path, name)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to those judged good, and whether it is drawn for training."""
    return importance.resample(spark, _table(spark, folder, "documents"), _table(spark, folder, "labels"))


def token_file(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in the corpus's token file, with a checksum of its ids."""
    return token_codes.token_file_digests(spark, _table(spark, folder, "documents"), word_tokenizer())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark questions, as they are or with other numbers, names and units."""
    return decontamination.benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return simhash.near_duplicates_of_documents(spark, _table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return language.languages_of_documents(_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    return bpe_text.encoding_digests(_table(spark, folder, "documents"), word_tokenizer())


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages of lines that occurred before."""
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a language model learned from four fifths of the documents."""
    docs = _table(spark, folder, "documents")
    held_out = language.held_out(folds=5)
    return language_model.score_texts(spark, docs.select("doc_id", "text", held_out.alias("held_out")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all embeddings."""
    vectors = nearest.usable_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return nearest.nearest(vectors.where("vec_id % 20 = 0"), vectors)
