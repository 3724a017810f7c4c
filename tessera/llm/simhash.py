"""Near-duplicate texts by SimHash fingerprints of 64 bits.

A fingerprint has a bit set where more than half of the text's word shingles
have it set in their hash.  Texts whose fingerprints differ in few bits are
linked, and linked texts form groups.

Links are found with an inverted index on the fingerprints' bytes and their
positions.  Two fingerprints that differ in at most ``max_bits`` bits share at
least ``8 - max_bits`` bytes in their positions.  So the index has one list
per choice of that many positions and their bytes: two fingerprints that share
a list have reached the guaranteed number of matching bytes, and all others
never meet.  A list holds different fingerprints that agree in all but
``max_bits`` bytes, so its length is bounded however many texts there are.
Within a list the differing bits are counted, and only as many links are kept
as hold the list's groups together.

Null and empty texts have the fingerprint zero and are linked like any other.
Rows with equal ids count as one document that may have several texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_batches import map_texts, text_slices
from tessera.operators.graph import connected_components
from tessera.session import scratch_folder
from tessera.sources.snapshots import snapshot

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text as an unsigned integer."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle_words))) if len(words) > shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), HASH_SEED) for s in shingles], np.uint64)
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 8192):
        octets = hashes[k : k + 8192].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` for every row; the fingerprint's 64 bits as a signed long."""
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = np.array([fingerprint(t, shingle_words) for t in part["text"].to_pylist()], np.uint64)
                yield pa.record_batch([part["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return map_texts(texts, mark, "doc_id long, fingerprint long")


def _positional_bytes(max_bits: int) -> F.Column:
    """The lists of the byte index that a fingerprint belongs to: the positions' number and their masked bytes."""
    lists = []
    for k, positions in enumerate(combinations(range(8), 8 - max_bits)):
        mask = sum(0xFF << 8 * p for p in positions)
        signed = mask - (1 << 64) if mask >> 63 else mask
        lists.append(F.struct(F.lit(k).alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("bytes")))
    return F.explode(F.array(*lists))


def spanning_links(prints: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """Pairs within ``max_bits`` bits of each other, as many as hold each group together and no more."""
    left, src, dst = prints, [], []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            near = np.bitwise_count(left ^ one) <= max_bits
            if near.any():
                found = left[near]
                src += [int(one)] * len(found)
                dst += found.tolist()
                queue += list(found)
                left = left[~near]
    return src, dst


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(src, dst)`` between different fingerprints; its groups are those of all pairs within ``max_bits`` bits."""
    lists = (
        prints.select("fingerprint").distinct()
        .select("fingerprint", _positional_bytes(max_bits).alias("list"))
        .groupBy("list").agg(F.collect_list("fingerprint").alias("prints"))
        .where(F.size("prints") > 1).select("prints")
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src, dst = [], []
            for row in batch["prints"]:
                one, other = spanning_links(row.values.to_numpy(), max_bits)
                src += one
                dst += other
            yield pa.record_batch([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])

    return lists.mapInArrow(verify, "src long, dst long").distinct()


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """Every row's ``doc_id``, ``fingerprint`` (long), ``component_id``, the smallest id in its group, and ``group``.

    ``group`` is a fingerprint of the group, and tells groups apart also where different texts share an id.
    """
    folder = scratch_folder(spark, "simhash")
    prints = snapshot(fingerprints(docs, shingle_words), f"{folder}/prints")
    links = snapshot(fingerprint_links(prints, max_bits), f"{folder}/links")
    groups = connected_components(spark, links).select(F.col("id").alias("fingerprint"), "component")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    grouped = firsts.join(groups, "fingerprint")
    component_firsts = grouped.groupBy("component").agg(F.min("first").alias("component_first"))
    known = grouped.join(component_firsts, "component").select("fingerprint", "component", "component_first")
    ids = firsts.join(known, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_first", "first").alias("component_id"),
        F.coalesce("component", "fingerprint").alias("group"))
    return prints.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id", "group")


def near_duplicates_of_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Groups of near-duplicate documents, with fingerprints as 16 hexadecimal digits."""
    found = near_duplicate_groups(spark, docs)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def first_of_each_group(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row of ``docs`` per group of near-duplicates: that with the smallest ``doc_id``.

    Documents without an id are each kept.  Rows that share an id are told apart by their fingerprints.
    """
    groups = snapshot(near_duplicate_groups(spark, docs.where("doc_id IS NOT NULL")),
                      f"{scratch_folder(spark, 'simhash-groups')}/groups")
    firsts = groups.where("doc_id = component_id").groupBy("group", "doc_id").agg(F.min("fingerprint").alias("fingerprint"))
    kept = docs.join(firsts, "doc_id", "left_semi")
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.take(1):
        shared = kept.join(repeated, "doc_id", "left_semi").withColumn("text_hash", F.xxhash64("text"))
        prints = fingerprints(shared.dropDuplicates(["text_hash"]), id_column="text_hash").withColumnRenamed("doc_id", "text_hash")
        told_apart = shared.join(prints, "text_hash").join(firsts, ["doc_id", "fingerprint"], "left_semi")
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(
            told_apart.dropDuplicates(["doc_id", "fingerprint"]).select(docs.columns))
    return kept.unionByName(docs.where("doc_id IS NULL"))
