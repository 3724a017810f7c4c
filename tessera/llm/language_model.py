"""A hierarchical Pitman-Yor language model, learned and applied by Spark.

The model seats every training word in a restaurant for its context, the word
before it.  Contexts with the same ending share a parent: each of their tables
sends one customer to the restaurant of that class.  The classes' tables in
turn send theirs to the root restaurant, whose own tables draw from a uniform
distribution over the vocabulary and one unknown word.  Words that a context
has not seen thus get the parent's probability.

The seating is sampled by Gibbs sweeps.  A sweep reseats every word's customers
given the tables of all other words, which matter only through a few totals per
restaurant.  So the counts are dealt out by word, each task samples its own
words, and only the restaurants' totals pass between sweeps.  There are as many
contexts as words, so their totals are a table: it is added up by context, and
each part gets back those of its own contexts.  Draws depend on
the part and the sweep alone: a task that is run again makes the same seating,
and no seating has to be stored.  A text's score uses the probabilities
averaged over the sampled seatings.

Texts are cut into slices of a few megabytes.  A slice sends each different
pair of word and context once to the part that owns the word and gets its
probability back, so frequent words cost no more than one row per slice.

Words are runs of anything but ASCII white space, with A-Z in lower case; every
text ends with one end token.  Null texts are empty and consist of that token.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_batches import map_texts, python_values, text_slices
from tessera.session import scratch_folder
from tessera.sources.snapshots import snapshot

#: Classes of preceding words, by their last three bytes.
CLASSES = 1024
#: A context's number has its class in the top bits and the word's hash in the others.
CLASS_SHIFT = 54
SLICE_BYTES = 8 << 20
SWEEPS = 4
#: The first sweeps, whose seatings are not used.
BURN_IN = 1
CONCENTRATION = 1.0

SLICE_SCHEMA = """slice long, part int, words binary, contexts binary, context_of binary, counts binary,
    doc_ids array<long>, held_out array<boolean>, lengths binary, cells binary"""
PART_SCHEMA = """part int, word_cells binary, contexts binary, context_of binary, counts binary,
    slices array<long>, sizes array<long>, asked binary"""
#: Sums by context on their way to the task that adds them up (``owner``), and one row a part with the small totals.
SUMS_SCHEMA = "part int, owner int, sweep int, contexts binary, sums binary, totals array<double>"
#: The number under which the contexts' customers pass; their tables have that of the sweep they precede.
CUSTOMERS = -1


@dataclass
class Totals:
    """What a sweep needs to know of the classes' restaurants and the root."""

    customers: np.ndarray  # per class
    tables: np.ndarray  # per class
    root_customers: float
    root_tables: float
    words: float  # different words in training


def packed(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit integers byte by byte: all first bytes, then all second ones.  Small numbers compress well so."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all texts in a row: each token's word, each text's number of tokens, and each word's hash and number as a context."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    found = split.flatten().dictionary_encode()
    distinct = [b"", *python_values(found.dictionary.cast(pa.binary()))]  # the empty word is the end token
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in distinct), np.uint64, len(distinct))
    classes = np.fromiter((zlib.crc32(w[-3:]) % CLASSES for w in distinct), np.uint64, len(distinct))
    contexts = classes << np.uint64(CLASS_SHIFT) | hashes >> np.uint64(64 - CLASS_SHIFT)
    codes = found.indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1
    text_of = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    real = hashes[codes] != hashes[0]  # white space at a text's ends leaves empty words
    codes, text_of = codes[real], text_of[real]
    lengths = np.bincount(text_of, minlength=len(texts)) + 1
    tokens = np.zeros(int(lengths.sum()), np.int64)
    tokens[np.arange(len(codes)) + text_of] = codes
    return tokens, lengths, hashes, contexts


def slice_rows(part: pa.RecordBatch, number: int, parts: int) -> list[dict]:
    """A slice's different pairs of word and context, by part, and which of them its texts consist of."""
    tokens, lengths, hashes, numbers = tokens_of(part["text"])
    before = np.concatenate([[0], tokens[:-1]])
    pairs, of_token = np.unique(tokens * len(hashes) + before, return_inverse=True)
    held_out = np.array(part["held_out"].to_pylist(), bool)
    counts = np.bincount(of_token, weights=np.repeat(~held_out, lengths), minlength=len(pairs)).astype(np.uint32)
    words, contexts = hashes[pairs // len(hashes)], numbers[pairs % len(hashes)]
    owner = (words % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((contexts, words, owner))
    place = np.empty(len(order), np.uint32)
    place[order] = np.arange(len(order), dtype=np.uint32)
    bounds = np.searchsorted(owner[order], np.arange(parts + 1))
    rows = []
    for p, (a, b) in enumerate(zip(bounds, bounds[1:])):
        if b > a:
            known, context_of = np.unique(contexts[order[a:b]], return_inverse=True)
            rows.append({"slice": number, "part": p, "words": words[order[a:b]].tobytes(), "contexts": known.tobytes(),
                         "context_of": packed(context_of), "counts": counts[order[a:b]].tobytes()})
    return [*rows, {"slice": number, "doc_ids": part["doc_id"].to_pylist(), "held_out": held_out.tolist(),
                    "lengths": lengths.astype(np.uint32).tobytes(), "cells": packed(place[of_token])}]


def merge_part(rows: pa.Table) -> dict:
    """All slices' counts of one part, added up per word and context, with where each slice's pairs went."""
    rows = rows.sort_by("slice")
    words, counts = (np.frombuffer(b"".join(rows[name].to_pylist()), kind) for name, kind in
                     (("words", np.uint64), ("counts", np.uint32)))
    contexts = np.concatenate([np.frombuffer(known, np.uint64)[unpacked(of)] for known, of in
                               zip(rows["contexts"].to_pylist(), rows["context_of"].to_pylist())])
    order = np.lexsort((contexts, words))
    new_word = np.diff(words[order], prepend=words[order[0]] ^ np.uint64(1)) != 0
    new_cell = new_word | (np.diff(contexts[order], prepend=contexts[order[0]] ^ np.uint64(1)) != 0)
    cell = np.empty(len(order), np.uint32)
    cell[order] = np.cumsum(new_cell) - 1
    known, context_of = np.unique(contexts[order][new_cell], return_inverse=True)
    return {
        "part": rows["part"][0].as_py(),
        "word_cells": packed(np.bincount((np.cumsum(new_word) - 1)[new_cell])),
        "contexts": known.tobytes(),
        "context_of": packed(context_of),
        "counts": np.bincount(cell, weights=counts).astype(np.uint64).tobytes(),
        "slices": rows["slice"].to_pylist(),
        "sizes": [len(x) // 8 for x in rows["words"].to_pylist()],
        "asked": packed(np.diff(cell, prepend=np.uint32(0))),
    }


def seat(customers: np.ndarray, new_table: np.ndarray, discount: float, draws: np.random.Generator) -> np.ndarray:
    """Tables that so many customers for one dish take, each joining one of them or opening a new one.

    ``new_table`` weighs opening a table against the customers already seated.  Customers come in groups that
    double in size, and those of a group do not see each other.
    """
    tables = np.minimum(customers, 1)
    seated, open_ = 1, np.flatnonzero(customers > 1)
    while len(open_):
        group = np.minimum(customers[open_] - seated, seated)
        weight = new_table[open_]
        tables[open_] += draws.binomial(group, weight / (seated - discount * tables[open_] + weight))
        seated *= 2
        open_ = open_[customers[open_] > seated]
    return tables


class Part:
    """The words of one part with their customers in every context.

    A cell is a word in a context; a word's cells in contexts of one class lie side by side and form a class cell.
    """

    def __init__(self, row: dict):
        self.number = row["part"]
        self.contexts = np.frombuffer(row["contexts"], np.uint64)
        self.context_of = unpacked(row["context_of"])
        self.counts = np.frombuffer(row["counts"], np.uint64).astype(np.int64)
        word_cells = unpacked(row["word_cells"])
        self.n_words = len(word_cells)
        word_of = np.repeat(np.arange(self.n_words, dtype=np.uint32), word_cells)
        self.word_counts = np.bincount(word_of, weights=self.counts, minlength=self.n_words)
        classes = (self.contexts >> np.uint64(CLASS_SHIFT)).astype(np.uint16)[self.context_of]
        new = np.ones(len(classes), bool)
        new[1:] = (word_of[1:] != word_of[:-1]) | (classes[1:] != classes[:-1])
        self.class_cell = (np.cumsum(new) - 1).astype(np.uint32)
        self.word_of, self.classes = word_of[new], classes[new]

    def class_customers(self, tables: np.ndarray) -> np.ndarray:
        """Customers that the contexts' tables send to their classes, per class cell."""
        return np.bincount(self.class_cell, weights=tables, minlength=len(self.classes)).astype(np.int64)

    def root_customers(self, class_tables: np.ndarray) -> np.ndarray:
        """Customers that the classes' tables send to the root, per word."""
        return np.bincount(self.word_of, weights=class_tables, minlength=self.n_words).astype(np.int64)

    def probabilities(self, class_tables: np.ndarray, root_tables: np.ndarray, totals: Totals, discount: float) -> np.ndarray:
        """Each word's probability in the root restaurant; ``totals`` are those of the same seating."""
        inherited = (CONCENTRATION + discount * totals.root_tables) / (totals.words + 1)
        return (self.root_customers(class_tables) - discount * root_tables + inherited) / (
            CONCENTRATION + totals.root_customers)

    def class_probabilities(self, tables: np.ndarray, class_tables: np.ndarray, root: np.ndarray, totals: Totals,
                            discount: float) -> np.ndarray:
        """Each class cell's probability in its class, given the words' in the root."""
        inherited = (CONCENTRATION + discount * totals.tables[self.classes]) * root[self.word_of]
        return (self.class_customers(tables) - discount * class_tables + inherited) / (
            CONCENTRATION + totals.customers[self.classes])

    def start(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The seating with one table for each dish in each restaurant."""
        tables = np.minimum(self.counts, 1)
        return tables, np.minimum(self.class_customers(tables), 1), np.minimum(self.word_counts, 1).astype(np.int64)

    def seatings(self, history: list[Totals], taken: dict[int, np.ndarray],
                 discount: float, class_discount: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per sweep: tables of each cell, of each class cell, and the root's tables of each word.

        ``history`` has the totals before each sweep, and ``taken`` the tables of this part's contexts; the first are
        those of one table for everything.
        """
        tables, class_tables, root_tables = self.start()
        for sweep, totals in enumerate(history):
            draws = np.random.default_rng([sweep, self.number])
            root = self.probabilities(class_tables, root_tables, totals, discount)
            parent = self.class_probabilities(tables, class_tables, root, totals, class_discount)
            weight = (CONCENTRATION + discount * taken[sweep])[self.context_of] * parent[self.class_cell]
            tables = seat(self.counts, weight, discount, draws)
            weight = (CONCENTRATION + class_discount * totals.tables[self.classes]) * root[self.word_of]
            class_tables = seat(self.class_customers(tables), weight, class_discount, draws)
            weight = np.full(self.n_words, (CONCENTRATION + discount * totals.root_tables) / (totals.words + 1))
            root_tables = seat(self.root_customers(class_tables), weight, discount, draws)
            yield tables, class_tables, root_tables

    def sums(self, values: np.ndarray, sweep: int, owners: int) -> list[dict]:
        """The cells' values summed by context, for the tasks that add them up over all parts."""
        sums = np.bincount(self.context_of, weights=values, minlength=len(self.contexts))
        owner = self.contexts % np.uint64(owners)
        return [{"part": self.number, "owner": k, "sweep": sweep, "contexts": self.contexts[at].tobytes(),
                 "sums": sums[at].astype(np.int64).tobytes()}
                for k in np.unique(owner).tolist() for at in [np.flatnonzero(owner == k)]]

    def received(self, answers: pa.Table, owners: int) -> dict[int, np.ndarray]:
        """The sums over all parts, per sweep in the order of this part's contexts."""
        owner, found = self.contexts % np.uint64(owners), {}
        places = {k: np.flatnonzero(owner == k) for k in np.unique(owner).tolist()}
        for row in answers.to_pylist():
            sums = found.setdefault(row["sweep"], np.zeros(len(self.contexts), np.int64))
            sums[places[row["owner"]]] = np.frombuffer(row["sums"], np.int64)
        return found


def add_up(rows: pa.Table) -> pa.Table:
    """All parts' sums of one owner's contexts, added up and sent back to each part."""
    contexts = [np.frombuffer(x, np.uint64) for x in rows["contexts"].to_pylist()]
    known, of = np.unique(np.concatenate(contexts), return_inverse=True)
    total = np.zeros(len(known), np.int64)
    np.add.at(total, of, np.frombuffer(b"".join(rows["sums"].to_pylist()), np.int64))
    ends = np.cumsum([len(x) for x in contexts])
    return rows.select(["part", "owner", "sweep"]).append_column(
        "sums", pa.array([total[of[end - len(x) : end]].tobytes() for x, end in zip(contexts, ends)], pa.binary()))


def _restaurant_totals(part: Part, tables: np.ndarray, class_tables: np.ndarray, root_tables: np.ndarray) -> np.ndarray:
    sent = part.class_customers(tables)
    customers, taken = (np.bincount(part.classes, weights=x, minlength=CLASSES) for x in (sent, class_tables))
    return np.concatenate([customers, taken,
                           [class_tables.sum(), root_tables.sum(), (part.word_counts > 0).sum(),
                            part.counts.sum(), *((x == k).sum() for x in (part.counts, sent) for k in (1, 2))]])


def _discount(once: float, twice: float) -> float:
    """The discount that fits so many dishes with one customer and with two."""
    return min(0.95, max(0.05, once / (once + 2 * twice or 1.0)))


def _added_totals(sums: DataFrame) -> np.ndarray:
    """The parts' small totals, added up."""
    total = np.zeros(2 * CLASSES + 8)
    for r in sums.select(F.posexplode("totals").alias("k", "x")).groupBy("k").agg(F.sum("x").alias("x")).collect():
        total[r.k] = r.x
    return total


def _as_totals(v: np.ndarray) -> Totals:
    return Totals(v[:CLASSES], v[CLASSES : 2 * CLASSES], *v[2 * CLASSES : 2 * CLASSES + 3].tolist())


def score_texts(spark: SparkSession, docs: DataFrame, sweeps: int = SWEEPS, burn_in: int = BURN_IN) -> DataFrame:
    """Learn from the rows of ``docs`` (``doc_id``, ``text``, ``held_out``) that are not held out, and score all.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens met in training), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word counts alone), ``score`` (the model's log10 probability)
    and ``perplexity`` by the model.
    """
    folder = scratch_folder(spark, "language-model")
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.coalesce("held_out", F.lit(False)).alias("held_out"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_slices(batch, limit=SLICE_BYTES):
                yield pa.RecordBatch.from_pylist(slice_rows(part, number, n_parts), slice_schema)
                number += 1

    binary, longs = pa.binary(), pa.list_(pa.int64())
    slice_schema = pa.schema([("slice", pa.int64()), ("part", pa.int32()), ("words", binary), ("contexts", binary),
                              ("context_of", binary), ("counts", binary), ("doc_ids", longs), ("held_out", pa.list_(pa.bool_())),
                              ("lengths", binary), ("cells", binary)])
    part_schema = pa.schema([("part", pa.int32()), ("word_cells", binary), ("contexts", binary), ("context_of", binary),
                             ("counts", binary), ("slices", longs), ("sizes", longs), ("asked", binary)])
    sums_schema = pa.schema([("part", pa.int32()), ("owner", pa.int32()), ("sweep", pa.int32()), ("contexts", binary),
                             ("sums", binary), ("totals", pa.list_(pa.float64()))])
    slices = snapshot(map_texts(texts, cut, SLICE_SCHEMA), f"{folder}/slices")
    parts = snapshot(
        slices.where("part IS NOT NULL").select("slice", "part", "words", "contexts", "context_of", "counts").groupBy("part")
        .applyInArrow(lambda rows: pa.Table.from_pylist([merge_part(rows)], part_schema), PART_SCHEMA),
        f"{folder}/parts")

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                part = Part(row)
                seating = part.start()
                yield pa.RecordBatch.from_pylist(
                    [*part.sums(part.counts, CUSTOMERS, n_parts), *part.sums(seating[0], 0, n_parts),
                     {"part": part.number, "totals": _restaurant_totals(part, *seating).tolist()}], sums_schema)

    def passed(sums: DataFrame, sweep: int) -> tuple[np.ndarray, DataFrame]:
        """Small totals, and the table of the contexts' totals for each part."""
        sums = snapshot(sums, f"{folder}/sums-{sweep}")
        by_context = sums.where("owner IS NOT NULL").drop("totals").groupBy("owner", "sweep").applyInArrow(
            add_up, "part int, owner int, sweep int, sums binary")
        return _added_totals(sums.where("owner IS NULL")), snapshot(by_context, f"{folder}/contexts-{sweep}")

    seated = parts.select("part", "word_cells", "contexts", "context_of", "counts")
    start, by_context = passed(seated.mapInArrow(first, SUMS_SCHEMA), 0)
    train_tokens = float(start[-5])
    # Classes get one customer a table, not one a word, so their counts need a discount of their own.
    discount, class_discount = _discount(*start[-4:-2]), _discount(*start[-2:])
    history = [_as_totals(start)]
    for sweep in range(1, sweeps + 1):
        def resampled(own: pa.Table, answers: pa.Table) -> pa.Table:
            part = Part(own.to_pylist()[0])
            *_, seating = part.seatings(history, part.received(answers, n_parts), discount, class_discount)
            return pa.Table.from_pylist(
                [*part.sums(seating[0], sweep, n_parts),
                 {"part": part.number, "totals": _restaurant_totals(part, *seating).tolist()}], sums_schema)

        sums = seated.groupBy("part").cogroup(by_context.groupBy("part")).applyInArrow(resampled, SUMS_SCHEMA)
        totals, latest = passed(sums, sweep)
        history.append(_as_totals(totals))
        by_context = by_context.unionByName(latest)
    n_words = history[0].words

    def answer(own: pa.Table, answers: pa.Table) -> pa.Table:
        row = own.to_pylist()[0]
        part = Part(row)
        received = part.received(answers, n_parts)
        mean = np.zeros(len(part.counts))
        seatings = part.seatings(history[:-1], received, discount, class_discount)
        for sweep, (tables, class_tables, root_tables) in enumerate(seatings):
            if sweep >= burn_in:
                at = history[sweep + 1]
                root = part.probabilities(class_tables, root_tables, at, discount)
                parent = part.class_probabilities(tables, class_tables, root, at, class_discount)
                inherited = (CONCENTRATION + discount * received[sweep + 1])[part.context_of] * parent[part.class_cell]
                mean += (part.counts - discount * tables + inherited) / (
                    CONCENTRATION + received[CUSTOMERS])[part.context_of]
        logs = np.log10(mean / (sweeps - burn_in)).astype(np.float32)
        known = part.word_counts[part.word_of].astype(np.uint32)[part.class_cell]
        asked = np.cumsum(unpacked(row["asked"]), dtype=np.uint32)
        cells = np.split(asked, np.cumsum(row["sizes"])[:-1])
        return pa.table({"slice": pa.array(row["slices"], pa.int64()),
                         "part": pa.array([part.number] * len(cells), pa.int32()),
                         "logs": pa.array([logs[x].tobytes() for x in cells], binary),
                         "known": pa.array([packed(known[x]) for x in cells], binary)})

    def finish(texts: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("part")
        row = texts.to_pylist()[0]
        cells, lengths = unpacked(row["cells"]), np.frombuffer(row["lengths"], np.uint32).astype(np.int64)
        logs = np.frombuffer(b"".join(answers["logs"].to_pylist()), np.float32).astype(float)[cells]
        known = np.concatenate([unpacked(x) for x in answers["known"].to_pylist()])[cells].astype(float)
        starts = np.cumsum(lengths) - lengths
        base = np.log10((known + 0.5) / (train_tokens + 0.5 * (n_words + 1)))
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": pa.array(row["held_out"], pa.bool_()),
            "n_tokens": lengths, "n_known": np.add.reduceat((known > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(logs, starts)})

    answers = parts.groupBy("part").cogroup(by_context.groupBy("part")).applyInArrow(
        answer, "slice long, part int, logs binary, known binary")
    kept = slices.where("part IS NULL").select("slice", "doc_ids", "held_out", "lengths", "cells")
    scored = kept.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(
        finish, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(int(train_tokens)).cast("long").alias("train_tokens"),
                         "base_score", "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))
