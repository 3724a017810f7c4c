"""Periodic runs of words, such as a passage that a text repeats several times in a row.

A run is a stretch of words with a smallest period, at least two periods and
``MIN_WORDS`` words long, that no neighbouring word extends.

Runs are found as maximal pairs: two places of a text from which the same
words follow, where neither the words before them nor those after are equal.
If the places are no further apart than the number of equal words, the pair
covers exactly one run with that distance as a period.  The pairs come from the
intervals of the text's suffix array, joined from the deepest up: joining two
intervals with ``depth`` common words pairs their places.  Places are kept in
order and in blocks with the same word before them, so a place meets only
partners that end on the left as well.

Null and empty texts have no runs.  Rows are handled one by one: repeated ids
and rows stay as they are, and an empty table gives no rows.  Columns other
than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_batches import map_texts, python_values, text_slices

MIN_WORDS = 12


def may_repeat(words: list[bytes], shared: int) -> bool:
    """Whether some ``shared`` words in a row occur twice, judged by their hashes; never false if they do."""
    if len(words) <= shared:
        return False
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    rows = len(words) - shared + 1
    mixed = np.zeros(rows, np.uint64)
    for k in range(shared):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + rows]
    mixed.sort()
    return bool((mixed[1:] == mixed[:-1]).any())


def suffix_order(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``ids`` in order, and how many values each shares with the one before.

    Suffixes are ranked by their first value, then by twice as many values in every step.  The last value must
    occur once.
    """
    order = np.argsort(ids, kind="stable")
    slots = np.arange(len(ids))
    rank = np.empty(len(ids), np.int64)
    new = np.ones(len(ids), bool)
    new[1:] = ids[order[1:]] != ids[order[:-1]]
    levels, width = [], 1
    while True:
        firsts = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        rank[order[slots]] = firsts
        levels.append((width, rank.astype(np.int32)))
        alone = new & np.append(new[1:], True)
        slots = slots[~alone]
        if not len(slots):
            break
        places = order[slots]
        group, following = rank[places], rank[places + width]
        sorting = np.lexsort((following, group))
        order[slots] = places[sorting]
        group, following = group[sorting], following[sorting]
        new = np.ones(len(slots), bool)
        new[1:] = (group[1:] != group[:-1]) | (following[1:] != following[:-1])
        width *= 2
    shared = np.zeros(len(ids), np.int64)
    one, other = order[:-1].copy(), order[1:].copy()
    for width, ranks in reversed(levels):
        equal = ranks[one] == ranks[other]
        one[equal] += width
        other[equal] += width
        shared[1:][equal] += width
    return order, shared


class Places:
    """Places of one suffix-array interval in order, and those of them that open a block.

    A block holds neighbouring places with the same word before them.
    """

    __slots__ = ("all", "heads")

    def __init__(self, place: int):
        self.all, self.heads = [place], [place]

    def add(self, place: int, before: list[int]) -> None:
        k = bisect_left(self.all, place)
        if k == 0 or before[self.all[k - 1]] != before[place]:
            insort(self.heads, place)
        if k < len(self.all):
            after = self.all[k]
            at = bisect_left(self.heads, after)
            is_head = at < len(self.heads) and self.heads[at] == after
            if is_head and before[after] == before[place]:
                del self.heads[at]
            elif not is_head and before[after] != before[place]:
                self.heads.insert(at, after)
        self.all.insert(k, place)

    def partners(self, place: int, reach: int, before: list[int]) -> Iterator[int]:
        """The places at most ``reach`` away that have another word before them."""
        k, end = bisect_left(self.all, place - reach), bisect_right(self.all, place + reach)
        while k < end:
            at = self.all[k]
            if before[at] != before[place]:
                yield at
                k += 1
            else:
                head = bisect_right(self.heads, at)
                k = bisect_left(self.all, self.heads[head], k) if head < len(self.heads) else end


def find_runs(words: list[bytes], min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by start and then period."""
    # Half of a run's words at least are shared by its first two periods' suffixes.
    shared_words = -(-min_words // 2)
    if not may_repeat(words, shared_words):
        return []
    numbers: dict[bytes, int] = {}
    ids = [numbers.setdefault(word, len(numbers)) for word in words]
    order, shared = suffix_order(np.array([*ids, len(numbers)], np.int64))
    before = [-1, *ids]
    periods: dict[tuple[int, int], int] = {}
    intervals: list[Places] = []
    depths: list[int] = []

    def join_last() -> None:
        depth, small, large = depths.pop(), intervals.pop(), intervals.pop()
        if len(small.all) > len(large.all):
            small, large = large, small
        for place in small.all:
            for other in large.partners(place, depth, before):
                period = abs(place - other)
                if period + depth >= min_words:
                    run = (min(place, other), depth + period)
                    periods[run] = min(period, periods.get(run, period))
        for place in small.all:
            large.add(place, before)
        intervals.append(large)

    for place, depth in zip(order.tolist(), shared.tolist()):
        if depth < shared_words:
            while depths:
                join_last()
            intervals = []
        else:
            while depths and depths[-1] >= depth:
                join_last()
            depths.append(depth)
        intervals.append(Places(place))
    while depths:
        join_last()
    return sorted((start, length, period) for (start, length), period in periods.items())


def without_repetitions(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, joined by spaces, that lie in no run or in the first period of every run that holds them."""
    kept, done = [], 0
    for first, last in sorted((start + period, start + length) for start, length, period in runs):
        if first > done:
            kept += words[done:first]
        done = max(done, last)
    return b" ".join(kept + words[done:])


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``runs`` (``start``, ``length`` and ``period`` in words, in order) and ``collapsed_text``.

    ``collapsed_text`` has one space between words and keeps one period of each run.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        for batch in batches:
            for part in text_slices(batch):
                runs, texts = [], []
                for text in python_values(part["text"]):
                    words = (text or "").encode("utf-8", "surrogatepass").split()
                    found = find_runs(words, min_words)
                    runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                    texts.append(without_repetitions(words, found))
                yield pa.record_batch([part["doc_id"], pa.array(runs, pa.list_(run)),
                                       pa.array(texts, pa.binary()).cast(pa.string())],
                                      ["doc_id", "runs", "collapsed_text"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), collapse,
                     f"doc_id {id_type}, runs array<struct<start:long,length:long,period:long>>, collapsed_text string")


def run_digests(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    # The longest run first; of equal ones that with the smallest start, then period.
    order = F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"], r["period"]))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, F.lit("\n")).otherwise(F.lit("")))
    found = collapse_runs(docs, min_words).withColumn("longest", F.array_min(order))
    length = -F.col("longest.shorter")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"), length.alias("length"), F.col("longest.period").alias("period"),
        F.expr("-1000 * longest.shorter div longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
