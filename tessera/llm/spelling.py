"""Grouping the spelling variants of a corpus's words.

Two words are near if they differ by one inserted, deleted or replaced letter.
A word's form is its most frequent near word, if that one is much more
frequent; following forms to the last gives the word's root.

Near words are found with an index of grams of variable length:

* The gram dictionary starts with all grams of ``SHORTEST`` letters.  A gram
  that more than a set number of words hold is too frequent to tell words
  apart, so it is also extended by every letter that follows it, up to
  ``LONGEST`` letters.
* A word is decomposed into the longest dictionary gram at each place, without
  grams that lie inside the one before.
* One edit changes only so many of a word's grams.  That number, worked out for
  every word and place of an edit, tells how few lists have to be merged: among
  one gram more than can be affected, the rarest first, one is always shared.
* Words so short that an edit may affect all their grams are compared among
  themselves by plain grams of ``SHORTEST`` letters, of which one edit leaves
  at least one in every word of six letters.
* Words that share a gram at fitting places are verified by edit distance.

Only ASCII capitals are lower-cased.  Null texts have no words, and an empty
table gives no rows.  Repeated rows count as often as they occur.  Columns other
than the text are ignored.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_batches import map_texts, python_values, text_slices
from tessera.session import scratch_folder
from tessera.sources.snapshots import snapshot

MIN_LETTERS = 6
MIN_COUNT = 5
#: A form is at least so many times as frequent as the word.
FORM_RATIO = 5

SHORTEST = 3
LONGEST = 6
#: A gram in more words than this is extended.
LIST_WORDS = 1000
#: At most so many grams of one length are extended, however many words there are.
MOST_EXTENDED = 100_000

#: Different words counted in a task before their counts are handed on.
COUNTED_WORDS = 200_000

# Bytes of Latin-1 text: letters from A to Z in lower case, a to z and U+00C0 to U+00FF as they are, the rest as spaces.
_LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256)
)


def letter_runs(text: str) -> list[bytes]:
    """The maximal runs of Latin letters of a text in Latin-1, with A to Z in lower case."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                text_column: str = "text") -> DataFrame:
    """``(word, n)``: the words of all texts with at least so many letters and occurrences."""

    def counted(counts: Counter) -> pa.RecordBatch:
        words = [w.decode("latin-1") for w in counts]
        return pa.record_batch([pa.array(words, pa.string()), pa.array(list(counts.values()), pa.int64())],
                               ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for part in text_slices(batch):
                for text in python_values(part["text"]):
                    if text:
                        counts.update([w for w in letter_runs(text) if len(w) >= min_letters])
                if len(counts) > COUNTED_WORDS:
                    yield counted(counts)
                    counts = Counter()
        yield counted(counts)

    found = map_texts(docs.select(F.col(text_column).alias("text")), count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class GramDictionary:
    """Grams of ``shortest`` letters, and those one letter longer than an extended gram."""

    def __init__(self, extended: dict[str, int], shortest: int = SHORTEST, longest: int = LONGEST):
        self.extended, self.shortest, self.longest = extended, shortest, longest
        self._ends = {gram[k:] for gram in extended for k in range(1, len(gram))}

    def grams(self, word: str) -> list[tuple[int, int]]:
        """Start and end of the word's grams, in order."""
        found, reach = [], 0
        for start in range(len(word) - self.shortest + 1):
            end = start + self.shortest
            while end < min(len(word), start + self.longest) and word[start:end] in self.extended:
                end += 1
            if end > reach:
                found.append((start, end))
                reach = end
        return found

    def most_affected(self, word: str, grams: list[tuple[int, int]]) -> int:
        """The most of the word's grams that one edit can take from it.

        These are the grams across the edit, and those beside it that a longer gram may swallow afterwards: one
        that runs into the edit from the left, or out of it to the right.
        """
        places = range(len(word) + 1)
        starts, ends = [start for start, _ in grams], [end for _, end in grams]
        kept, reached = [], []
        for place in places:
            since = next((k for k in range(max(0, place - self.longest + 1), place - self.shortest + 1)
                          if word[k:place] in self.extended), place)
            # The first grams, which end before the edit and which no longer gram swallows.
            kept.append(min(bisect_left(starts, since), bisect_right(ends, place)))
            until = next((k for k in range(min(len(word), place + self.longest - 1), place + self.shortest - 1, -1)
                          if word[place : k - 1] in self._ends), place)
            # Those and all that the edit affects, if the letters after it begin here.
            reached.append(max(bisect_left(starts, place), bisect_right(ends, until)))
        # An insertion before ``place`` leaves its letter; a deletion or replacement does not.
        return max(reached[rest] - kept[place] for place in places for rest in (place, min(place + 1, len(word))))

    def merged_lists(self, word: str) -> tuple[list[tuple[str, int]], bool]:
        """The grams, with their places, whose lists suffice to find near words; false if none may be shared."""
        grams = self.grams(word)
        affected = self.most_affected(word, grams)
        rarest = sorted((self.extended.get(word[a:b], 0), word[a:b], a) for a, b in grams)
        return [(gram, place) for _, gram, place in rarest[: affected + 1]], len(grams) > affected


def extended_grams(words: DataFrame, list_words: int = LIST_WORDS, shortest: int = SHORTEST,
                   longest: int = LONGEST) -> dict[str, int]:
    """The grams that many words hold, with their numbers.

    The limit rises with the vocabulary, so that no more than ``MOST_EXTENDED`` grams of a length can exceed it.
    """
    letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    limit = max(list_words, letters // MOST_EXTENDED)
    lengths = F.explode(F.sequence(F.lit(shortest), F.lit(longest - 1))).alias("size")
    starts = F.explode(F.sequence(F.lit(1), F.length("word") - F.col("size") + 1))
    grams = (
        words.select("word", lengths).where(F.length("word") >= F.col("size"))
        .select("word", "size", starts.alias("start"))
        .groupBy(F.substring("word", F.col("start"), F.col("size")).alias("gram")).count()
    )
    return {row["gram"]: row["count"] for row in grams.where(F.col("count") > limit).collect()}


def _key(gram: str, place: int, letters: int) -> int:
    return xxhash.xxh3_64_intdigest(f"{place} {letters} {gram}".encode()) - (1 << 63)


def letter_bits(word: str) -> int:
    """A bit for each letter, modulo 63, that the word holds."""
    return sum({1 << ord(letter) % 63 for letter in word})


def _list_keys(words: DataFrame, dictionary: GramDictionary) -> DataFrame:
    """``(word, letters, longer, key)``: the lists a word stands in, and those to look for words one letter ``longer``.

    Near words of the same length stand in a list together.  In a word with one more letter, the shared gram is at the
    same place or one further.  So the shorter of two words finds the longer one, and not the other way round as well.
    Words that one edit may leave without a shared gram have a row without a key besides.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "word", 1 << 18):
                found: list[tuple[str, int, bool, int | None]] = []
                for word in part["word"].to_pylist():
                    grams, shared = dictionary.merged_lists(word)
                    n, letters = len(word), letter_bits(word)
                    found += [(word, letters, False, _key(gram, at, n)) for gram, at in grams]
                    found += [(word, letters, True, _key(gram, at + moved, n + 1))
                              for gram, at in grams for moved in (0, 1)]
                    if not shared:
                        found.append((word, letters, False, None))
                columns = list(zip(*found)) or [(), (), (), ()]
                types = pa.string(), pa.int64(), pa.bool_(), pa.int64()
                yield pa.record_batch(list(map(pa.array, columns, types)), ["word", "letters", "longer", "key"])

    return map_texts(words.select("word"), keys, "word string, letters long, longer boolean, key long")


def _verified(keys: DataFrame) -> DataFrame:
    """``(word, near)`` for words that share a list and differ by one edit, each two once and the shorter first."""
    marked = keys.where("key IS NOT NULL")
    listed = marked.where("NOT longer").select(
        "key", F.col("word").alias("near"), F.col("letters").alias("near_letters"))
    # One edit takes one letter at most and brings one at most.  That is much quicker to see than the distance.
    alike = F.bit_count(F.col("letters").bitwiseXOR(F.col("near_letters"))) <= 2
    in_order = F.struct(F.length("word"), "word") < F.struct(F.length("near"), "near")
    return marked.select("key", "word", "letters").join(listed, "key").where(
        alike & in_order & (F.levenshtein("word", "near", 1) == 1)).select("word", "near")


def near_words(spark: SparkSession, words: DataFrame, list_words: int = LIST_WORDS) -> DataFrame:
    """``(word, near)`` for every two distinct words of ``words`` (``word``, six letters at least) one edit apart."""
    folder = scratch_folder(spark, "near-words")
    keys = snapshot(_list_keys(words, GramDictionary(extended_grams(words, list_words))), f"{folder}/keys")
    plain = snapshot(_list_keys(keys.where("key IS NULL").select("word"), GramDictionary({})), f"{folder}/plain")
    found = _verified(keys).unionByName(_verified(plain)).distinct()
    return found.unionByName(found.select(F.col("near").alias("word"), F.col("word").alias("near")))


def _roots(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """``(word, root)``: the last word reached by following ``forms`` (``word``, ``form``).

    Every step leads to a much more frequent word, so there are no circles.  Each pass doubles the steps taken.
    """
    folder = scratch_folder(spark, "spelling-roots")
    roots = snapshot(forms.select("word", F.col("form").alias("root")), f"{folder}/0")
    done, passes = False, 0
    while not done:
        passes += 1
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = roots.join(further, "root", "left")
        done = not moved.where("further IS NOT NULL").take(1)
        if not done:
            roots = snapshot(moved.select("word", F.coalesce("further", "root").alias("root")), f"{folder}/{passes}")
    return roots


def spelling_forms(spark: SparkSession, docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                   form_ratio: int = FORM_RATIO, list_words: int = LIST_WORDS) -> DataFrame:
    """Every frequent word of ``docs`` with its near words' number, its form and its root.

    ``word``, ``n`` (occurrences), ``n_near``, ``form`` and ``form_n`` (null without a form), ``root`` (the word
    itself without a form).  Of equally frequent near words the first in code-point order counts.
    """
    if min_letters < MIN_LETTERS:
        raise ValueError(f"words of fewer than {MIN_LETTERS} letters may share no gram with a near word")
    folder = scratch_folder(spark, "spelling")
    words = snapshot(word_counts(docs, min_letters, min_count), f"{folder}/words")
    near = near_words(spark, words, list_words).join(
        words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    is_form = -F.col("best.n") >= form_ratio * F.col("n")
    found = snapshot(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n"),
    ), f"{folder}/forms")
    roots = _roots(spark, found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
