"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are
bound into one vector: the first letter's vector is rotated by two places and
the second's by one, and all three are multiplied.  The sum of these vectors
over a text, its bundle, tells which letter sequences the text uses.  A
language's profile is the bundle of its training texts; a text gets the
language whose profile has the largest cosine with its own bundle.

Anything but letters parts words, and a word's ends count as letters of their
own.  Case does not matter.  Texts that are null or have no letter get the
language ``und`` and score 0, as do all texts when nothing was learned.  Ties
go to the first language in alphabetical order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from tessera.llm.text_batches import keep_one, map_texts, text_slices

DIMENSIONS = 1024
UNKNOWN = "und"
SEED = 7


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Per code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


class SequenceVectors:
    """The bound vectors of letter triples, made when first met and then kept."""

    MOST_KEPT = 40_000

    def __init__(self, dimensions: int):
        self.dimensions = dimensions
        self._forget()

    def _forget(self) -> None:
        self._letter: dict[int, np.ndarray] = {}
        self._place: dict[int, int] = {}
        self._bound = np.empty((self.MOST_KEPT, self.dimensions), np.int8)  # takes memory as rows are filled

    def letter(self, code: int) -> np.ndarray:
        if code not in self._letter:
            bits = np.random.default_rng([SEED, code]).integers(0, 2, self.dimensions)
            self._letter[code] = (2 * bits - 1).astype(np.int8)
        return self._letter[code]

    def of(self, triples: np.ndarray) -> np.ndarray:
        """One row per triple code."""
        if len(self._place) + len(triples) > self.MOST_KEPT:
            self._forget()
        triples = triples.tolist()
        for t in triples:
            if t not in self._place:
                k = self._place[t] = len(self._place)
                a, b, c = (self.letter(t >> s & 0x1FFFFF) for s in (42, 21, 0))
                self._bound[k] = np.roll(a, 2) * np.roll(b, 1) * c
        return self._bound[[self._place[t] for t in triples]].astype(np.float32)


def _vectors(dimensions: int) -> SequenceVectors:
    return keep_one(("letter vectors", dimensions), lambda: SequenceVectors(dimensions))


def letter_triples(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct triples around the letters of a text, and how often each occurs."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    codes = np.where(_letters()[codes], codes, 0)
    triples = (codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:])[codes[1:-1] > 0]
    return np.unique(triples, return_counts=True)


def bundle(text: str, dimensions: int) -> np.ndarray | None:
    """The sum of a text's bound vectors, or None if it has no letter."""
    triples, counts = letter_triples(text)
    if not len(triples):
        return None
    vectors = _vectors(dimensions)
    total = np.zeros(dimensions, np.float64)
    for k in range(0, len(triples), 1024):
        total += counts[k : k + 1024].astype(np.float32) @ vectors.of(triples[k : k + 1024])
    return total


def learn_profiles(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
                   dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """The profile of every language named in ``docs``, as unit vectors.

    Tasks bundle their own texts first.  What reaches the driver is one vector
    per language.
    """
    known = docs.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).where(
        "text IS NOT NULL AND lang IS NOT NULL")

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                if (found := bundle(text, dimensions)) is not None:
                    totals[lang] = totals.get(lang, 0) + found / np.linalg.norm(found)
        for lang, total in totals.items():
            yield pa.record_batch([pa.array([lang]), pa.array([total.tolist()])], ["lang", "total"])

    rows = (
        map_texts(known, partial, "lang string, total array<double>")
        .select("lang", F.posexplode("total").alias("place", "value"))
        .groupBy("lang", "place").agg(F.sum("value").alias("value")).collect()
    )
    profiles = {lang: np.zeros(dimensions) for lang in sorted({r.lang for r in rows})}
    for r in rows:
        profiles[r.lang][r.place] = r.value
    return {lang: v / (np.linalg.norm(v) or 1.0) for lang, v in profiles.items()}


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], text_column: str = "text",
                      dimensions: int = DIMENSIONS) -> DataFrame:
    """The rows of ``docs`` with ``lang_pred`` and ``score``, the cosine with that language's profile (0 if negative).

    Columns of these names that ``docs`` already has are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    names, matrix = list(profiles), np.array(list(profiles.values())).reshape(-1, dimensions)

    def best(text: str | None) -> tuple[str, float]:
        found = bundle(text, dimensions) if text and names else None
        if found is None:
            return UNKNOWN, 0.0
        cosines = matrix @ found / (np.linalg.norm(found) or 1.0)
        k = int(np.argmax(cosines))
        return names[k], min(1.0, max(0.0, float(cosines[k])))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_column):
                found = [best(text) for text in part[text_column].to_pylist()]
                yield pa.record_batch(
                    [*part.columns, pa.array([f[0] for f in found], pa.string()),
                     pa.array([f[1] for f in found], pa.float64())],
                    [*part.schema.names, "lang_pred", "score"])

    schema = StructType([*kept.schema.fields]).add("lang_pred", StringType()).add("score", DoubleType())
    return map_texts(kept, predict, schema)


def held_out(id_column: str = "doc_id", folds: int = 3, fold: int = 1) -> F.Column:
    """Whether a row belongs to the fold kept out of training, by its id's checksum; a null id never does."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds == fold, F.lit(False))


def languages_of_documents(docs: DataFrame) -> DataFrame:
    """Predicts every document's language with profiles learned from the documents that are not held out."""
    profiles = learn_profiles(docs.where(~held_out()))
    found = identify_language(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
