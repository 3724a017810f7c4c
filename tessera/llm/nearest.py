"""Nearest vectors by inner product, found with collision-counting hashing.

Vectors are projected on random lines, and every line keeps its projections in
sorted order.  Around a query's own projection a window is opened on each
line; a vector that lies in the windows of enough lines collides often enough
to be checked with its exact inner product.  The windows widen step by step,
each taking in what it newly covers, which is what rehashing with ever larger
buckets would do.  They stop once a vector as near as the ``k`` best found so
far would almost surely have been checked.

Inner products become distances by giving all vectors the same length: those
shorter than the longest get one more component that makes up for it, and
queries get a zero there.

Vectors are dealt to blocks, each with sorted lines of its own, and every query
visits every block.  A task holds one block and a few queries at a time.
Vectors that are null, zero or have null or non-finite components take no part,
and only vectors with as many components as the query are compared with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINES = 24
#: The share of lines on which a vector must lie in the window.
COLLISIONS = 0.5
FIRST_WIDTH = 0.5
WIDENING = 1.3
BLOCK_ROWS = 16_384
SEED = 5
#: Windows stop at the distance of the k-th best times this.  A vector at that distance lies in 60 % of the
#: windows then, and a nearer one in more.  Larger values find more and check more.
SAFE_WIDTH = 0.85


class Block:
    """Vectors with sorted projections on random lines."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        self.ids, self.vectors = ids, vectors
        rest = np.sqrt(np.maximum(0.0, 1 - (vectors**2).sum(axis=1) / longest**2))
        self.lines = np.random.default_rng(SEED).standard_normal((vectors.shape[1] + 1, LINES))
        placed = np.column_stack([vectors / longest, rest]) @ self.lines
        self.order = np.argsort(placed, axis=0).T.copy()
        self.sorted = np.take_along_axis(placed.T, self.order, axis=1)
        self.longest = longest

    def search(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` nearest found, nearest first, without the vector ``own``."""
        length = float(np.sqrt((query**2).sum()))
        center = query / length @ self.lines[:-1]
        hits = np.zeros(len(self.ids), np.int16)
        checked = self.ids == own
        low = high = np.array([np.searchsorted(s, c) for s, c in zip(self.sorted, center)])
        found, scores = np.empty(0, np.int64), np.empty(0)
        width = FIRST_WIDTH
        while True:
            new_low = [int(np.searchsorted(s, c - width)) for s, c in zip(self.sorted, center)]
            new_high = [int(np.searchsorted(s, c + width, side="right")) for s, c in zip(self.sorted, center)]
            covered = [o[part] for o, a, b, c, d in zip(self.order, new_low, low, high, new_high)
                       for part in (slice(a, b), slice(c, d))]
            hits += np.bincount(np.concatenate(covered), minlength=len(hits)).astype(np.int16)
            low, high = new_low, new_high
            new = np.flatnonzero((hits >= COLLISIONS * LINES) & ~checked)
            checked[new] = True
            found = np.concatenate([found, new])
            scores = np.concatenate([scores, np.einsum("ij,j->i", self.vectors[new], query)])
            if checked.all():
                break
            if len(found) >= k:
                worst = np.partition(scores, -k)[-k]
                if width >= SAFE_WIDTH * np.sqrt(max(0.0, 2 - 2 * worst / (length * self.longest))):
                    break
            width *= WIDENING
        best = np.lexsort((self.ids[found], -scores))[:k]
        return self.ids[found[best]], scores[best]


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``(vec_id, vector)`` in double precision, of all vectors that have a direction."""
    vectors = table.select(F.col(id_column).cast("long").alias("vec_id"),
                           F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` nearest found for each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Both tables are ``(vec_id, vector)`` as ``usable_vectors`` gives them.  Equal scores are ordered by
    ``vec_id``, and a query's own id is left out.
    """
    size, longest = vectors.agg(
        F.count(F.lit(1)), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))).first()
    blocks = -(-size // block_rows) or 1
    held = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
                          F.size("vector").alias("length"), F.lit(0).alias("asks"), "vec_id", "vector")
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                           F.size("vector").alias("length"), F.lit(1).alias("asks"), "vec_id", "vector")
    # Each block's vectors come before its queries.
    dealt = held.unionByName(asked).repartition(blocks, "block", "length").sortWithinPartitions(
        "block", "length", "asks", "vec_id")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, rows, block = None, [], [], None
        for batch in batches:
            names = batch.select(["block", "length", "asks"]).to_pandas()
            for (number, length, asks), part in names.groupby(["block", "length", "asks"], sort=False).groups.items():
                part = batch.slice(int(part[0]), len(part))
                own = part["vec_id"].to_numpy()
                found = part["vector"].flatten().to_numpy().reshape(len(own), length)
                if key != (number, length):
                    key, ids, rows, block = (number, length), [], [], None
                if not asks:
                    ids.append(own)
                    rows.append(found)
                    continue
                if not ids:
                    continue
                block = block or Block(np.concatenate(ids), np.concatenate(rows), longest)
                out = [(int(q), *block.search(v, q, k)) for q, v in zip(own, found)]
                yield pa.record_batch(
                    [pa.array(np.repeat([q for q, _, _ in out], [len(i) for _, i, _ in out])),
                     pa.array(np.concatenate([i for _, i, _ in out])), pa.array(np.concatenate([s for _, _, s in out]))],
                    ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        dealt.mapInArrow(search, "query_id long, vec_id long, score double")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
