"""Arrow batches of texts with a bounded size.

By default Spark hands Python up to 64 MB of rows at once, and holds as much
itself.  Texts fill that, so ``map_texts`` asks for smaller batches.  Operators
work on slices of a few megabytes within them, so their memory follows the
slice and the longest text.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BATCH_BYTES = 8 << 20
SLICE_BYTES = 4 << 20

_kept: dict[Hashable, object] = {}


def keep_one(key: Hashable, make: Callable[[], object]) -> object:
    """A large helper that a Python worker keeps from task to task; the helper of another operator goes."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


@lru_cache(maxsize=1)
def _trim() -> Callable[[int], int]:
    """The C library's call that returns freed memory to the system, where there is one."""
    return getattr(ctypes.CDLL(None), "malloc_trim", lambda _: 0)


def return_memory() -> None:
    """Give back what was freed: workers outlive their tasks, and keep freed memory until told otherwise."""
    pa.default_memory_pool().release_unused()
    _trim()(0)


def map_texts(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: StructType | str) -> DataFrame:
    """``rows.mapInArrow`` in batches of about ``BATCH_BYTES``.

    Spark has no such bound for a single call, so it is set for the session; results do not depend on it.
    """
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))

    return rows.mapInArrow(lambda batches: function(returning_memory(batches)), schema)


def returning_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, with the memory that each took given back after it."""
    for batch in batches:
        yield batch
        del batch
        return_memory()


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` with at most ``limit`` bytes of text, one row at least."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def python_values(array: pa.Array) -> list:
    """The strings or bytes of an array as Python objects, much faster than one by one."""
    return array.to_numpy(zero_copy_only=False).tolist()


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenated runs ``values[starts[i] : starts[i] + lengths[i]]``."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]
