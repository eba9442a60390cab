"""Vectorised helpers for processing Arrow batches of UTF-8 text inside Spark tasks."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from lapledger.llm.frames import sanitize_text

# Batches are processed in slices of about this size to bound task memory. A text is never split across slices.
SLICE_BYTES = 2 << 20

# Session settings that limit Spark's own off-heap buffering to one slice per task.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}

WHITESPACE_BYTES = b" \t\n\v\f\r"


@contextmanager
def _release_memory_on_exit() -> Iterator[None]:
    """Share one allocator between Arrow and NumPy, and release unused memory on exit because workers are reused."""
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(original_pool)
        gc.collect()
        for pool in (original_pool, pa.system_memory_pool()):
            pool.release_unused()


def map_text_batches(
    text: Column | str,
    func: Callable[[Iterator[pa.Array]], Iterable[pa.Array]],
    return_type: str,
) -> Column:
    """Apply ``func`` as an Arrow UDF. It receives a task's slices of binary texts and yields one array per slice."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _release_memory_on_exit():
            yield from func(
                text_slice for batch in batches for text_slice in iter_slices(batch)
            )

    # Marked nondeterministic so that Spark evaluates it once per row, rather than again for a filter on its result.
    return arrow_udf(process_batches, return_type).asNondeterministic()(
        sanitize_text(text)
    )


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a large binary array and the offsets that delimit its values."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a large binary array from bytes and offsets. This is the inverse of ``byte_view``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_list(values: pa.Array) -> list:
    """Convert a binary or string array to a Python list."""
    return values.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive large binary slices of about ``SLICE_BYTES``, without splitting any text."""
    texts = texts.cast(pa.large_binary())
    offsets, start = byte_view(texts)[1], 0
    while start < len(texts):
        end = min(
            len(texts), int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES))
        )
        yield texts[start:end]
        start = end


def among(data: np.ndarray, byte_values: Iterable[int]) -> np.ndarray:
    """Return a boolean mask of the bytes that are in ``byte_values``."""
    lookup = np.zeros(256, np.uint8)
    lookup[list(byte_values)] = 1
    return np.frombuffer(bytearray(data).translate(lookup.tobytes()), np.bool_)


def is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 continuation bytes."""
    return (data & 0xC0) == 0x80


class ByteRuns(NamedTuple):
    """Contiguous runs of bytes, such as words, found in a slice of texts."""

    values: pa.Array
    starts: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of runs per text. Text ``i`` has the runs from ``bounds[i]`` up to ``bounds[i + 1]``."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each run."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def find_runs(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> ByteRuns:
    """Find the maximal runs of bytes selected by the ``inside`` mask. Runs never cross text boundaries."""
    continues_run = np.zeros(len(data) + 1, np.bool_)
    continues_run[1:-1] = inside[1:] & inside[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(inside & ~continues_run[:-1])
    last_indices = np.flatnonzero(inside & ~continues_run[1:])
    return ByteRuns(
        from_bytes(data[inside], lengths_to_offsets(last_indices + 1 - starts)),
        starts,
        np.searchsorted(starts, offsets),
    )


def words(data: np.ndarray, offsets: np.ndarray) -> ByteRuns:
    """Split texts into words on ASCII whitespace."""
    return find_runs(data, offsets, ~among(data, WHITESPACE_BYTES))


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values``, returning the codes and the distinct values in order of first appearance."""
    encoded = pc.dictionary_encode(
        pa.array(values) if isinstance(values, np.ndarray) else values
    )
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Assign dense codes to the rows of non-negative columns. Rows share a code if and only if they are equal."""
    key = columns[0]
    for column in columns[1:]:
        base = int(column.max(initial=0)) + 1
        if (int(key.max(initial=0)) + 1) * base >= 1 << 63:
            key = factorize(key)[0]
        key = key * base + column
    return factorize(key)[0]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    is_first = np.ones(len(values), np.bool_)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


class BatchCache:
    """Memoizes a vectorised function that returns one result per binary value, calling it only on cache misses.

    When the cache exceeds ``max_bytes`` it evicts the newest entries, since in natural text the values seen first are
    the frequent ones.
    """

    def __init__(
        self,
        func: Callable[[pa.Array], pa.Array],
        return_type: pa.DataType,
        max_bytes: int = 32 << 20,
    ):
        self._function, self._max_bytes = func, max_bytes
        self._seen = pa.array([], pa.large_binary())
        self._results = pa.array([], return_type)

    def __call__(self, values: pa.Array) -> pa.Array:
        while self._seen.nbytes + self._results.nbytes > self._max_bytes:
            half = len(self._seen) // 2
            self._seen, self._results = self._seen[:half], self._results[:half]
        n_cached = len(self._seen)
        indices, self._seen = factorize(pa.concat_arrays([self._seen, values]))
        self._results = pa.concat_arrays(
            [self._results, self._function(self._seen[n_cached:])]
        )
        return self._results.take(indices[n_cached:])


class ValueCache(BatchCache):
    """A ``BatchCache`` for a scalar function that takes the bytes of a single value."""

    def __init__(
        self,
        func: Callable[[bytes], object],
        return_type: pa.DataType,
        max_bytes: int = 32 << 20,
    ):
        super().__init__(
            lambda values: pa.array(list(map(func, as_list(values))), return_type),
            return_type,
            max_bytes,
        )


def unpack_id_lists(packed_ids: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build one list of ids per text from its segments' ids, which are packed as native 32-bit integers."""
    data, offsets = byte_view(packed_ids)
    return pa.ListArray.from_arrays(
        (offsets[bounds] // 4).astype(np.int32), data.view(np.int32)
    )
