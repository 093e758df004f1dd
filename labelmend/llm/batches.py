"""Arrow and NumPy helpers that keep per-task memory usage bounded."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BatchTransform = Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]]


def map_batches(df: DataFrame, transform: BatchTransform, schema: str) -> DataFrame:
    """Apply ``mapInArrow`` and release freed memory to the OS at the end of each task.

    Python workers are reused across tasks. Without this, each would stay at its peak memory usage,
    even when later stages need that memory for the JVM.
    """

    def transform_and_release(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from transform(batches)
        release_memory()

    return df.mapInArrow(transform_and_release, schema)


def release_memory() -> None:
    """Release unused pages held by the Arrow and libc allocators to the OS."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds under ``size`` bytes, excluding its last value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        starts = find_run_starts((np.cumsum(sizes) - sizes) // size)
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by the integer columns ``key`` so that no group spans two batches.

    Yields each batch with a zero-based group ID per row. The caller must bound the group size.
    """
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = find_run_starts(*(batch[name].to_numpy() for name in key))[
            -1
        ]
        if last_group_start:
            yield _concat_with_group_ids(
                [*pending, batch.slice(0, last_group_start)], key
            )
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield _concat_with_group_ids(pending, key)


def _concat_with_group_ids(
    batches: list[pa.RecordBatch], key: Sequence[str]
) -> tuple[pa.RecordBatch, np.ndarray]:
    batch = pa.concat_batches(batches)
    starts = find_run_starts(*(batch[name].to_numpy() for name in key))
    return batch, owners(np.diff(starts, append=len(batch)))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def owners(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in flattened lists of the given sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given sizes."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from ``data`` and byte ``offsets`` without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
