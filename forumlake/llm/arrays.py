"""NumPy and Arrow helpers for code that runs on the executors.

A ragged array is stored as one flat array plus an offsets array, ``bounds``: segment ``i`` is
``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths) -> np.ndarray:
    """Convert the lengths of consecutive segments to bounds with a prefix sum."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the elements of each segment."""
    return np.diff(lengths_to_bounds(values)[bounds])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs of equal values."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative integers.

    If key and index fit in one int64 they are bit-packed and sorted, which is several times faster.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64) << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1)


def is_duplicated(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that occur more than once. Keys must be non-negative integers."""
    order = stable_argsort(keys)
    is_first = is_run_start(keys[order])
    duplicated = np.empty(len(keys), bool)
    duplicated[order] = ~(is_first & np.roll(is_first, -1))
    return duplicated


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open intervals. Adjacent intervals are not merged."""
    order = stable_argsort(starts)
    starts = starts[order]
    running_max_end = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] >= running_max_end[:-1]
    return starts[is_new_span], running_max_end[np.roll(is_new_span, -1)]


def iter_chunk_ranges(bounds: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Iterate over ranges of whole segments, each with about ``chunk_size`` elements."""
    return pairwise(run_bounds(bounds[:-1] // chunk_size).tolist())


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """View a binary column as a flat array of ``dtype`` and its bounds."""
    column = combine_chunks(column).cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return values.view(dtype), (bounds - bounds[0]) // np.dtype(dtype).itemsize


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary column with the bytes of one segment per row."""
    offsets = np.asarray(bounds, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def from_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """View a numeric list column as a flat array and its bounds."""
    column = combine_chunks(column)
    bounds = column.offsets.to_numpy().astype(np.int64)
    return column.flatten().to_numpy(), bounds - bounds[0]


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list column with one segment per row."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
