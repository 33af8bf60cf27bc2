"""Task-local helpers for ragged arrays, stored as flat values plus `bounds`, an array of n_rows + 1 offsets."""

from __future__ import annotations

import ctypes
import gc
import platform
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Approximate bytes of text processed per slice, which limits the memory used by temporary arrays.
SLICE_BYTES = 2**20


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each row as int64 or float64, or 0 for an empty row."""
    sums = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    nonempty_rows = np.flatnonzero(np.diff(bounds))
    sums[nonempty_rows] = np.add.reduceat(
        values, bounds[nonempty_rows], dtype=sums.dtype
    )
    return sums


def row_maxima(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the maximum of each row, or 0 for an empty row."""
    maxima = np.zeros(len(bounds) - 1, values.dtype)
    nonempty_rows = np.flatnonzero(np.diff(bounds))
    maxima[nonempty_rows] = np.maximum.reduceat(values, bounds[nonempty_rows])
    return maxima


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def row_value_counts(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's sorted distinct values, their counts within the row, and the new row bounds."""
    sorted_values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        sorted_values[start:end].sort()
    is_start = np.append(mark_run_starts(sorted_values), True)
    is_start[bounds] = True
    run_starts = np.flatnonzero(is_start)
    return (
        sorted_values[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, bounds),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and bounds of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from contiguous bytes and `bounds`, without copying the data."""
    offsets = pa.array(bounds, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat numeric values and `bounds`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def iter_slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of a string or list array with up to `size` bytes or elements. An oversized row is its own slice."""
    bounds = (
        values.offsets.to_numpy().astype(np.int64)
        if pa.types.is_nested(values.type)
        else flatten_bytes(values)[1]
    )
    start = 0
    while start < len(values):
        end = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1
        )
        yield values[start:end]
        start = end


def release_memory() -> None:
    """Release freed memory to the OS. Python workers outlive their tasks and would otherwise stay at peak usage."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
