"""Ragged arrays, stored as flat values plus ``bounds``: each group's start and end offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_bounds(lengths: ArrayLike) -> np.ndarray:
    """Return the bounds of consecutive groups with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each group, returning 0 for empty groups. The groups must cover all values."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    totals = np.zeros(len(bounds) - 1, dtype)
    non_empty = np.diff(bounds) > 0
    totals[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return totals


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    hashes = values.astype(np.uint64)
    hashes += np.uint64(GOLDEN_GAMMA)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes, indexed by window start."""
    num_windows = max(len(hashes) - width + 1, 0)
    windows = np.full(num_windows, width, np.uint64)
    for offset in range(width):
        windows *= np.uint64(GOLDEN_GAMMA)
        windows += hashes[offset : offset + num_windows]
    return mix64(windows)


def lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per group."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: ArrayLike | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Pack each group into one binary value, which Spark transfers as opaque bytes."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def unpack_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into values and bounds. Nulls become empty groups."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    byte_bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(
        memoryview(data or b"")[byte_bounds[0] : byte_bounds[-1]], dtype
    )
    return values, (byte_bounds - byte_bounds[0]) // values.itemsize
