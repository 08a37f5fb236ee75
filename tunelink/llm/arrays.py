"""NumPy helpers for ragged arrays, represented as flat values plus row lengths."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# SplitMix64 generator constants.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Mix integers into well-distributed 64-bit hashes. Distinct values never collide."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_RATIO
    for shift, multiplier in _MIX_STEPS:
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine each ordered (hash, integer) pair into a single hash."""
    return mix_hash(
        first * GOLDEN_RATIO + np.asarray(second).astype(np.uint64, copy=False)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(
    values: np.ndarray, lengths: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each row, returning 0 for empty rows. For boolean input, count the true values."""
    dtype = dtype or (np.int64 if values.dtype == bool else values.dtype)
    sums = np.zeros((len(lengths), *values.shape[1:]), dtype)
    nonempty = lengths > 0
    sums[nonempty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][nonempty], dtype=dtype
    )
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows that differ from the previous row in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than ``np.unique`` on hashes."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` of 64-bit hashes, several times faster than NumPy's.

    Packing the indices into the low bits and running a plain sort leaves few hashes out of order.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
    approx_order = (packed & index_mask).view(np.int64)
    return approx_order.take(np.argsort(hashes.take(approx_order), stable=True))


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and each input hash's index into them."""
    order = argsort_hashes(hashes)
    sorted_hashes = hashes.take(order)
    codes = np.empty(len(order), np.int64)
    is_start = run_start_mask(sorted_hashes)
    codes[order] = np.cumsum(is_start) - 1
    return sorted_hashes.compress(is_start), codes


def find_in_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``targets`` found in a sorted array, and their positions in it."""
    positions = np.searchsorted(sorted_values, targets)
    found = positions < len(sorted_values)
    found[found] = sorted_values[positions[found]] == targets[found]
    return found, positions[found]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive, non-empty slices whose sizes sum to less than ``limit`` plus one row."""
    starts, _ = find_runs(lengths_to_offsets(sizes)[:-1] // limit)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def flatten(column: pa.ChunkedArray | pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row lengths of an Arrow list column, which must have no nulls."""
    combined = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return combined.flatten().to_numpy(), combined.value_lengths().to_numpy().astype(
        np.int64
    )
