"""Executor-side helpers for ragged arrays, stored as flat values plus row start offsets."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

RaggedArray = tuple[np.ndarray, np.ndarray]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def row_indices_to_offsets(row_indices: np.ndarray, n_rows: int) -> np.ndarray:
    """Convert per-value row indices, sorted ascending, to row offsets."""
    return np.searchsorted(row_indices, np.arange(n_rows + 1))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand each range to `start, start + 1, ...` and concatenate the results."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run; a new run starts whenever any key changes."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def find_consecutive_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first value and length of each consecutive run; inverse of `expand_ranges`."""
    starts = find_run_starts(values - np.arange(len(values)))
    return values[starts], np.diff(starts, append=len(values))


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Binary search an ascending array for each target; return its index, or -1 if missing."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total weight, excluding the last item, is at most `limit`."""
    starts = find_run_starts(lengths_to_offsets(weights)[:-1] // limit).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(list_array: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Convert a numeric Arrow list array to values and offsets, treating null lists as empty."""
    lengths = pc.list_value_length(list_array).fill_null(0)
    return np.asarray(pc.list_flatten(list_array)), lengths_to_offsets(
        np.asarray(lengths)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective uint64 mixer with full avalanche."""
    values = values ^ (values >> np.uint64(30))
    for multiplier, shift in zip(_MIX_MULTIPLIERS, (27, 31)):
        values *= multiplier
        values ^= values >> np.uint64(shift)
    return values


def rolling_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window by combining overlapping subwindows of doubling size."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Compute an order-sensitive hash of each window of `n` consecutive hashes."""
    return rolling_reduce(
        hashes, n, lambda left, right: mix64(left * GOLDEN_RATIO_64 + right)
    )
