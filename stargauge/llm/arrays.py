"""NumPy helpers for hashing and for segmented operations on flattened ragged arrays."""

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values at each position, zero-padding the end."""
    combined = hashes.copy()
    for shift in range(1, width):
        combined *= _HASH_MULTIPLIER
        combined[:-shift] += hashes[shift:]
    return mix64(combined)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray | int, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel (range index, position) arrays with one element per position."""
    offsets = lengths_to_offsets(lengths)
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return range_ids, np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each element's value."""
    order = np.argsort(values)
    is_start = is_run_start(values[order])
    indices = np.empty_like(order)
    indices[order] = np.minimum.reduceat(order, np.flatnonzero(is_start))[
        np.cumsum(is_start) - 1
    ]
    return indices


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of integers. Unsigned 64-bit sums wrap around on overflow."""
    dtype = np.uint64 if values.dtype == np.uint64 else np.int64
    sums = np.zeros(len(offsets) - 1, dtype)
    nonempty = np.diff(offsets) > 0
    sums[nonempty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][nonempty], dtype=dtype
    )
    return sums


def segmented_cumsum(values: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Compute a cumulative sum that resets wherever ``is_start`` is true."""
    totals = np.cumsum(values)
    return totals - (totals - values)[is_start][np.cumsum(is_start) - 1]
