"""NumPy helpers for ragged arrays: many short sequences in one flat array with offsets."""

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty one."""
    dtype = np.result_type(values, np.int64)
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return totals


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices that each total less than ``limit``, excluding their last item."""
    boundaries = run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
    return map(slice, boundaries, boundaries[1:])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of each sliding window of ``width`` values, indexed by start position."""
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:num_windows].copy()
    for step in range(1, width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += hashes[step : step + num_windows]
    return mix64(window_hashes)


def merge_spans(
    starts: np.ndarray, stops: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per sequence. Return sequence indices, starts and stops."""
    order = np.argsort(starts)
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    seq_indices = np.searchsorted(offsets, starts, "right") - 1
    is_first = np.ones(len(starts), bool)
    is_first[1:] = (starts[1:] > max_stops[:-1]) | (seq_indices[1:] != seq_indices[:-1])
    return seq_indices[is_first], starts[is_first], max_stops[np.roll(is_first, -1)]
