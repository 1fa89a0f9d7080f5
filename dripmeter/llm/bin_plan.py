"""Bin packing on a histogram of integer lengths: dominance reduction, then best-fit decreasing.

Time and memory depend only on the bin capacity, so one plan covers any number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BinPattern:
    """A packing pattern: ``contents`` as (length, copies) pairs, repeated in ``bins`` bins."""

    contents: tuple[tuple[int, int], ...]
    bins: int


def plan_bins(counts: np.ndarray) -> list[BinPattern]:
    """Pack ``counts[length]`` items of each length from 1 to the capacity, ``len(counts) - 1``."""
    fixed_patterns, remaining_counts = reduce_by_dominance(counts)
    return fixed_patterns + best_fit_decreasing(remaining_counts)


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[BinPattern], np.ndarray]:
    """Return the bins guaranteed to be in some optimal packing, and the remaining item counts.

    Based on Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem"
    (1990). A set that dominates all others containing the same item stays dominant as items are
    removed, so it is fixed for as many bins as the item counts allow.
    """
    counts, fixed_patterns, previous_count = counts.copy(), [], -1
    while len(fixed_patterns) > previous_count:
        previous_count = len(fixed_patterns)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (lengths := _dominant_set(length, counts)):
                contents = tuple(Counter(lengths).items())
                num_bins = min(
                    int(counts[item_length]) // copies
                    for item_length, copies in contents
                )
                for item_length, copies in contents:
                    counts[item_length] -= num_bins * copies
                fixed_patterns.append(BinPattern(contents, num_bins))
    return fixed_patterns, counts


def _dominant_set(length: int, counts: np.ndarray) -> list[int] | None:
    """Return a dominant feasible set of up to three lengths, starting with ``length``, or None.

    Set A dominates set B if B can be partitioned so that each subset fits in a distinct item of A.
    """
    free_space = len(counts) - 1 - length
    available = counts[: free_space + 1] - (np.arange(free_space + 1) == length)
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(available, 3))
    if not len(candidates):
        return [length]
    largest = int(candidates[-1])
    if largest == free_space:
        return [length, largest]
    if len(candidates) >= 3 and candidates[:3].sum() <= free_space:
        return None

    # At most two more items fit. Pair each candidate with the best-fitting one no larger than it.
    num_fitting = np.searchsorted(candidates, free_space - candidates, "right")
    partner_indices = np.minimum(num_fitting, np.arange(len(candidates))) - 1
    partner_lengths = np.where(partner_indices >= 0, candidates[partner_indices], 0)
    if largest >= (candidates + partner_lengths).max():
        return [length, largest]
    if partner_lengths[-1] == partner_lengths.max():
        return [length, largest, int(partner_lengths[-1])]
    return None


def best_fit_decreasing(counts: np.ndarray) -> list[BinPattern]:
    """Place each item, longest first, in the fullest bin it fits, batching identical bins."""
    capacity = len(counts) - 1
    # Groups of identical bins, sorted by free space. Empty bins come last and suffice for all items.
    groups = [(capacity, (), int(counts.sum()))]
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining_items = int(counts[length])
        while remaining_items:
            free_space, contents, num_bins = groups.pop(bisect_left(groups, (length,)))
            copies = min(free_space // length, remaining_items)
            num_filled = min(num_bins, remaining_items // copies)
            insort(
                groups,
                (
                    free_space - copies * length,
                    (*contents, (length, copies)),
                    num_filled,
                ),
            )
            if num_filled < num_bins:
                insort(groups, (free_space, contents, num_bins - num_filled))
            remaining_items -= num_filled * copies
    return [
        BinPattern(contents, num_bins) for _, contents, num_bins in groups if contents
    ]
