"""Prefix filtering with token-combination signatures: any two similar sets share a signature.

Based on Wang et al., "Local Similarity Search for Unstructured Text" (2016). Tokens are sorted by
ascending frequency and divided into frequency classes. In the first class, each token is a
signature; in class k, each combination of k tokens from the same hash bucket is a signature.
Sharing k frequent tokens is far less likely than sharing one.

Eliminating all of a set's signatures in a class-k bucket requires removing all but k - 1 of its
tokens there. The prefix is extended until the number of removals required (its coverage) exceeds
the number of tokens a similar set can be missing.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from dripmeter.llm.arrays import (
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
)


@dataclass(frozen=True)
class PrefixScheme:
    """Signature scheme. ``class_limits`` gives the maximum frequency of each class but the last."""

    threshold: Fraction
    class_limits: tuple[int, ...]

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap with any similar set, which is also that set's minimum size."""
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def signatures(
        self, tokens: np.ndarray, frequencies: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return a 3 x N array of set index, signature and overlap bound (``spare``).

        Results are sorted by set, then by descending bound. ``tokens`` holds the hashes of the sets
        delimited by ``offsets``; a frequency of 0 marks a token unique to its set. ``spare`` is an
        upper bound on the overlap with any set for which this is the first shared signature.
        """
        sizes = np.diff(offsets)
        num_shared = segment_sums(frequencies > 0, offsets)
        min_overlap = self.least_overlap(sizes)
        eligible = np.flatnonzero((num_shared >= min_overlap) & (sizes > 0))
        idx = concat_ranges(offsets[eligible], sizes[eligible])
        set_ids = np.repeat(eligible, num_shared[eligible])
        idx = idx[frequencies[idx] > 0]
        idx = idx[np.lexsort((tokens[idx], frequencies[idx], set_ids))]
        tokens = tokens[idx]
        class_ids = np.searchsorted(self.class_limits, frequencies[idx])

        # Larger sets use more buckets to limit the number of combinations. A pair is matched using
        # the smaller set's buckets, so each set also emits signatures at smaller candidates' levels.
        max_level = _floor_log2(sizes)[set_ids]
        min_level = _floor_log2(min_overlap)[set_ids]
        postings = [np.zeros((3, 0), np.int64)]
        for delta in range((max_level - min_level).max(initial=-1) + 1):
            mask = max_level - delta >= min_level
            postings += self._sign(
                set_ids[mask],
                tokens[mask],
                class_ids[mask],
                max_level[mask] - delta,
                min_overlap,
            )
        postings = np.hstack(postings)
        postings = postings[:, np.lexsort((-postings[2], postings[1], postings[0]))]
        postings = postings[:, run_offsets(postings[0], postings[1])[:-1]]
        return postings[:, np.lexsort((-postings[2], postings[0]))]

    def _sign(
        self,
        set_ids: np.ndarray,
        tokens: np.ndarray,
        class_ids: np.ndarray,
        levels: np.ndarray,
        min_overlap: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield the signatures at one level. ``class_ids`` holds k - 1 for a token in class k."""
        num_classes = len(self.class_limits) + 1
        # Cap the bucket count so the tokens two similar sets share always form a full combination.
        num_buckets = (self.least_overlap(1 << levels) - 1) // (
            sum(range(num_classes)) + 1
        )
        class_ids = np.where(num_buckets > 0, class_ids, 0)
        bucket_ids = (tokens % np.maximum(num_buckets, 1).view(np.uint64)).view(
            np.int64
        ) * num_classes + class_ids

        bucket_order = np.lexsort((bucket_ids, set_ids))
        rank = np.empty(len(tokens), np.int64)
        rank[bucket_order] = concat_ranges(
            0, np.diff(run_offsets(set_ids[bucket_order], bucket_ids[bucket_order]))
        )
        offsets = run_offsets(set_ids)
        coverage = sizes_to_offsets(rank >= class_ids)
        num_shared = np.diff(offsets)
        max_overlap = (
            np.repeat(num_shared + coverage[offsets[:-1]], num_shared) - coverage[:-1]
        )

        set_ids = set_ids[bucket_order]
        tokens = tokens[bucket_order]
        class_ids = class_ids[bucket_order]
        rank = rank[bucket_order]
        max_overlap = max_overlap[bucket_order]
        for class_id in range(num_classes):
            last_idx = np.flatnonzero(
                (max_overlap >= min_overlap[set_ids]) & (class_ids == class_id)
            )
            first_idx, hashes = last_idx, tokens[last_idx]
            for _ in range(class_id):
                num_choices = rank[first_idx]
                last_idx = np.repeat(last_idx, num_choices)
                first_idx = concat_ranges(first_idx - num_choices, num_choices)
                hashes = mix64(np.repeat(hashes, num_choices)) + tokens[first_idx]
            yield np.stack(
                [set_ids[last_idx], hashes.view(np.int64), max_overlap[last_idx]]
            )


def _floor_log2(sizes: np.ndarray) -> np.ndarray:
    """Return floor(log2(size)) for each size."""
    return np.frexp(sizes)[1].astype(np.int64) - 1
