"""Shingling: represent a text as its set of word n-grams after ASCII lowercasing.

A text with fewer than n words yields one shingle of all its words; one with no words yields none.
"""

from itertools import pairwise

import numpy as np

from dripmeter.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
)
from dripmeter.llm.strings import ByteStrings


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def hashed_shingle_sets(
    texts: ByteStrings, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes as a flat array with per-text offsets."""
    words = texts.lower().words()
    word_hashes = words.hashes()
    word_counts = words.counts
    n_shingles = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    offsets = sizes_to_offsets(n_shingles)
    starts = concat_ranges(words.offsets[:-1], n_shingles)

    hashes = np.zeros(len(starts), np.uint64)
    for shift in range(width):
        shifted_hashes = word_hashes.take(starts + shift, mode="clip")
        shifted_hashes[offsets[:-1][(word_counts > 0) & (word_counts <= shift)]] = 0
        hashes *= GOLDEN_RATIO_64
        hashes += shifted_hashes
    hashes = mix64(hashes)

    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = hashes != np.roll(hashes, 1)
    is_first[offsets[:-1][n_shingles > 0]] = True
    return hashes[is_first], sizes_to_offsets(segment_sums(is_first, offsets))
