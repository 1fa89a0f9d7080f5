"""A minimal perfect hash function that maps n known keys one-to-one onto slots 0 to n - 1.

Based on Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (2017).
Each level is a bit array with a bit set for every key that hashes there without a collision.
Colliding keys move to the next level, and a key's slot is the rank of its bit. This uses about
3.3 bits per key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from dripmeter.llm.arrays import mix64, sizes_to_offsets

BITS_PER_KEY = 2
MAX_LEVELS = 200


@dataclass(frozen=True)
class PerfectHash:
    """Minimal perfect hash over rows of uint64. ``bits`` packs all levels into 64-bit words."""

    level_sizes: list[int]
    bits: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            if len(levels) == MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            size = 64 * (1 + BITS_PER_KEY * len(keys) // 64)
            positions = _positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        )
        return cls([len(level) for level in levels], bits.view("<u8"))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot for each key. Unknown keys map to -1 or to another key's slot."""
        ranks = sizes_to_offsets(np.bitwise_count(self.bits))
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self.level_sizes):
            word_idx, shift = np.divmod(
                level_offset + _positions(keys[unresolved], level, size), 64
            )
            mask = np.uint64(1) << shift.view(np.uint64)
            is_set = self.bits[word_idx] & mask > 0
            rank = ranks[word_idx] + np.bitwise_count(
                self.bits[word_idx] & (mask - np.uint64(1))
            )
            slots[unresolved[is_set]] = rank[is_set]
            unresolved = unresolved[~is_set]
            level_offset = level_offset + size
        return slots


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = np.full(len(keys), level + 1, np.uint64)
    for column in keys.T:
        hashes = mix64(mix64(hashes) + column)
    return (hashes % np.uint64(size)).view(np.int64)
