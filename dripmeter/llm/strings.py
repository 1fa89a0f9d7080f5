"""Byte strings stored in one contiguous buffer for vectorized processing within a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from dripmeter.llm.arrays import GOLDEN_RATIO_64, mix64, sizes_to_offsets, concat_ranges

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class ByteStrings:
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | pa.ChunkedArray | list[bytes]) -> ByteStrings:
        """Build from an Arrow array or a list, converting nulls to empty strings."""
        if isinstance(values, list):
            values = pa.array(values, pa.large_binary())
        if not len(values):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        values = values.cast(pa.large_binary()).fill_null(b"")
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower(self) -> ByteStrings:
        """Lowercase ASCII letters, leaving all other bytes unchanged."""
        return ByteStrings(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets
        )

    def parts(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Extract spans from the buffer. Spans must be sorted and non-overlapping."""
        bounds = np.append(np.column_stack([starts, stops]).ravel(), len(self.data))
        return (
            ByteStrings(self.data, bounds)
            .arrow()
            .take(np.arange(0, 2 * len(starts), 2))
        )

    def without(self, starts: np.ndarray, stops: np.ndarray) -> ByteStrings:
        """Remove buffer spans, which must be sorted, disjoint and each within a single string."""
        bounds = np.concatenate(
            [[0], np.column_stack([starts, stops]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        removed_before = sizes_to_offsets(stops - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return ByteStrings(self.data[keep_mask], self.offsets - removed_before)

    def words(self) -> WordSpans:
        """Split each string on ASCII whitespace and return the word spans."""
        in_word = ~is_space(self.data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return WordSpans(self, starts, stops, np.searchsorted(starts, self.offsets))

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.offsets[:-1], self.offsets[1:])

    def common_prefixes(
        self, left_indices: np.ndarray, right_indices: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix length, in bytes, for each pair of string indices."""
        windows = uint64_windows(self.data)
        sizes = self.sizes
        max_lengths = np.minimum(sizes[left_indices], sizes[right_indices])
        left_starts = self.offsets[left_indices]
        right_starts = self.offsets[right_indices]
        prefix_lengths = np.zeros(len(max_lengths), np.int64)
        active = np.flatnonzero(max_lengths)
        while len(active):
            matched = prefix_lengths[active]
            diff = (
                windows[left_starts[active] + matched]
                ^ windows[right_starts[active] + matched]
            )
            matched += np.bitwise_count(~diff & (diff - np.uint64(1))) // 8
            prefix_lengths[active] = matched
            active = active[(diff == 0) & (matched < max_lengths[active])]
        return np.minimum(prefix_lengths, max_lengths)


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a batch of texts. ``offsets`` delimits each text's words."""

    texts: ByteStrings
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.texts.data, self.starts, self.stops)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        encoded = self.texts.parts(self.starts, self.stops).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of the bytes in each span."""
    windows = uint64_windows(data)
    sizes = stops - starts
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    long_spans = np.flatnonzero(sizes > 8)
    n_tail_blocks = (sizes[long_spans] - 1) // 8
    block_indices = concat_ranges(1, n_tail_blocks)
    pos = np.repeat(starts[long_spans], n_tail_blocks) + 8 * block_indices
    tail = (
        windows[pos]
        & _LOW_BYTE_MASKS[
            np.minimum(np.repeat(stops[long_spans], n_tail_blocks) - pos, 8)
        ]
    )
    tail = mix64(tail + block_indices.view(np.uint64) * GOLDEN_RATIO_64)
    hashes[long_spans] += np.add.reduceat(tail, sizes_to_offsets(n_tail_blocks)[:-1])
    return mix64(hashes + sizes.astype(np.uint64))


def copy_spans(data: bytes, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Copy spans into an Arrow array. Spans may be unsorted and may overlap."""
    copies = [data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())]
    return pa.array(copies, pa.large_binary())
