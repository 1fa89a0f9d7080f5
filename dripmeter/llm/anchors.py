"""Anchor (minimizer) selection for overlapping windows, and removal of repeated spans from text."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from dripmeter.llm.arrays import concat_ranges, run_offsets
from dripmeter.llm.shards import Topic
from dripmeter.llm.strings import ByteStrings

NEVER = np.uint64(2**32 - 1)
WINDOWS_AT_ONCE = 1 << 16

REPEATS = Topic("repeats", {"start": pa.int64(), "stop": pa.int64()})
SPANS = "array<struct<start: long, stop: long>>"


def find_anchor_spans(
    priority_fn: Callable[[int, int], np.ndarray],
    offsets: np.ndarray,
    window: int,
    choices: int,
) -> Iterator[np.ndarray]:
    """Yield three-row batches: the anchor, start and stop of each span of windows sharing an anchor.

    Each window within a sequence selects the leftmost minimum-priority position among its first
    ``choices`` positions. Identical windows therefore select the same anchor at the same offset.
    ``priority_fn(start, stop)`` returns 32-bit values determined by the anchors' content. Windows
    whose candidate positions all have priority ``NEVER`` are excluded.
    """
    for batch_start in range(0, offsets[-1] - window + 1, WINDOWS_AT_ONCE):
        batch_stop = min(batch_start + WINDOWS_AT_ONCE, offsets[-1] - window + 1)
        minima = priority_fn(batch_start, batch_stop + choices - 1) << np.uint64(32)
        minima |= np.arange(len(minima), dtype=np.uint64)
        covered = 1
        while covered < choices:
            step = min(covered, choices - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered += step

        first, last = np.searchsorted(
            offsets, [batch_start + 1, batch_stop + window - 1]
        )
        crossing_starts = np.maximum(
            offsets[first:last] - window + 1, offsets[first - 1 : last - 1]
        )
        crossing_starts, crossing_stops = (
            np.clip([crossing_starts, offsets[first:last]], batch_start, batch_stop)
            - batch_start
        )
        minima[concat_ranges(crossing_starts, crossing_stops - crossing_starts)] = (
            NEVER << np.uint64(32)
        )

        runs = run_offsets(minima)
        run_minima = minima[runs[:-1]]
        anchors = (run_minima & NEVER).view(np.int64)
        spans = batch_start + np.stack([anchors, runs[:-1], runs[1:] - 1 + window])
        spans = spans[:, run_minima >> np.uint64(32) != NEVER]
        if spans.size:
            yield spans


def cut(
    texts: ByteStrings, text_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Given sorted buffer spans, return each text's spans and the text with them removed."""
    base_offsets = texts.offsets[text_indices]
    spans = pa.StructArray.from_arrays(
        [starts - base_offsets, stops - base_offsets], ["start", "stop"]
    )
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    return (
        pa.LargeListArray.from_arrays(offsets, spans),
        texts.without(starts, stops).arrow(),
    )
