"""Exact substring deduplication using a distributed merge sort of suffixes.

1. Each window of ``min_bytes`` selects a content-defined anchor in its first half, so the anchor
   suffixes of two identical windows match for at least half a window. Only anchor suffixes are
   sorted, and only if the hash counts show that their prefix may repeat.
2. Each shard sorts its suffixes and shuffles them as front-coded runs. They are partitioned by
   prefix hash, since only neighbours with the same prefix matter. Loser trees merge the runs into
   a sparse suffix array and its longest common prefix (LCP) array.
3. Within each LCP interval, the bytes before the anchors determine how far a match extends to the
   left. Matches are always decided by comparing bytes, never hashes.

Suffixes with a hot prefix would all land in one partition. To avoid this skew, they are partitioned
by their full content instead, and the distinct ones are sorted again with one suffix per window.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dripmeter.llm.anchors import REPEATS, SPANS, find_anchor_spans, cut
from dripmeter.llm.arrays import (
    GOLDEN_RATIO_64,
    merge_spans,
    parent_indices,
    chunk_slices,
    concat_ranges,
    run_offsets,
)
from dripmeter.llm.shards import (
    Inbox,
    ShardLayout,
    Records,
    Shard,
    ShardedCorpus,
    Topic,
)
from dripmeter.llm.strings import ByteStrings, copy_spans, uint64_windows, hash_spans
from dripmeter.llm.suffix_runs import front_code, merge_runs
from dripmeter.llm.tally import (
    HashCounts,
    Occurrences,
    hash_to_shard,
    count_repeated_hashes,
)

SUFFIXES_PER_RUN = 1 << 17

# Each suffix carries its source shard, position, preceding bytes (reversed) and a hot-prefix flag.
_LOCATION_FIELDS = {
    "origin": pa.int64(),
    "position": pa.int64(),
    "before": pa.large_binary(),
    "crowded": pa.bool_(),
}
_RUNS = Topic(
    "runs",
    {
        "starts_run": pa.bool_(),
        "shared": pa.int64(),
        "tail": pa.large_binary(),
        **_LOCATION_FIELDS,
    },
)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, layout: ShardLayout = ShardLayout()
) -> DataFrame:
    """Remove every UTF-8 byte covered by a repeated substring of at least ``min_bytes``.

    Adds ``removed``, the maximal spans of removed bytes, and ``kept``, the remaining bytes, which
    may not be valid UTF-8. All copies are removed, even if they overlap or are in the same document.
    Matches never cross document boundaries. Ids are ignored and may be null; a duplicate row counts
    as another copy. Null text is treated as empty. A task needs enough memory for one shard and its
    longest text.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    shards = ShardedCorpus(docs, layout)
    sorter = _SuffixSort(min_bytes, (min_bytes + 1) // 2, shards.count, layout.crowd)
    runs = shards.scan(
        sorter.local_runs, count_repeated_hashes(shards, sorter.beginnings)
    )
    repeats = shards.combine(sorter.merge, shards.combine(sorter.merge, runs))
    return shards.annotate(_remove_repeats, repeats, f"removed {SPANS}, kept binary")


@dataclass(frozen=True)
class _SuffixSort:
    window: int
    beginning: int
    shard_count: int
    crowd: int

    def beginnings(self, shard: Shard) -> Iterator[Occurrences]:
        return ((hashes, True) for _, hashes in self._stretches(shard.texts))

    def local_runs(self, shard: Shard) -> Iterator[Records]:
        buffer = []
        for suffixes in self._candidates(shard):
            buffer.append(suffixes)
            if sum(map(len, buffer)) >= SUFFIXES_PER_RUN:
                yield from _sorted_runs(pa.concat_tables(buffer))
                buffer = []
        if buffer:
            yield from _sorted_runs(pa.concat_tables(buffer))

    def merge(self, inbox: Inbox) -> Iterator[Records]:
        runs = inbox.take(_RUNS)
        if not len(runs):
            return
        order, lcps, suffixes = merge_runs(
            runs["shared"].to_numpy().tolist(),
            runs["tail"].to_numpy().tolist(),
            np.flatnonzero(runs["starts_run"]).tolist(),
        )
        merged = runs.select(list(_LOCATION_FIELDS)).take(order)
        left_len, right_len = self._reach(
            np.array(lcps), ByteStrings.of(merged["before"])
        )
        yield _repeat_records(merged, left_len, right_len, right_len > 0)

        merged = merged.append_column("suffix", pa.array(suffixes, pa.large_binary()))
        for windows in self._windows(merged.filter(merged["crowded"])):
            yield from _sorted_runs(windows)

    def _stretches(self, texts: ByteStrings) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of anchor spans, with the prefix hash at each anchor."""
        unused_bits = np.uint64(8 * max(8 - self.beginning, 0))

        def compute_priorities(start: int, stop: int) -> np.ndarray:
            first_bytes = (
                uint64_windows(texts.data[start : stop + 7])[: stop - start]
                << unused_bits
            )
            return (first_bytes * GOLDEN_RATIO_64) >> np.uint64(33)

        num_candidates = self.window - self.beginning + 1
        for spans in find_anchor_spans(
            compute_priorities, texts.offsets, self.window, num_candidates
        ):
            low, high = spans[1, 0], spans[2, -1]
            anchors = spans[0] - low
            yield spans, hash_spans(
                texts.data[low:high], anchors, anchors + self.beginning
            )

    def _candidates(self, shard: Shard) -> Iterator[pa.Table]:
        """Yield the suffixes whose prefix may repeat, truncated to their anchor spans."""
        hash_counts = HashCounts(shard.inbox, self.shard_count)
        data = shard.texts.data.tobytes()
        reversed_data, end = data[::-1], len(data)
        for spans, hashes in self._stretches(shard.texts):
            counts = hash_counts.of(hashes)
            (anchors, starts, stops), hashes = spans[:, counts > 0], hashes[counts > 0]
            suffix = copy_spans(data, anchors, stops)
            before = copy_spans(reversed_data, end - anchors, end - starts)
            is_hot = counts[counts > 0] >= self.crowd
            if is_hot.any():
                hashes[is_hot] = (
                    ByteStrings.of(suffix.filter(is_hot)).hashes() * GOLDEN_RATIO_64
                )
                hashes[is_hot] += ByteStrings.of(before.filter(is_hot)).hashes()
            origin = np.full(len(anchors), shard.inbox.shard)
            columns = [
                hash_to_shard(hashes, self.shard_count),
                suffix,
                origin,
                anchors,
                before,
                is_hot,
            ]
            yield pa.table(columns, ["to", "suffix", *_LOCATION_FIELDS])

    def _reach(
        self, lcps: np.ndarray, before: ByteStrings
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return how far matches of at least one window extend left and right of each anchor.

        Traverses the LCP intervals top-down. The suffixes in an interval match up to its depth, and
        sorting them by their preceding bytes makes those with the longest left match adjacent.
        """
        rank = pc.rank(before.arrow(), tiebreaker="first").to_numpy()
        left_len, right_len = np.zeros((2, len(lcps)), np.int64)
        indices = np.arange(len(lcps))
        lcps = np.where(lcps >= self.beginning, lcps, 0)
        while lcps.any():
            in_interval = (lcps > 0) | (np.roll(lcps, -1) > 0)
            indices = indices[in_interval]
            lcps = lcps[in_interval]
            is_start = lcps == 0
            interval = np.cumsum(is_start) - 1
            depth = np.minimum.reduceat(
                np.where(is_start, self.window, lcps), np.flatnonzero(is_start)
            )
            depth = depth[interval]
            ordered = indices[np.lexsort((rank[indices], interval))]
            left_lcps = before.common_prefixes(ordered[:-1], ordered[1:])
            pairs = np.flatnonzero(
                ~is_start[1:] & (left_lcps + depth[1:] >= self.window)
            )
            for side in ordered[pairs], ordered[pairs + 1]:
                left_len[side] = np.maximum(left_len[side], left_lcps[pairs])
                right_len[side] = depth[pairs]
            lcps = np.where(lcps > depth, lcps, 0)
        return left_len, right_len

    def _windows(self, hot_suffixes: pa.Table) -> Iterator[pa.Table]:
        """Expand the distinct anchor spans in ``hot_suffixes`` into one suffix per window."""
        hot_suffixes, is_first = _sort_and_flag_distinct(
            hot_suffixes, ["suffix", "before"]
        )
        distinct = hot_suffixes.filter(is_first)
        left_len = ByteStrings.of(distinct["before"]).sizes
        counts = left_len + ByteStrings.of(distinct["suffix"]).sizes - self.window + 1
        for rows in chunk_slices(counts, SUFFIXES_PER_RUN):
            chunk = distinct[rows]
            span_parts = zip(chunk["before"].to_pylist(), chunk["suffix"].to_pylist())
            spans = ByteStrings.of(
                [before[::-1] + suffix for before, suffix in span_parts]
            )
            span_idx = parent_indices(counts[rows])
            offset = concat_ranges(0, counts[rows])
            starts = spans.offsets[span_idx] + offset
            suffix = copy_spans(spans.data.tobytes(), starts, starts + self.window)
            columns = [
                hash_to_shard(ByteStrings.of(suffix).hashes(), self.shard_count),
                suffix,
                chunk["origin"].to_numpy()[span_idx],
                (chunk["position"].to_numpy() - left_len[rows])[span_idx] + offset,
                pa.repeat(pa.scalar(b"", pa.large_binary()), len(starts)),
                np.zeros(len(starts), bool),
            ]
            yield pa.table(columns, ["to", "suffix", *_LOCATION_FIELDS])


def _sort_and_flag_distinct(
    suffixes: pa.Table, keys: list[str]
) -> tuple[pa.Table, np.ndarray]:
    """Sort by ``keys`` and flag the first row of each group of duplicates."""
    suffixes = suffixes.combine_chunks().sort_by([(key, "ascending") for key in keys])
    is_first = np.arange(len(suffixes)) == 0
    for key in keys:
        is_first[1:] |= pc.not_equal(suffixes[key][1:], suffixes[key][:-1]).to_numpy()
    return suffixes, is_first


def _sorted_runs(suffixes: pa.Table) -> Iterator[Records]:
    """Emit local duplicates as repeats, then one deduplicated sorted run per target shard."""
    suffixes, is_first = _sort_and_flag_distinct(suffixes, ["to", "suffix", "before"])
    left_len = ByteStrings.of(suffixes["before"]).sizes
    right_len = ByteStrings.of(suffixes["suffix"]).sizes
    yield _repeat_records(
        suffixes, left_len, right_len, ~(is_first & np.roll(is_first, -1))
    )

    distinct = suffixes.filter(is_first)
    target_shards = distinct["to"].to_numpy()
    starts_run = np.zeros(len(distinct), bool)
    starts_run[run_offsets(target_shards)[:-1]] = True
    lcps, tail = front_code(ByteStrings.of(distinct["suffix"]), starts_run)
    location = {name: distinct[name] for name in _LOCATION_FIELDS}
    yield _RUNS.to(
        target_shards, starts_run=starts_run, shared=lcps, tail=tail, **location
    )


def _repeat_records(
    suffixes: pa.Table,
    left_len: np.ndarray,
    right_len: np.ndarray,
    is_repeat: np.ndarray,
) -> Records:
    origins, positions = (
        suffixes[name].to_numpy()[is_repeat] for name in ("origin", "position")
    )
    return REPEATS.to(
        origins,
        start=positions - left_len[is_repeat],
        stop=positions + right_len[is_repeat],
    )


def _remove_repeats(shard: Shard) -> list[pa.Array]:
    starts, stops = (column.to_numpy() for column in shard.inbox.take(REPEATS).columns)
    return list(cut(shard.texts, *merge_spans(starts, stops, shard.texts.offsets)))
