"""Substring deduplication: remove passages seen in an earlier document, using fixed-block anchors.

1. Split every document into non-overlapping blocks of half a window and index them. Every window
   contains a full block, so probing the index with each block-length sliding window finds every
   copy of it.
2. Select one hit per window by content, so that all copies select the same one. Shuffle that hit
   and its surrounding words to the shard that owns its block.
3. Extend all hits on a block together, one word at a time in both directions, without generating
   pairs. Extensions that match a full window in an earlier document overlap along a duplicate
   passage and are merged into a maximal span. Matching compares words, not their hashes.

To avoid skew, hits on a hot block are partitioned by context instead, and the distinct ones are
then reshuffled by window.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dripmeter.llm.anchors import NEVER, REPEATS, SPANS, find_anchor_spans, cut
from dripmeter.llm.arrays import (
    merge_spans,
    parent_indices,
    chunk_slices,
    concat_ranges,
    rolling_hashes,
)
from dripmeter.llm.shards import (
    NULL_ID,
    Inbox,
    ShardLayout,
    Records,
    Shard,
    ShardedCorpus,
    Topic,
)
from dripmeter.llm.strings import ByteStrings, WordSpans, copy_spans
from dripmeter.llm.tally import (
    HashCounts,
    Occurrences,
    hash_to_shard,
    count_repeated_hashes,
)

WORDS_PER_CHUNK = 1 << 21

# ``position`` is the index of the hit's first word in its shard, and ``lead`` is its index in
# ``context``. ``stretch`` identifies the windows that selected the hit by the first one's start.
_HITS = Topic(
    "hits",
    {
        "origin": pa.int64(),
        "stretch": pa.int64(),
        "position": pa.int64(),
        "doc": pa.int64(),
        "lead": pa.int64(),
        "context": pa.large_binary(),
        "crowded": pa.bool_(),
    },
)
_EXTENDED_HITS = Topic(
    "extended",
    {
        "stretch": pa.int64(),
        "position": pa.int64(),
        "back": pa.int64(),
        "forth": pa.int64(),
    },
)
# A hit that has the same document and context as ``stretch``, and so reuses its result.
_DUPLICATE_HITS = Topic("echoes", {"stretch": pa.int64(), "position": pa.int64()})


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, layout: ShardLayout = ShardLayout()
) -> DataFrame:
    """Remove every run of ``window`` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and must match exactly. Adds ``n_words``, ``n_removed``,
    ``removed`` (the maximal spans, in UTF-8 bytes) and ``kept`` (the text without the removed words
    and their trailing whitespace). Repeats within the same id are kept, so duplicate rows do not
    affect each other. Null ids sort last, and null text is treated as empty. Each task needs enough
    memory for one shard and its longest text.
    """
    if window < 1:
        raise ValueError("window must be positive")
    corpus = ShardedCorpus(docs, layout)
    hot_key_threshold = layout.crowd_for(corpus.total_bytes / corpus.count)
    anchors = _BlockAnchors(window, (window + 1) // 2, corpus.count, hot_key_threshold)
    hits = corpus.scan(anchors.hits, count_repeated_hashes(corpus, anchors.probes))
    extended = corpus.combine(anchors.extend, corpus.combine(anchors.extend, hits))
    added_schema = f"n_words long, n_removed long, removed {SPANS}, kept binary"
    cleaned = corpus.annotate(_remove_repeats, extended, added_schema)
    return cleaned.withColumn("kept", F.col("kept").cast("string"))


@dataclass(frozen=True)
class _BlockAnchors:
    window: int
    block: int
    shard_count: int
    crowd: int

    def probes(self, shard: Shard) -> Iterator[Occurrences]:
        """Hash every block-length sliding window and flag the block-aligned ones for indexing."""
        words = shard.texts.words()
        counts = np.where(words.counts >= self.window, words.counts - self.block + 1, 0)
        hashes = rolling_hashes(words.hashes(), self.block)
        yield hashes[concat_ranges(words.offsets[:-1], counts)], concat_ranges(
            0, counts
        ) % self.block == 0

    def hits(self, shard: Shard) -> Iterator[Records]:
        """Emit only the first hit per context, resolving copies in later documents locally."""
        words = shard.texts.words()
        shard_id = shard.inbox.shard
        hashes = rolling_hashes(words.hashes(), self.block)
        counts = HashCounts(shard.inbox, self.shard_count).of(hashes)

        def get_priorities(start: int, stop: int) -> np.ndarray:
            return np.where(
                counts[start:stop] > 0, hashes[start:stop] >> np.uint64(33), NEVER
            )

        n_candidates = self.window - self.block + 1
        batches = find_anchor_spans(
            get_priorities, words.offsets, self.window, n_candidates
        )
        anchor_spans = np.hstack([np.zeros((3, 0), np.int64), *batches])
        for rows in chunk_slices(anchor_spans[2] - anchor_spans[1], WORDS_PER_CHUNK):
            positions, starts, stops = anchor_spans[:, rows]
            doc_ids = shard.ids[np.searchsorted(words.offsets, positions, "right") - 1]
            contexts = _extract_passages(words, starts, stops)
            anchor_offsets = positions - starts
            first_idx = _first_with_same_context(contexts, anchor_offsets)
            is_first = first_idx == np.arange(len(first_idx))
            is_resolved = doc_ids[first_idx] < doc_ids
            is_same_doc_dup = ~is_first & ~is_resolved

            _, start, stop = merge_spans(
                starts[is_resolved], stops[is_resolved], words.offsets
            )
            yield REPEATS.to(shard_id, start=start, stop=stop)
            yield _DUPLICATE_HITS.to(
                shard_id,
                stretch=starts[first_idx[is_same_doc_dup]],
                position=positions[is_same_doc_dup],
            )

            positions = positions[is_first]
            contexts = contexts.filter(is_first)
            partition_keys = hashes[positions]
            is_hot = counts[positions] >= self.crowd
            partition_keys[is_hot] = ByteStrings.of(contexts.filter(is_hot)).hashes()
            yield _HITS.to(
                hash_to_shard(partition_keys, self.shard_count),
                origin=np.full(len(positions), shard_id),
                stretch=starts[is_first],
                position=positions,
                doc=doc_ids[is_first],
                lead=anchor_offsets[is_first],
                context=contexts,
                crowded=is_hot,
            )

    def extend(self, inbox: Inbox) -> Iterator[Records]:
        hits = inbox.take(_HITS)
        if not len(hits):
            return
        backward, forward = self._reach(hits)
        matched = hits.filter(forward > 0)
        yield _EXTENDED_HITS.to(
            matched["origin"].to_numpy(),
            stretch=matched["stretch"],
            position=matched["position"],
            back=backward[forward > 0],
            forth=forward[forward > 0],
        )
        yield from self._by_window(hits.filter(hits["crowded"]).sort_by("doc"))

    def _reach(self, hits: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each hit's backward and forward match lengths, in words.

        Only full windows that appear in an earlier document count as matches. Hits stay in the
        same equivalence class as long as all the words added so far are equal.
        """
        words = ByteStrings.of(hits["context"]).words()
        word_ids, vocabulary = words.numbered()
        doc_ids = hits["doc"].to_numpy()
        anchor_offsets = hits["lead"].to_numpy()
        anchors = words.offsets[:-1] + anchor_offsets
        suffix_lengths = words.counts - anchor_offsets

        def refine(classes: np.ndarray, shift: int) -> np.ndarray:
            next_ids = word_ids.take(anchors + shift, mode="clip")
            return pd.factorize(classes * np.int64(len(vocabulary)) + next_ids)[
                0
            ].astype(np.int32)

        block_classes = reduce(refine, range(self.block), np.zeros(len(hits), np.int32))
        right_classes = list(
            accumulate(range(self.block, self.window), refine, initial=block_classes)
        )
        left_classes = accumulate(
            range(-1, -len(right_classes), -1), refine, initial=block_classes
        )

        backward, forward = np.zeros((2, len(hits)), np.int64)
        for n_left, (left, right) in enumerate(
            zip(left_classes, reversed(right_classes))
        ):
            n_right = self.window - n_left
            candidates = np.flatnonzero(
                (anchor_offsets >= n_left) & (suffix_lengths >= n_right)
            )
            classes = pd.factorize(
                left[candidates] * np.int64(len(hits)) + right[candidates]
            )[0]
            min_doc_ids = np.full(len(candidates), NULL_ID)
            np.minimum.at(min_doc_ids, classes, doc_ids[candidates])
            matched = candidates[min_doc_ids[classes] < doc_ids[candidates]]
            backward[matched], forward[matched] = n_left, np.maximum(
                forward[matched], n_right
            )
        return backward, forward

    def _by_window(self, hot_hits: pa.Table) -> Iterator[Records]:
        """Emit one hit per window of each context, using the earliest document that contains it."""
        doc_ids = hot_hits["doc"].to_numpy()
        first_idx = _first_with_same_context(
            hot_hits["context"].combine_chunks(), hot_hits["lead"].to_numpy()
        )
        earliest_hits = hot_hits.filter(doc_ids[first_idx] == doc_ids)
        words = ByteStrings.of(earliest_hits["context"]).words()
        hashes = rolling_hashes(words.hashes(), self.window)
        counts = words.counts - self.window + 1
        locations = earliest_hits.select(["origin", "stretch", "position", "doc"])
        for rows in chunk_slices(counts * self.window, WORDS_PER_CHUNK):
            hit_idx, shift = rows.start + parent_indices(counts[rows]), concat_ranges(
                0, counts[rows]
            )
            starts = words.offsets[hit_idx] + shift
            yield _HITS.to(
                hash_to_shard(hashes[starts], self.shard_count),
                lead=earliest_hits["lead"].to_numpy()[hit_idx] - shift,
                context=_extract_passages(words, starts, starts + self.window),
                crowded=np.zeros(len(starts), bool),
                **{
                    name: locations[name].take(hit_idx)
                    for name in locations.column_names
                },
            )


def _extract_passages(
    words: WordSpans, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    return copy_spans(
        words.texts.data.tobytes(), words.starts[starts], words.stops[stops - 1]
    )


def _first_with_same_context(
    contexts: pa.Array, anchor_offsets: np.ndarray
) -> np.ndarray:
    """Map each hit to the index of the first hit with the same context and anchor offset."""
    context_ids = contexts.dictionary_encode().indices.to_numpy()
    group_keys = anchor_offsets * len(anchor_offsets) + context_ids
    _, first_idx, inverse = np.unique(
        group_keys, return_index=True, return_inverse=True
    )
    return first_idx[inverse]


def _repeated_spans(inbox: Inbox) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop word offsets of all duplicate spans in a shard."""
    extended = inbox.take(_EXTENDED_HITS).to_pandas()
    match_lengths = extended.groupby("stretch")[["back", "forth"]].max()
    duplicates = (
        inbox.take(_DUPLICATE_HITS)
        .to_pandas()
        .join(match_lengths, on="stretch", how="inner")
    )
    resolved = inbox.take(REPEATS)
    starts = [(hits["position"] - hits["back"]) for hits in (extended, duplicates)]
    stops = [(hits["position"] + hits["forth"]) for hits in (extended, duplicates)]
    return np.concatenate([resolved["start"], *starts]), np.concatenate(
        [resolved["stop"], *stops]
    )


def _remove_repeats(shard: Shard) -> list:
    words, texts = shard.texts.words(), shard.texts
    rows, starts, stops = merge_spans(*_repeated_spans(shard.inbox), words.offsets)
    n_removed = np.bincount(rows, stops - starts, len(texts)).astype(np.int64)
    next_word_starts = np.append(words.starts, len(texts.data))[stops]
    byte_stops = np.minimum(next_word_starts, texts.offsets[rows + 1])
    return [
        words.counts,
        n_removed,
        *cut(texts, rows, words.starts[starts], byte_stops),
    ]
