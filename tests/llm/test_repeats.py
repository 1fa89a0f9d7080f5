"""Tests for byte and passage deduplication against naive sliding-window references."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dripmeter.llm import anchors, suffix_runs
from dripmeter.llm.shards import ShardLayout
from dripmeter.llm.strings import ByteStrings
from dripmeter.llm.substring_dedup import remove_repeated_passages
from dripmeter.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import plain
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_overlapping_documents,
    generate_text,
)
from tests.support.compare import collect_sorted_rows

# Force many shards and several shuffles, and treat nearly every repeat as a hot key.
SMALL_SHARD_LAYOUT = ShardLayout(shard_bytes=2000, fan_out=5, crowd=3)


def assert_bytes_removed(
    spark, docs, window_size: int, layout: ShardLayout = ShardLayout()
) -> None:
    rows = remove_repeated_bytes(
        create_documents_df(spark, docs), window_size, layout
    ).collect()
    result = [
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept)) for row in rows
    ]
    assert collect_sorted_rows(result) == collect_sorted_rows(
        plain.remove_duplicate_bytes(docs, window_size)
    )


def assert_passages_removed(
    spark, docs, window_size: int, layout: ShardLayout = ShardLayout()
) -> None:
    rows = remove_repeated_passages(
        create_documents_df(spark, docs), window_size, layout
    ).collect()
    result = [(row.doc_id, row.n_words, row.kept.encode().split()) for row in rows]
    assert collect_sorted_rows(result) == collect_sorted_rows(
        plain.remove_duplicate_passages(docs, window_size)
    )
    assert all(
        row.n_removed == row.n_words - len(row.kept.encode().split()) for row in rows
    )


def merge_suffix_runs(
    runs: list[list[bytes]],
) -> tuple[list[int], list[int], list[bytes]]:
    starts = np.cumsum([0, *map(len, runs[:-1])])
    strings = ByteStrings.of([string for run in runs for string in sorted(run)])
    prefix_lengths, tails = suffix_runs.front_code(strings, starts)
    return suffix_runs.merge_runs(
        prefix_lengths.tolist(), tails.to_pylist(), starts.tolist()
    )


SHORT_STRINGS = st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"abcdefghi"])).map(
    b"".join
)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(SHORT_STRINGS, min_size=1), min_size=1))
def test_merge_returns_sorted_strings_and_common_prefix_lengths(runs):
    order, prefix_lengths, strings = merge_suffix_runs(runs)
    entries = [string for run in runs for string in sorted(run)]
    assert strings == sorted(entries) == [entries[i] for i in order]
    assert prefix_lengths == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *strings], strings)
    ]


def test_loser_tree_does_not_rescan_common_prefixes(monkeypatch):
    bytes_scanned = []

    def compare_from_spy(left, right, offset, original=suffix_runs.compare_from):
        prefix_length, sorts_after = original(left, right, offset)
        bytes_scanned.append(prefix_length - offset)
        return prefix_length, sorts_after

    monkeypatch.setattr(suffix_runs, "compare_from", compare_from_spy)
    runs = [[b"x" * 1000 + bytes([run + 7 * i]) for i in range(30)] for run in range(7)]
    merge_suffix_runs(runs)
    assert sum(bytes_scanned) == 1000 * (len(runs) - 1)


def test_removes_both_occurrences_but_keeps_repeats_below_min_length(spark):
    docs_df = create_documents_df(
        spark, [(1, "<abcdef>123"), (2, "[abcdef]"), (3, "abcde"), (4, "f>123")]
    )
    rows = collect_sorted_rows(remove_repeated_bytes(docs_df, 6), "doc_id", "kept")
    assert rows == [(1, b"<>123"), (2, b"[]"), (3, b"abcde"), (4, b"f>123")]


def test_keeps_passage_in_first_document_and_preserves_other_whitespace(spark):
    docs_df = create_documents_df(
        spark, [(7, "x\ta b\nc  y\n"), (3, "a b c a b c"), (9, "A b c")]
    )
    assert collect_sorted_rows(
        remove_repeated_passages(docs_df, 3), "doc_id", "removed", "kept"
    ) == [
        (3, [], "a b c a b c"),
        (7, [(2, 9)], "x\ty\n"),
        (9, [], "A b c"),
    ]


@pytest.mark.parametrize(
    ("size", "vocabulary", "layout"),
    [
        (1, 2, ShardLayout()),
        (11, 3, SMALL_SHARD_LAYOUT),
        (40, 2, ShardLayout()),
        (61, 5000, SMALL_SHARD_LAYOUT),
    ],
)
def test_removes_repeated_bytes_from_overlapping_documents(
    spark, monkeypatch, size, vocabulary, layout
):
    monkeypatch.setattr(anchors, "WINDOWS_AT_ONCE", 500)
    assert_bytes_removed(
        spark, generate_overlapping_documents(size, 200, vocabulary), size, layout
    )


@pytest.mark.parametrize(
    ("size", "vocabulary", "layout"),
    [
        (1, 500, ShardLayout()),
        (4, 6, SMALL_SHARD_LAYOUT),
        (13, 2, ShardLayout()),
        (13, 2, SMALL_SHARD_LAYOUT),
        (20, 5000, SMALL_SHARD_LAYOUT),
    ],
)
def test_removes_repeated_passages_from_overlapping_documents(
    spark, monkeypatch, size, vocabulary, layout
):
    monkeypatch.setattr(anchors, "WINDOWS_AT_ONCE", 100)
    assert_passages_removed(
        spark, generate_overlapping_documents(size, 200, vocabulary), size, layout
    )


def test_handles_edge_case_long_and_periodic_texts(spark):
    long_text = generate_text(random.Random(5), 80_000)
    docs = [
        *make_edge_case_documents(),
        (200, long_text),
        (201, long_text[200_000:201_000]),
        (202, "la " * 13),
    ]
    docs += [(203, "la " * 100_000 + "end"), (204, "z" * 300_000)]
    assert_bytes_removed(spark, docs, 200)
    assert_passages_removed(spark, docs, 13)


def test_handles_skew_from_heavily_duplicated_text_and_passage(spark):
    rng = random.Random(6)
    text = generate_text(rng, 60)
    passage = generate_text(rng, 45)
    quoting_texts = [
        f"{generate_text(rng, 9)} {passage} {generate_text(rng, 9)}" for _ in range(200)
    ]
    docs = list(
        enumerate(
            [text] * 200 + quoting_texts + [generate_text(rng, 50) for _ in range(200)]
        )
    )
    layout = ShardLayout(shard_bytes=20_000, crowd=100)
    assert_bytes_removed(spark, docs, 200, layout)
    assert_passages_removed(spark, docs, 13, layout)


def test_hot_key_threshold_scales_down_for_smaller_shards():
    layout = ShardLayout(shard_bytes=8000, crowd=4000)
    assert [layout.crowd_for(num_bytes) for num_bytes in (9000, 8000, 2000, 0)] == [
        4000,
        4000,
        1000,
        256,
    ]
    assert SMALL_SHARD_LAYOUT.crowd_for(0) == 3


def test_removes_passage_that_is_hot_key_only_in_small_shards(spark):
    rng = random.Random(7)
    passage = generate_text(rng, 30)
    docs = [
        (i, f"{generate_text(rng, 9)} {passage} {generate_text(rng, 9)}")
        for i in range(300)
    ]
    assert_passages_removed(spark, docs, 13)
