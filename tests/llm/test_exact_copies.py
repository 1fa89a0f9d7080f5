"""Tests for perfect hashing, the digest index and exact deduplication."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dripmeter.llm.digest_index import DigestIndex
from dripmeter.llm.exact_dedup import (
    find_batch_duplicates,
    deduplicate_exact,
    find_exact_duplicates,
    extend_index,
    build_history_index,
    sha256,
)
from dripmeter.llm.perfect_hash import PerfectHash
from tests.llm.corpora import create_documents_df, make_edge_case_documents
from tests.support.compare import collect_sorted_rows

DEDUP_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


@pytest.mark.parametrize("count", [0, 1, 63, 64, 50_000])
def test_perfect_hash_fills_each_slot_exactly_once(count):
    keys = np.zeros((count, 4), np.uint64)
    keys[:, 2] = np.arange(count)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert perfect_hash.slots(keys + np.uint64(1)).max(initial=-1) < count
    assert 64 * len(perfect_hash.bits) <= 3.5 * count + 256


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 4), np.uint64))


def test_reloaded_index_matches_only_indexed_digests(spark, folder):
    def create_entries_df(start: int, stop: int, winner_expr: str):
        digest = sha256(F.col("id").cast("string")).alias("digest")
        return spark.range(start, stop).select(
            digest, F.expr(winner_expr).alias("winner")
        )

    DigestIndex.build(
        create_entries_df(0, 3000, "-id"), folder / "index", per_shard=250
    )
    index = DigestIndex.load(folder / "index")
    assert collect_sorted_rows(index.entries()) == collect_sorted_rows(
        create_entries_df(0, 3000, "-id")
    )
    resolved_df = index.resolve(create_entries_df(2000, 5000, "id"), per_task=100)
    expected = [(-i, True) if i < 3000 else (i, False) for i in range(2000, 5000)]
    assert collect_sorted_rows(resolved_df, "winner", "known") == sorted(expected)


@pytest.mark.parametrize("batches", [1, 3])
def test_keeps_largest_id_among_exact_duplicates(spark, batches):
    docs = make_edge_case_documents() + [
        (i, "hot" if i % 3 else f"{i % 50} ") for i in range(200, 500)
    ]
    docs += [
        (500, "x" * 2_000_000),
        (501, "x" * 2_000_000),
        (502, "Hot"),
        (503, "hot "),
    ]
    docs_with_id = [(doc_id, text or "") for doc_id, text in docs if doc_id is not None]
    keep_ids = {text: doc_id for doc_id, text in sorted(docs_with_id)}
    group_sizes = Counter(t for _, t in docs_with_id)
    expected = [
        (doc_id, keep_ids[text], group_sizes[text], doc_id == keep_ids[text])
        for doc_id, text in docs_with_id
    ]
    expected += [(None, None, 1, True)] * 2
    assert collect_sorted_rows(
        find_exact_duplicates(create_documents_df(spark, docs), batches), *DEDUP_COLUMNS
    ) == collect_sorted_rows(expected)


def test_resolves_hash_collisions_by_comparing_bytes(spark):
    docs_df = create_documents_df(
        spark, list(enumerate(["ab", "cd", "ab", "ef", "cd", "cd"]))
    )
    result_df = find_exact_duplicates(
        docs_df, digest=lambda text: sha256(F.length(text).cast("string"))
    )
    groups = [row[1:3] for row in collect_sorted_rows(result_df)]
    assert groups == [(2, 2), (5, 3), (2, 2), (3, 1), (5, 3), (5, 3)]


def test_deduplicates_new_batch_against_history(spark, folder):
    history_df = create_documents_df(spark, [(1, "old"), (2, "old"), (3, "other")])
    batch_df = create_documents_df(spark, [(10, "old"), (11, "new"), (12, "new")])
    index = build_history_index(history_df, folder / "index")
    result_df = find_batch_duplicates(batch_df, history_df, index)
    assert collect_sorted_rows(result_df, *DEDUP_COLUMNS) == [
        (10, 2, 1, False),
        (11, 12, 2, False),
        (12, 12, 2, True),
    ]
    extended_index = extend_index(index, batch_df, folder / "extended")
    assert collect_sorted_rows(extended_index.entries(), "winner") == [
        (2,),
        (3,),
        (12,),
    ]


def test_deduplicate_exact_keeps_one_of_identical_rows(spark):
    docs_df = create_documents_df(
        spark, [(1, "a"), (2, "a"), (2, "a"), (2, "b"), (3, None), (0, ""), (None, "a")]
    )
    assert collect_sorted_rows(deduplicate_exact(docs_df)) == [
        (None, "a"),
        (2, "a"),
        (2, "b"),
        (3, None),
    ]
