"""Tests for histogram-based top-k search against a full sort of all scores."""

import random

import pytest
from pyspark.sql import functions as F

from dripmeter.llm.top_k import quantize, top_k
from tests.support.compare import collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def best(vectors: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    rows = []
    for query_id, query_vec in queries:
        scores = [
            (-sum(map(int.__mul__, query_vec, vec)), vec_id) for vec_id, vec in vectors
        ]
        ranking = sorted(score for score in scores if score[1] != query_id)[:k]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranking, 1)
        ]
    return sorted(rows)


@pytest.mark.parametrize(("largest", "k"), [(1, 5), (300, 1), (10**9, 40)])
def test_matches_full_sort_with_ties_and_skew(spark, largest, k):
    rng = random.Random(largest)
    vectors = [[rng.randint(-largest, largest) for _ in range(6)] for _ in range(900)]
    vectors = [(i, vectors[i if i % 3 else 0]) for i in range(900)]
    df = spark.createDataFrame(vectors, VECTORS_SCHEMA)
    result_df = top_k(df, df.where("vec_id % 25 = 0"), k, queries_per_block=20)
    assert collect_sorted_rows(result_df) == best(vectors, vectors[::25], k)


def test_handles_small_input_with_ragged_invalid_and_duplicate_vectors(spark):
    valid = [
        (0, [1, 2]),
        (1, [3]),
        (2, []),
        (3, [1, 1, 9]),
        (3, [1, 1, 9]),
        (-4, [-1, -1]),
    ]
    invalid = [(None, [9, 9]), (5, None), (6, [9, None]), (7, [2**62, 1])]
    df = spark.createDataFrame(valid + invalid, VECTORS_SCHEMA)
    df = df.withColumns(
        {name: F.lit("own") for name in ("score", "query", "squared_norm")}
    )
    assert collect_sorted_rows(top_k(df, df, 9)) == best(
        valid, valid[:4] + valid[5:], 9
    )


def test_returns_no_rows_for_empty_inputs_or_self_match_only(spark):
    df = spark.createDataFrame([(0, [1])], VECTORS_SCHEMA)
    for vectors_df, queries_df in ((df.limit(0), df), (df, df.limit(0)), (df, df)):
        assert collect_sorted_rows(top_k(vectors_df, queries_df)) == []


def test_handles_empty_query_blocks(spark):
    vectors = [(i, [i]) for i in range(4)]
    df = spark.createDataFrame(vectors, VECTORS_SCHEMA)
    assert collect_sorted_rows(top_k(df, df, 1, queries_per_block=1)) == best(
        vectors, vectors, 1
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    values = [0.5, -0.001, None, float("nan"), float("inf"), float("-inf")]
    df = spark.createDataFrame([(values,)], "embedding array<float>")
    assert df.select(quantize(F.col("embedding"))).first()[0] == [128, -1] + [None] * 4
