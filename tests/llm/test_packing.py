"""Tests for bin planning against exhaustive search, and for packing pieces into sequences."""

import random
from collections import Counter
from functools import cache

import numpy as np
import pytest

from dripmeter.llm.bin_plan import (
    BinPattern,
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from dripmeter.llm.packing import assemble_sequences, tokenize_and_split, pack
from dripmeter.llm.queries import PACKING_VOCABULARY
from dripmeter.llm.vocabulary import load_tokenizer, read_vocabulary
from tests.llm.corpora import create_documents_df, make_edge_case_documents
from tests.support.compare import collect_sorted_rows


def histogram(lengths: list[int], capacity: int) -> np.ndarray:
    return np.bincount(lengths, minlength=capacity + 1)


def get_bin_loads(plan: list[BinPattern]) -> list[int]:
    loads = [
        (sum(size * copies for size, copies in pattern.contents), pattern.bins)
        for pattern in plan
    ]
    return sorted(load for load, num_bins in loads for _ in range(num_bins))


def find_min_bin_count(lengths: list[int], capacity: int) -> int:
    @cache
    def search(item_index: int, loads: tuple[int, ...]) -> int:
        if item_index == len(lengths):
            return len(loads)
        length = lengths[item_index]
        options = [
            (*loads[:i], load + length, *loads[i + 1 :]) for i, load in enumerate(loads)
        ]
        feasible = [option for option in options if max(option) <= capacity]
        return min(
            search(item_index + 1, tuple(sorted(o)))
            for o in [*feasible, (*loads, length)]
        )

    return search(0, ())


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, pattern_sizes = random.Random(0), Counter()
    for _ in range(1500):
        min_length, num_items = rng.randint(1, 9), rng.randint(1, 9)
        lengths = [
            rng.randint(min_length, rng.choice([15, 30])) for _ in range(num_items)
        ]
        fixed_patterns, remaining_counts = reduce_by_dominance(histogram(lengths, 30))
        remaining_lengths = np.repeat(np.arange(31), remaining_counts).tolist()
        assert (
            sum(get_bin_loads(fixed_patterns)) + sum(remaining_lengths) == sum(lengths)
            and max(get_bin_loads(fixed_patterns), default=0) <= 30
        )
        assert len(get_bin_loads(fixed_patterns)) + find_min_bin_count(
            remaining_lengths, 30
        ) == find_min_bin_count(lengths, 30)
        pattern_sizes.update(
            sum(copies for _, copies in pattern.contents) for pattern in fixed_patterns
        )
    assert pattern_sizes.keys() == {1, 2, 3}


def test_bulk_best_fit_matches_per_item_best_fit():
    rng = random.Random(1)
    for _ in range(200):
        lengths = rng.choices(rng.sample(range(1, 51), rng.randint(1, 12)), k=100)
        loads = []
        for length in sorted(lengths, reverse=True):
            loads.append(0)
            loads[
                loads.index(max(load for load in loads if load + length <= 50))
            ] += length
        assert get_bin_loads(best_fit_decreasing(histogram(lengths, 50))) == sorted(
            filter(None, loads)
        )


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    counts = np.random.default_rng(2).integers(1, 10**8, 2049) * (np.arange(2049) > 0)
    counts[1024:] //= 3
    plan = plan_bins(counts)
    placed_counts = np.zeros_like(counts)
    for pattern in plan:
        for length, copies in pattern.contents:
            placed_counts[length] += copies * pattern.bins
    assert (placed_counts == counts).all() and len(plan) < 4 * 2048
    assert (
        sum(pattern.bins for pattern in plan)
        < 1.001 * (counts @ np.arange(2049)) / 2048
    )


def test_packs_all_pieces_without_gaps_when_lengths_are_skewed(spark):
    vocabulary = read_vocabulary(PACKING_VOCABULARY)
    docs = make_edge_case_documents() + [(i, "the same words") for i in range(200, 500)]
    docs += [(500, "a " * 63), (501, "a " * 64), (502, "many words, " * 20_000)]
    tokenizer = load_tokenizer(vocabulary)
    expected = []
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 64)):
            expected.append(
                (doc_id, piece_index, start, ids[start : start + 64].tobytes())
            )

    packed_df = pack(
        tokenize_and_split(create_documents_df(spark, docs), vocabulary, 64, end_id=7),
        64,
        per_lane=40,
    )
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "ids"
    ) == collect_sorted_rows(expected)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 4 * 64
    placements = collect_sorted_rows(packed_df, "sequence_id", "offset", "ids")
    assert len({placement[:2] for placement in placements}) == len(placements)
    assert all(
        sequences[sequence_id].startswith(ids, 4 * offset)
        for sequence_id, offset, ids in placements
    )


def test_rejects_piece_longer_than_capacity(spark):
    pieces_df = spark.createDataFrame(
        [(1, 0, 9)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack(pieces_df, capacity=8)
