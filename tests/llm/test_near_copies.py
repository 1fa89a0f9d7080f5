"""Tests for the Jaccard join, signatures and connected components against brute-force results."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from dripmeter.llm import jaccard_join
from dripmeter.llm.arrays import mix64, sizes_to_offsets
from dripmeter.llm.components import components
from dripmeter.llm.jaccard_join import near_copies
from dripmeter.llm.prefixes import PrefixScheme
from dripmeter.llm.shards import ShardLayout
from tests.llm import plain
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support.compare import collect_sorted_rows


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = generate_text(
            rng, rng.randrange(2)
        ).split()
    return " ".join(words)


def generate_near_duplicates(
    seed: int, num_docs: int, vocab_size: int
) -> list[plain.Document]:
    """Generate synthetic documents, most of them within a few edits of an earlier one."""
    rng, texts = random.Random(seed), []
    for _ in range(num_docs):
        if texts and rng.random() < 0.85:
            texts.append(apply_random_edits(rng, rng.choice(texts), rng.randrange(4)))
        else:
            texts.append(
                generate_text(rng, rng.choice([2, 9, 34, 66, 130]), vocab_size)
            )
    return list(zip(rng.sample(range(10 * num_docs), num_docs), texts))


@pytest.mark.parametrize("threshold", ["3/10", "4/5", "17/20", "1"])
@pytest.mark.parametrize(
    "class_limits", [(), (0,), (0, 0), (20, 45), (10, 25, 50)], ids=str
)
def test_similar_sets_share_signature_with_valid_overlap_bound(threshold, class_limits):
    rng, token_sets = random.Random(1), []
    for _ in range(150):
        random_set = set(rng.sample(range(150), rng.choice([1, 3, 8, 17, 33, 66])))
        base_set = (
            rng.choice(token_sets) if token_sets and rng.random() < 0.8 else random_set
        )
        token_sets.append(
            base_set ^ set(rng.sample(range(150), rng.randrange(4))) or random_set
        )
    tokens = np.array([token for token_set in token_sets for token in token_set])
    counts = np.bincount(tokens)[tokens]
    signatures = PrefixScheme(Fraction(threshold), class_limits).signatures(
        mix64(tokens.astype(np.uint64) + 1),
        counts * (counts > 1),
        sizes_to_offsets(list(map(len, token_sets))),
    )
    overlap_bounds = [
        dict(signatures[1:, signatures[0] == i].T.tolist())
        for i in range(len(token_sets))
    ]

    for (left_set, left_bounds), (right_set, right_bounds) in combinations(
        zip(token_sets, overlap_bounds), 2
    ):
        if len(left_set & right_set) >= Fraction(threshold) * len(left_set | right_set):
            pair_bounds = [
                min(left_bounds[key], right_bounds[key])
                for key in left_bounds.keys() & right_bounds.keys()
            ]
            assert max(pair_bounds) >= len(left_set & right_set)


def test_single_shared_frequent_token_yields_no_candidate_pair():
    tokens = mix64(np.array([*range(1, 65), *range(64, 128)], np.uint64))
    frequencies = np.where(tokens == tokens[63], 50, 99)
    offsets = np.array([0, 64, 128])

    def count_shared_signatures(class_limits: tuple[int, ...]) -> int:
        signatures = PrefixScheme(Fraction(4, 5), class_limits).signatures(
            tokens, frequencies, offsets
        )
        return len(signatures[1]) - len(set(signatures[1]))

    assert (count_shared_signatures((100,)), count_shared_signatures((10,))) == (1, 0)


def test_connected_components_of_path_star_and_random_graphs(spark, folder):
    rng = random.Random(2)
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((300, leaf) for leaf in range(100, 300)),
        (7, 7),
        (300, 100),
    ]
    edges += [(rng.randrange(-99, 0), rng.randrange(-99, 0)) for _ in range(50)]
    roots = plain.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = components(
        spark.createDataFrame(edges, "one long, other long"), folder / "steps"
    )
    assert collect_sorted_rows(components_df) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    words = [f"w{i}" for i in range(20)]
    texts = [
        words,
        words[:17],
        words[4:],
        ["SHORT", "é"],
        ["short\t", "é"],
        ["short", "É"],
    ]
    result = near_copies(
        create_documents_df(spark, list(enumerate(map(" ".join, texts)))), 1, 0.85
    )
    assert [row[2] for row in collect_sorted_rows(result.groups)] == [0, 0, 2, 3, 3, 5]
    assert collect_sorted_rows(result.links, "intersection", "union") == [
        (2, 2),
        (17, 20),
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "vocabulary", "class_limits"),
    [(4, 0.85, 5000, (32, 4096)), (2, 0.8, 9, (3, 30))],
)
def test_groups_match_all_pairs_reference(
    spark, monkeypatch, width, threshold, vocabulary, class_limits
):
    monkeypatch.setattr(jaccard_join, "PAIR_QUOTA", 3)
    docs = [
        (doc_id + 1000, text)
        for doc_id, text in generate_near_duplicates(width, 300, vocabulary)
    ] + make_edge_case_documents()
    result = near_copies(
        create_documents_df(spark, docs),
        width,
        threshold,
        class_limits,
        ShardLayout(8000),
    )
    assert collect_sorted_rows(result.groups) == collect_sorted_rows(
        plain.near_groups(docs, width, threshold)
    )


def test_connects_large_clusters_and_long_texts_with_few_edges(spark):
    rng = random.Random(3)
    duplicate_text = generate_text(rng, 50)
    base_text = generate_text(rng, 200)
    long_text = generate_text(rng, 60_000)
    texts = [duplicate_text] * 700 + [
        apply_random_edits(rng, base_text, 1) for _ in range(700)
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 300),
        *(generate_text(rng, 50) for _ in range(698)),
    ]
    result = near_copies(
        create_documents_df(spark, list(enumerate(texts))), layout=ShardLayout(200_000)
    )
    expected = [0] * 700 + [700] * 700 + [1400, 1400, *range(1402, 2100)]
    assert [row[2] for row in collect_sorted_rows(result.groups)] == expected
    assert result.links.count() < 10 * 700
