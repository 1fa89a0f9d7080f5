"""Naive pure-Python reference implementations of the operators."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby

Document = tuple[int | None, str | None]


def encode_utf8(text: str | None) -> bytes:
    return (text or "").encode()


def remove_duplicate_bytes(docs: list[Document], window_size: int) -> list[tuple]:
    """Return each document's ID, removed spans and remaining bytes after deduplication."""
    texts = [encode_utf8(text) for _, text in docs]
    counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    results = []
    for (doc_id, _), text in zip(docs, texts):
        removed_mask = [False] * len(text)
        for i in range(len(text) - window_size + 1):
            if counts[text[i : i + window_size]] > 1:
                removed_mask[i : i + window_size] = [True] * window_size
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        results.append((doc_id, [(run[0], run[-1] + 1) for run in runs], kept_bytes))
    return results


def remove_duplicate_passages(docs: list[Document], window_size: int) -> list[tuple]:
    """Return each document's ID, original word count and remaining words after deduplication."""
    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, encode_utf8(text).split())
        for doc_id, text in docs
    ]
    min_ranks = defaultdict(lambda: float("inf"))
    for rank, words in ranked_docs:
        for i in range(len(words) - window_size + 1):
            passage = tuple(words[i : i + window_size])
            min_ranks[passage] = min(min_ranks[passage], rank)
    results = []
    for (doc_id, _), (rank, words) in zip(docs, ranked_docs):
        removed_indices = set()
        for i in range(len(words) - window_size + 1):
            if min_ranks[tuple(words[i : i + window_size])] < rank:
                removed_indices.update(range(i, i + window_size))
        results.append(
            (
                doc_id,
                len(words),
                [w for i, w in enumerate(words) if i not in removed_indices],
            )
        )
    return results


def shingles(text: str | None, width: int) -> set[tuple]:
    words = encode_utf8(text).lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[i : i + width]) for i in starts}


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def near_groups(docs: list[Document], width: int, threshold: float) -> list[tuple]:
    """Return each document's ID, shingle count and near-duplicate component ID."""
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in docs]
    min_jaccard = Fraction(str(threshold))
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingle_sets
        if doc_id is not None and shingle_set
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(candidates, 2)
        if len(left_set & right_set) >= min_jaccard * len(left_set | right_set)
    ]
    component_ids = find_connected_components(
        {doc_id for doc_id, _ in shingle_sets} - {None}, edges
    )
    return [
        (doc_id, len(shingle_set), component_ids.get(doc_id))
        for doc_id, shingle_set in shingle_sets
    ]
