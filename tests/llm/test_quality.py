"""Tests for the subword classifier. All texts, including the low-quality ones, are synthetic."""

import random

import numpy as np
import pytest

from dripmeter.llm.quality import fit_classifier, with_score
from dripmeter.llm.strings import ByteStrings
from dripmeter.llm.subwords import SubwordFeatures, SubwordConfig, SubwordModel
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support.compare import collect_sorted_rows

SMALL_MODEL_SETTINGS = SubwordConfig(buckets=1 << 14)
LABELS_SCHEMA = "doc_id long, quality int"


def generate_example_text(rng: random.Random, is_high_quality: bool) -> str:
    """Generate a text of effectively unique words, so only their suffixes reveal the class."""
    return " ".join(
        word + ("ly" if is_high_quality else "zz")
        for word in generate_text(rng, 30, 10**9).split()
    )


def test_classifies_unseen_words_by_character_ngrams():
    rng, labels = random.Random(0), np.arange(200) % 2
    texts = [generate_example_text(rng, label).encode() for label in labels]
    model = SubwordModel.fit(
        ByteStrings.of(texts[:100]), labels[:100], SMALL_MODEL_SETTINGS
    )
    assert (
        model.scorer().probabilities(ByteStrings.of(texts[100:])).round()
        == labels[100:]
    ).all()


def test_batch_scores_match_softmax_of_per_text_mean_embeddings():
    texts = [plain.encode_utf8(text) for text in EDGE_CASE_TEXTS] + [
        b"cut \xe2\x82 off \xff"
    ]
    model = SubwordModel.fit(
        ByteStrings.of(texts), np.arange(len(texts)) % 2, SMALL_MODEL_SETTINGS
    )
    for text, score in zip(texts, model.scorer().probabilities(ByteStrings.of(texts))):
        ((buckets, weights),) = SubwordFeatures(
            ByteStrings.of([text]), SMALL_MODEL_SETTINGS
        ).shares()
        exp_logits = np.exp(
            model.output @ (weights @ model.embeddings[buckets]) + model.bias
        )
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-4)


def test_training_sample_is_bounded_and_independent_of_partitioning_and_duplicates(
    spark, monkeypatch
):
    samples, rng = [], random.Random(1)
    monkeypatch.setattr(
        SubwordModel, "fit", lambda texts, *_: samples.append(texts.arrow())
    )
    docs_df = create_documents_df(
        spark,
        [(i, generate_example_text(rng, True)) for i in range(100)]
        + [(100, "x" * 9000)],
    )
    labels_df = spark.createDataFrame([(i, 1) for i in range(200)], LABELS_SCHEMA)
    fit_classifier(docs_df, labels_df, max_documents=7)
    fit_classifier(docs_df, labels_df, max_bytes=4000)
    fit_classifier(
        docs_df.union(docs_df).repartition(3),
        labels_df.union(labels_df),
        max_bytes=4000,
    )
    assert len(samples[0]) == 7 and 3500 < len(ByteStrings.of(samples[1]).data) <= 4000
    assert samples[1] == samples[2]


def test_scores_all_edge_case_rows_and_does_not_truncate_long_text(spark):
    rng = random.Random(2)
    long_text = " ".join(generate_example_text(rng, i < 500) for i in range(5000))
    docs = make_edge_case_documents() + [
        (i, generate_example_text(rng, i % 2)) for i in range(200, 260)
    ]
    labels = [(i, i % 2) for i in range(200, 260)] + [
        (None, 1),
        (3, None),
        (4, 7),
        (0, 0),
    ]
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    model = fit_classifier(
        create_documents_df(spark, docs), labels, settings=SMALL_MODEL_SETTINGS
    )

    scored_rows = collect_sorted_rows(
        with_score(create_documents_df(spark, [*docs, (300, long_text)]), model),
        "doc_id",
        "score",
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == len(docs) + 1 and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert scores[0] == scores[1] < 0.5 and scores[300] < 0.5 < scores[201]


def test_score_is_neutral_without_training_examples(spark):
    docs_df = create_documents_df(spark, [(1, "text")])
    model = fit_classifier(
        docs_df, spark.createDataFrame([], LABELS_SCHEMA), settings=SMALL_MODEL_SETTINGS
    )
    assert collect_sorted_rows(with_score(docs_df, model), "score") == [(0.5,)]
