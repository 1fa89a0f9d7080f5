"""Tests for each query on a stored corpus, against SQL, Python or tokenizer library references."""

import zlib
from collections import defaultdict
from hashlib import sha256

import duckdb
import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dripmeter.llm import queries, queries_sql
from dripmeter.llm.vocabulary import read_vocabulary
from tests.llm import plain
from tests.llm.corpora import load_documents
from tests.support.compare import collect_sorted_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
        (queries.common_lines, queries_sql.COMMON_LINES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, medium_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{medium_dir}/{name}.parquet'"
            )
        expected = connection.sql(statement)
        result_df = query(spark, medium_dir)
        assert result_df.columns == expected.columns
        assert collect_sorted_rows(result_df) == collect_sorted_rows(
            expected.fetchall()
        )


def test_quality_classifier_generalizes_to_held_out_documents(spark, medium_dir):
    scores = queries.quality_scores(spark, medium_dir).toPandas()
    assert sorted(scores["doc_id"]) == sorted(
        doc_id for doc_id, _ in load_documents(medium_dir)
    )
    folds = scores["doc_id"].map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3)
    assert (scores["held_out"] == (folds == 1)).all()
    assert scores["score"].between(0, 1).all()
    assert (scores["predicted"] == (scores["score"] >= 0.5)).all()

    labels = queries.read_table(spark, medium_dir, "labels").toPandas()
    held_out = scores[scores["held_out"]].merge(labels)
    recalls = (
        (held_out["predicted"] == held_out["quality"])
        .groupby(held_out["quality"])
        .mean()
    )
    assert recalls[1] >= 0.98 and recalls[0] >= 0.9


def test_repeated_bytes_match_sliding_window_reference(spark, medium_dir):
    docs = load_documents(medium_dir)
    expected = [
        (
            doc_id,
            num_bytes,
            num_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, spans, kept_bytes), (_, text) in zip(
            plain.remove_duplicate_bytes(docs, 200), docs
        )
        for num_bytes in [len(plain.encode_utf8(text))]
    ]
    assert collect_sorted_rows(
        queries.repeated_bytes(spark, medium_dir)
    ) == collect_sorted_rows(expected)


def test_sentence_piece_ids_match_reference_tokenizer_and_round_trip(spark, medium_dir):
    tokenizer = SentencePieceProcessor(model_proto=read_vocabulary(queries.PIECE_MODEL))
    expected = [
        (doc_id, ids, len(ids), sha256(plain.encode_utf8(text)).hexdigest(), True)
        for doc_id, text in load_documents(medium_dir)
        for ids in [tokenizer.encode(text or "")]
    ]
    assert collect_sorted_rows(
        queries.sentence_piece_ids(spark, medium_dir)
    ) == collect_sorted_rows(expected)


def test_token_counts_match_reference_tokenizer(spark, medium_dir):
    tokenizer = Tokenizer.from_buffer(read_vocabulary(queries.COUNTING_VOCABULARY))
    expected = [
        (doc_id, len(plain.encode_utf8(text)), num_tokens, num_tokens > 1024)
        for doc_id, text in load_documents(medium_dir)
        for num_tokens in [len(tokenizer.encode(text or "", add_special_tokens=False))]
    ]
    assert collect_sorted_rows(
        queries.token_counts(spark, medium_dir)
    ) == collect_sorted_rows(expected)


def test_packed_sequences_contain_all_tokens_and_are_nearly_full(spark, medium_dir):
    tokenizer = Tokenizer.from_buffer(read_vocabulary(queries.PACKING_VOCABULARY))
    expected = []
    for doc_id, text in load_documents(medium_dir):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 2048)):
            piece = ids[start : start + 2048]
            expected.append(
                (doc_id, piece_index, start, len(piece), zlib.crc32(piece.tobytes()))
            )
    rows = collect_sorted_rows(queries.packed_sequences(spark, medium_dir))
    assert [row[:5] for row in rows] == collect_sorted_rows(expected)

    sequence_lengths = defaultdict(int)
    for *_, length, _, sequence_id, offset in sorted(rows, key=lambda row: row[5:]):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) <= 1.005 * sum(sequence_lengths.values()) / 2048 + 1
