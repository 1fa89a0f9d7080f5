"""Tests for token counting, encoding and decoding against the reference tokenizer libraries."""

import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from dripmeter.llm import vocabulary
from dripmeter.llm.queries import COUNTING_VOCABULARY, PACKING_VOCABULARY, PIECE_MODEL
from dripmeter.llm.sentence_pieces import PieceCodec, SentencePieces
from dripmeter.llm.strings import ByteStrings
from dripmeter.llm.token_counts import TokenCounter, count_bpe_tokens, with_token_count
from dripmeter.llm.viterbi import Segmenter, UnigramScores
from dripmeter.llm.vocabulary import (
    WordCache,
    WordSplitter,
    load_tokenizer,
    read_vocabulary,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_edge_case_documents,
)
from tests.support.compare import collect_sorted_rows

FRAGMENTS = [*" \n\t\r.,'!-<|>sAa1é \u0301 \u0085\u3000▁€"]
FRAGMENTS += ["  ", "the", " The", "ing", "'ll", "<|endoftext|>"]
CHARACTERS = st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")
TEXTS = st.lists(st.lists(CHARACTERS, max_size=30).map("".join), max_size=6)
LONG_TEXTS = [(200, "unbroken" * 20_000), (201, "Many short words, again. " * 20_000)]


def encode_texts(texts: list[str]) -> ByteStrings:
    return ByteStrings.of([text.encode() for text in texts])


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a synthetic unigram model containing <unk> and the given pieces."""

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        encoded = text.encode()
        fields = bytes(
            [10, len(encoded), *encoded, 21, *struct.pack("<f", score), 24, piece_type]
        )
        return bytes([10, len(fields)]) + fields

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(*entry, 1) for entry in scores.items()
    )


@pytest.fixture(scope="module")
def counter():
    content = read_vocabulary(COUNTING_VOCABULARY)
    return TokenCounter(content), load_tokenizer(content)


@pytest.fixture(scope="module")
def splitter():
    reference = load_tokenizer(read_vocabulary(PACKING_VOCABULARY))
    return WordSplitter(reference), reference


@pytest.fixture(scope="module", params=["byte-pair", "unigram"])
def codec(request):
    pieces = [
        "▁",
        "▁the",
        "t",
        "h",
        "e",
        "he",
        "a",
        "s",
        "as",
        "▁a",
        "ing",
        "thing",
        "s.",
        ".",
    ]
    unigram_model = build_unigram_model(
        {piece: -2 - 1.37**i % 3 for i, piece in enumerate(pieces)}
    )
    model = (
        unigram_model if request.param == "unigram" else read_vocabulary(PIECE_MODEL)
    )
    return PieceCodec(model), SentencePieceProcessor(model_proto=model)


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_bpe_tokens("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 2
    assert count_bpe_tokens("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 1
    assert count_bpe_tokens("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 2


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS)
def test_token_counts_match_reference(counter, texts):
    token_counter, reference = counter
    expected = [len(reference.encode(text, add_special_tokens=False)) for text in texts]
    assert token_counter.count(encode_texts(texts)).to_pylist() == expected


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS.map("".join))
def test_word_splitting_preserves_token_ids(splitter, text):
    word_splitter, reference = splitter
    words = [
        word.decode()
        for word in word_splitter.split(encode_texts([text]))[0].arrow().to_pylist()
    ]
    assert (
        reference.encode(words, is_pretokenized=True).ids == reference.encode(text).ids
    )


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS)
def test_piece_encoding_and_decoding_match_reference(codec, texts):
    piece_codec, reference = codec
    ids = piece_codec.encode(encode_texts(texts))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert piece_codec.decode(ids).to_pylist() == [
        reference.decode(seq) or "" for seq in ids.to_pylist()
    ]


def test_common_prefix_is_scored_once():
    class LookupCountingScores(UnigramScores):
        steps = 0

        def __getitem__(self, pair):
            self.steps += 1
            return super().__getitem__(pair)

    scores = LookupCountingScores({letter: -1.0 for letter in "abc"})
    words = ["a" * 100 + suffix for suffix in ("b", "bc", "c")]
    assert list(Segmenter(scores).segment(words)) == [list(word) for word in words]
    assert scores.steps == 103


def test_full_cache_still_returns_results_for_all_words(monkeypatch):
    monkeypatch.setattr(vocabulary, "MEMO_BYTES", 4)
    misses = []
    cache = WordCache(
        lambda words: misses.extend(words) or pa.array(map(len, words), pa.int32())
    )
    for _ in range(2):
        assert cache.look_up(encode_texts(["ccc", "a", "bb", "a"])).to_pylist() == [
            3,
            1,
            2,
            1,
        ]
    assert misses == [b"a", b"bb", b"ccc", b"bb"]


def test_counts_tokens_in_edge_case_and_long_documents(spark, counter):
    docs = make_edge_case_documents() + LONG_TEXTS
    counts_df = with_token_count(
        create_documents_df(spark, docs), read_vocabulary(COUNTING_VOCABULARY)
    )
    expected = [(doc_id, len(counter[1].encode(text or ""))) for doc_id, text in docs]
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == collect_sorted_rows(
        expected
    )


def test_token_count_requires_plain_byte_level_bpe(spark):
    with pytest.raises(ValueError, match="plain byte-level"):
        with_token_count(
            create_documents_df(spark, []), read_vocabulary(PACKING_VOCABULARY)
        )


def test_edge_case_and_long_documents_round_trip(spark):
    model = read_vocabulary(PIECE_MODEL)
    docs = [*enumerate(EDGE_CASE_TEXTS), *LONG_TEXTS]
    tokenizer = SentencePieces(spark, model)
    reference = SentencePieceProcessor(model_proto=model)
    df = create_documents_df(spark, docs).select(
        "doc_id", tokenizer.encode(F.col("text")).alias("ids")
    )
    df = df.withColumn("text", tokenizer.decode(F.col("ids")))
    assert collect_sorted_rows(df) == [
        (doc_id, reference.encode(text or ""), text or "") for doc_id, text in docs
    ]
    assert df.where("doc_id < 0").isEmpty()


def test_decodes_control_ids_truncated_utf8_and_unknown_ids(spark):
    model = read_vocabulary(PIECE_MODEL)
    reference = SentencePieceProcessor(model_proto=model)
    word_id = reference.piece_to_id("▁the")
    truncated_ids = reference.piece_to_id(["<0xE2>", "<0x82>"])
    sequences = [
        [1, word_id, word_id, 2],
        [*truncated_ids, word_id],
        [0, word_id],
        [None],
        [-1],
        [10**6],
        None,
    ]
    ids_df = spark.createDataFrame(enumerate(sequences), "place int, ids array<int>")
    decoded_df = ids_df.select(
        "place", SentencePieces(spark, model).decode(F.col("ids"))
    )
    expected = [*map(reference.decode, sequences[:3]), *[reference.decode([0])] * 3, ""]
    assert collect_sorted_rows(decoded_df) == list(enumerate(expected))
