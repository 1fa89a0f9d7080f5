"""Queries that run each operator with its production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality) and ``embeddings``
(vec_id, embedding), each stored as ``<name>.parquet``. Long outputs are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dripmeter.llm.columns import ID, TEXT, text_or_empty
from dripmeter.llm.exact_dedup import find_exact_duplicates
from dripmeter.llm.jaccard_join import near_copies
from dripmeter.llm.line_dedup import remove_common_lines
from dripmeter.llm.packing import tokenize_and_split, pack
from dripmeter.llm.quality import fit_classifier, with_score
from dripmeter.llm.sentence_pieces import SentencePieces
from dripmeter.llm.substring_dedup import remove_repeated_passages
from dripmeter.llm.subwords import SubwordModel
from dripmeter.llm.suffix_dedup import remove_repeated_bytes
from dripmeter.llm.token_counts import with_token_count
from dripmeter.llm.top_k import quantize, top_k
from dripmeter.llm.vocabulary import read_vocabulary

COUNTING_VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 1024
SEQUENCE_TOKENS = 2048
QUERY_EVERY = 50


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a third of labels."""
    docs = _texts(spark, data_dir)
    scored = with_score(docs, quality_model(docs, data_dir))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(ID, _is_holdout().alias("held_out"), "score", predicted)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document stats after removing all copies of repeated 200-byte substrings."""
    return remove_repeated_bytes(_texts(spark, data_dir), min_bytes=200).select(
        ID,
        _n_bytes(),
        (_n_bytes() - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five inner-product neighbours of every 50th vector, quantized to 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return top_k(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0), k=5)


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to SentencePiece ids and check whether they decode to the same text."""
    tokenizer = SentencePieces(spark, read_vocabulary(PIECE_MODEL))
    encoded = _texts(spark, data_dir).withColumn(
        "coded", tokenizer.round_trip(F.col(TEXT))
    )
    return encoded.select(
        ID,
        "coded.ids",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        (F.col("coded.decoded") == text_or_empty()).alias("round_trips"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id among documents with identical text."""
    dedup_results = find_exact_duplicates(_texts(spark, data_dir))
    return dedup_results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with 4-word shingle Jaccard similarity >= 0.85."""
    return near_copies(_texts(spark, data_dir), width=4, threshold=0.85).groups


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document stats after removing 13-word passages seen in an earlier document."""
    kept_words = F.trim(F.regexp_replace("kept", r"\s{2,}|[\x09-\x0D]", " "))
    cleaned = remove_repeated_passages(_texts(spark, data_dir), window=13)
    return cleaned.select(
        ID, "n_words", "n_removed", F.sha2(kept_words, 256).alias("kept_sha256")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and BPE tokens in each document and flag those over 1,024 tokens."""
    counted = with_token_count(
        _texts(spark, data_dir), read_vocabulary(COUNTING_VOCABULARY)
    )
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counted.select(ID, _n_bytes(), "n_tokens", over_limit)


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document stats after keeping long lines in 5+ documents only in the last one."""
    cleaned = remove_common_lines(
        _texts(spark, data_dir), min_length=40, min_documents=5
    )
    return cleaned.select(
        ID, "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed 2,048-token training sequences."""
    return packing_manifest(_texts(spark, data_dir))


def quality_model(docs: DataFrame, data_dir: str) -> SubwordModel:
    """Train the classifier on ``docs`` with the labels in ``data_dir``, excluding the holdout."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_classifier(docs, labels.where(~_is_holdout()), "quality")


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Tokenize and pack the documents, replacing each chunk's token ids with a checksum."""
    chunks = tokenize_and_split(
        docs, read_vocabulary(PACKING_VOCABULARY), SEQUENCE_TOKENS, end_id=0
    )
    return pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(ID, TEXT)


def _is_holdout() -> Column:
    return F.crc32(F.col(ID).cast("string")) % 3 == 1


def _n_bytes() -> Column:
    return F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
