"""Turn raw documents into training sequences: quality filtering, three dedup stages, and packing.

Each stage consumes the full output of the previous one. All but the last preserve their input
columns. See each stage's operator for how it handles nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dripmeter.llm.columns import ID, TEXT, quoted_col
from dripmeter.llm.exact_dedup import deduplicate_exact
from dripmeter.llm.jaccard_join import deduplicate_similar
from dripmeter.llm.quality import filter_by_score
from dripmeter.llm.queries import packing_manifest, quality_model, read_table
from dripmeter.llm.substring_dedup import remove_repeated_passages
from dripmeter.sources.scratch import materialize, temporary_folder
from dripmeter.sources.tables import save

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Long enough to preserve common phrases and short quotations, which belong in training text.
PASSAGE_WORDS = 50


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``."""
    return filter_by_score(docs, quality_model(docs, sf_dir))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return deduplicate_exact(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return deduplicate_similar(docs, SHINGLE_WORDS, SIMILARITY)


def strip_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document and update ``n_chars`` on changed rows.

    Documents that lose all their words are dropped. Those that lose none are returned unchanged.
    """
    other_columns = F.struct(
        *(quoted_col(name) for name in docs.columns if name != TEXT)
    ).alias("others")
    cleaned = remove_repeated_passages(
        docs.select(ID, TEXT, other_columns), PASSAGE_WORDS
    )
    is_unchanged = F.col("n_removed") == 0
    cleaned = cleaned.where(is_unchanged | (F.col("n_removed") < F.col("n_words")))

    columns = {name: cleaned["others"][name] for name in docs.columns} | {
        TEXT: cleaned[TEXT]
    }
    for name, value in ((TEXT, F.col("kept")), ("n_chars", F.length("kept"))):
        if name in columns:
            value = value.cast(docs.schema[name].dataType)
            columns[name] = F.when(is_unchanged, columns[name]).otherwise(value)
    return cleaned.select(*(column.alias(name) for name, column in columns.items()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return a manifest with the position of each document chunk in the training sequences."""
    return packing_manifest(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", strip_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with temporary_folder(spark, "corpus") as work_dir:
        for name, stage in cleaning_stages:
            docs = save(stage(spark, docs, sf_dir), work_dir / name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
