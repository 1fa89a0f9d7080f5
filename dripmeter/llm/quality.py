"""Train a text quality classifier on labelled documents and use it to score a corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dripmeter.llm.columns import ID, TEXT, doc_id, quoted_col, text_or_empty
from dripmeter.llm.strings import ByteStrings
from dripmeter.llm.subwords import Scorer, SubwordConfig, SubwordModel
from dripmeter.llm.tasks import map_texts

SCORING_BYTES = 4 << 20


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 20_000,
    max_bytes: int = 8 << 20,
    settings: SubwordConfig = SubwordConfig(),
) -> SubwordModel:
    """Train a binary classifier on full texts, joined to ``labels`` on ``doc_id``.

    Text is the only feature. Sampling is hash-based, independent of partitioning, and limited to
    ``max_documents`` texts and ``max_bytes`` in total. Null ids and ``label_col`` values other than
    0 or 1 are ignored, and duplicate rows count once. With no examples, every text scores 0.5.
    """
    doc_labels = labels.select(
        doc_id(), quoted_col(label_col).cast("int").alias("label")
    )
    texts = docs.select(doc_id(), text_or_empty()).withColumn(
        "draw", F.xxhash64(ID, TEXT)
    )
    candidates = (
        texts.select(ID, "draw", F.octet_length(TEXT).alias("bytes"))
        .where(F.col("bytes") <= max_bytes)
        .join(doc_labels.where(F.col("label").isin(0, 1)), ID)
        .distinct()
        .orderBy("draw", "label")
        .limit(max_documents)
        .toArrow()
    )
    candidates = candidates.filter(
        np.cumsum(candidates["bytes"].to_numpy()) <= max_bytes
    )
    sample_keys = docs.sparkSession.createDataFrame(
        candidates.select(["draw", "label"])
    )
    sample = (
        texts.join(F.broadcast(sample_keys), "draw")
        .select("draw", "label", TEXT)
        .distinct()
    )
    sample = sample.toArrow().sort_by([("draw", "ascending"), ("label", "ascending")])
    return SubwordModel.fit(
        ByteStrings.of(sample[TEXT]), sample["label"].to_numpy(), settings
    )


def with_score(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add ``score``, the probability of label 1 given the full text, without a shuffle.

    Null text is scored as empty text. Ids do not affect the score.
    """
    return docs.withColumn("score", _score(docs, model))


def filter_by_score(
    docs: DataFrame, model: SubwordModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows that score at least ``min_score``. Rows are not modified."""
    return docs.where(_score(docs, model) >= min_score)


def _score(docs: DataFrame, model: SubwordModel) -> Column:
    settings = model.settings
    log_odds = docs.sparkSession.sparkContext.broadcast(model.scorer().log_odds)

    def score_texts(texts: ByteStrings) -> pa.Array:
        return pa.array(Scorer(settings, log_odds.value).probabilities(texts))

    return map_texts(F.col(TEXT), score_texts, "double", SCORING_BYTES)
