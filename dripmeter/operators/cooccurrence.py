"""Campaign co-occurrence matrix, based on shared users.

*Edges* are distinct (``userId``, ``campaign``) rows. A self-join's output would be quadratic in the
number of campaigns per user. Instead, each task multiplies blocks of the user-by-campaign matrix
and emits only partial sums.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dripmeter.sources.scratch import materialize

# Maximum number of campaigns in a dense matrix (8 MiB at this size).
MAX_DENSE_CAMPAIGNS = 1024


def build_baskets(edges: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Collect each user's ``campaigns`` into an array, with one entry per campaign."""
    return edges.groupBy("userId").agg(
        F.collect_list("campaign").alias("campaigns"), *extra_aggs
    )


def compute_cooccurrence_weights(
    baskets: DataFrame, weight: Column, max_width: int = MAX_DENSE_CAMPAIGNS
) -> DataFrame:
    """Sum ``weight`` over the baskets containing each (``campaign_a``, ``campaign_b``) pair.

    Both orderings and the diagonal are included. A batch with more than ``max_width`` campaigns is
    recursively split in half, so a high-cardinality feed is slower but gives the same result.
    """

    def multiply_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encoded = batch["campaigns"].flatten().dictionary_encode()
        campaign_ids = encoded.dictionary
        if len(campaign_ids) > max_width and len(batch) > 1:
            midpoint = len(batch) // 2
            yield from multiply_batch(batch[:midpoint])
            yield from multiply_batch(batch[midpoint:])
            return
        row_ids = np.repeat(
            np.arange(len(batch)), batch["campaigns"].value_lengths().to_numpy()
        )
        matrix = np.zeros((len(batch), len(campaign_ids)))
        matrix[row_ids, encoded.indices.to_numpy()] = 1.0
        weighted = matrix * batch["weight"].to_numpy()[:, None]
        for start in range(0, len(campaign_ids), max_width):
            product = matrix[:, start : start + max_width].T @ weighted
            a, b = np.nonzero(product)
            columns = [
                campaign_ids.take(start + a),
                campaign_ids.take(b),
                pa.array(product[a, b]),
            ]
            yield pa.record_batch(columns, names=["campaign_a", "campaign_b", "weight"])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from multiply_batch(batch)

    return (
        baskets.select("campaigns", weight.cast("double").alias("weight"))
        .mapInArrow(
            process_partition, "campaign_a string, campaign_b string, weight double"
        )
        .groupBy("campaign_a", "campaign_b")
        .agg(F.sum("weight").alias("weight"))
    )


def collect_dense_matrix(weights: DataFrame, campaign_ids: pa.Array) -> np.ndarray:
    """Collect co-occurrence weights as a matrix over ``campaign_ids``, which must cover all ids."""
    entries = weights.toArrow()
    a, b = (
        pc.index_in(entries[name], campaign_ids)
        for name in ("campaign_a", "campaign_b")
    )
    matrix = np.zeros((len(campaign_ids), len(campaign_ids)))
    matrix[a.to_numpy(), b.to_numpy()] = entries["weight"].to_numpy()
    return matrix


def propagate_scores(
    baskets: DataFrame,
    weight: Column,
    campaigns: DataFrame,
    steps: int,
    tolerance: float | None = None,
    dense_limit: int = MAX_DENSE_CAMPAIGNS,
) -> DataFrame:
    """Propagate ``value`` from campaigns to their users and back for ``steps`` iterations.

    ``campaigns`` has the columns ``campaign``, ``value`` (initial), ``base`` and ``gain``. In each
    iteration, every basket contributes the sum of its campaigns' values, times ``weight``, to each
    of them. The new value is ``base + gain * sum(contributions)``. If ``tolerance`` is set, stop
    once no value changes by more than that, and raise if this does not happen within ``steps``.

    With at most ``dense_limit`` campaigns, the baskets are scanned only once, by
    ``compute_cooccurrence_weights``. Otherwise, each iteration runs as distributed joins.
    """
    campaigns = campaigns.select("campaign", "value", "base", "gain")
    terms = campaigns.limit(dense_limit + 1).toArrow()
    if len(terms) > dense_limit:
        return _propagate_with_joins(baskets, weight, campaigns, steps, tolerance)

    campaign_ids = terms["campaign"].combine_chunks()
    matrix = collect_dense_matrix(
        compute_cooccurrence_weights(baskets, weight), campaign_ids
    )
    scores, base, gain = (terms[name].to_numpy() for name in ("value", "base", "gain"))
    for _ in range(steps):
        scores, prev_scores = base + gain * (matrix @ scores), scores
        if np.abs(scores - prev_scores).max(initial=0.0) <= (tolerance or 0.0):
            break
    else:
        _raise_if_convergence_required(tolerance, steps)
    return baskets.sparkSession.createDataFrame(
        pa.table({"campaign": campaign_ids, "value": scores})
    )


def _propagate_with_joins(
    baskets: DataFrame,
    weight: Column,
    campaigns: DataFrame,
    steps: int,
    tolerance: float | None,
) -> DataFrame:
    edges = baskets.withColumn("weight", weight).withColumn(
        "campaign", F.explode("campaigns")
    )
    scores = campaigns
    for _ in range(steps):
        user_scores = (
            edges.join(scores, "campaign")
            .groupBy("userId")
            .agg(F.sum(F.col("value") * F.col("weight")).alias("handed"))
        )
        contributions = edges.join(user_scores, "userId")
        campaign_totals = contributions.groupBy("campaign").agg(
            F.sum("handed").alias("got")
        )
        new_score = F.col("base") + F.col("gain") * F.col("got")
        scores = materialize(
            scores.join(campaign_totals, "campaign").select(
                "campaign",
                "base",
                "gain",
                new_score.alias("value"),
                F.abs(new_score - F.col("value")).alias("moved"),
            ),
            "diffusion",
        )
        if scores.where(F.col("moved") > (tolerance or 0.0)).isEmpty():
            break
    else:
        _raise_if_convergence_required(tolerance, steps)
    return scores.select("campaign", "value")


def _raise_if_convergence_required(tolerance: float | None, steps: int) -> None:
    if tolerance is not None:
        raise ArithmeticError(
            f"values did not settle to within {tolerance} in {steps} steps"
        )
