"""Recommend active campaigns that a user has not yet received and is likely to open.

Candidates get a naive Bayes score: a ``prior`` based on how quickly the campaign is gaining
openers, plus ``evidence`` from each campaign the user opened. The evidence is the log lift, which
measures how much more often the same users open both campaigns than expected by chance.
"""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dripmeter.functions.actions import is_open
from dripmeter.operators.cooccurrence import (
    MAX_DENSE_CAMPAIGNS,
    build_baskets,
    collect_dense_matrix,
    compute_cooccurrence_weights,
)
from dripmeter.operators.events import filter_valid_events
from dripmeter.schemas import USER_CAMPAIGN_KEY
from dripmeter.sources.scratch import materialize

ACTIVE_DAYS = 7
ENTRANT_HALF_LIFE_DAYS = 2.5


def recommend_campaigns(
    events: DataFrame,
    cutoff: date,
    top_k: int = 5,
    dense_limit: int = MAX_DENSE_CAMPAIGNS,
) -> DataFrame:
    """Return the ``top_k`` candidates for each user with an open, using events before ``cutoff``.

    With at most ``dense_limit`` campaigns, the model is broadcast and batches of users are scored
    by matrix multiplication. Otherwise an equivalent join-based implementation is used.
    """
    age = F.datediff(F.lit(cutoff), "event_date")
    interactions = materialize(
        filter_valid_events(events)
        .where(age > 0)
        .groupBy(*USER_CAMPAIGN_KEY)
        .agg(
            F.max(age).alias("entered_ago"),
            F.min(F.when(is_open(), age)).alias("opened_ago"),
        ),
        "links",
    )
    opened = F.collect_list(F.when(F.col("opened_ago").isNotNull(), F.col("campaign")))
    users = build_baskets(interactions, opened.alias("opened")).where(
        F.size("opened") > 0
    )
    priors = _campaign_priors(interactions)
    log_lift = _pairwise_log_lift(users)

    campaigns = priors.orderBy("campaign").limit(dense_limit + 1).toArrow()
    if len(campaigns) > dense_limit:
        return _rank_by_joins(users, priors, log_lift, top_k)
    return _rank_in_blocks(users, campaigns, log_lift, top_k)


def _campaign_priors(interactions: DataFrame) -> DataFrame:
    """Return log(time-decayed new users * open rate) per campaign, or null if it is inactive."""
    new_users = F.sum(F.pow(0.5, F.col("entered_ago") / ENTRANT_HALF_LIFE_DAYS)) + 0.01
    open_rate = (F.count("opened_ago") + 1) / (F.count("*") + 2)
    is_active = F.min("opened_ago") <= ACTIVE_DAYS
    prior = F.when(is_active, F.log(new_users * open_rate))
    return interactions.groupBy("campaign").agg(prior.alias("prior"))


def _pairwise_log_lift(users: DataFrame) -> DataFrame:
    """Compute ``weight``, the smoothed log lift of ``campaign_b`` among ``campaign_a`` openers."""
    baskets = users.select(F.col("opened").alias("campaigns"))
    cooccurrences = compute_cooccurrence_weights(
        baskets, 1 / F.size("campaigns")
    ).where(F.col("campaign_a") != F.col("campaign_b"))
    cooccurrences = materialize(cooccurrences, "opened-together")
    total_a, total_b = (
        F.sum("weight").over(Window.partitionBy(key))
        for key in ("campaign_a", "campaign_b")
    )
    expected_weight = total_a * total_b / cooccurrences.select(F.sum("weight")).scalar()
    return cooccurrences.withColumn(
        "weight", F.log1p("weight") - F.log1p(expected_weight)
    )


def _rank_in_blocks(
    users: DataFrame, campaigns: pa.Table, log_lift: DataFrame, top_k: int
) -> DataFrame:
    ids = campaigns["campaign"].combine_chunks()
    priors = campaigns["prior"].fill_null(-np.inf).to_numpy()
    model = users.sparkSession.sparkContext.broadcast(
        (ids, priors, collect_dense_matrix(log_lift, ids))
    )

    def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        campaign_ids, prior, weights = model.value

        def to_multi_hot(lists: pa.ListArray) -> np.ndarray:
            row_indices = np.repeat(
                np.arange(len(lists)), lists.value_lengths().to_numpy()
            )
            matrix = np.zeros((len(lists), len(campaign_ids)), dtype=bool)
            matrix[
                row_indices, pc.index_in(lists.flatten(), campaign_ids).to_numpy()
            ] = True
            return matrix

        for batch in batches:
            scores = prior + to_multi_hot(batch["opened"]).astype(float) @ weights
            scores[to_multi_hot(batch["campaigns"])] = -np.inf
            top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :top_k]
            user_idx, rank_idx = np.nonzero(
                np.isfinite(np.take_along_axis(scores, top_indices, axis=1))
            )
            yield pa.record_batch(
                {
                    "userId": batch["userId"].take(user_idx),
                    "place": pa.array(rank_idx + 1, pa.int32()),
                    "campaign": campaign_ids.take(top_indices[user_idx, rank_idx]),
                }
            )

    return users.mapInArrow(rank_batches, "userId string, place int, campaign string")


def _rank_by_joins(
    users: DataFrame, priors: DataFrame, log_lift: DataFrame, top_k: int
) -> DataFrame:
    """Rank candidates using joins.

    Candidates without evidence rank by prior alone, so only the first few can reach the top k.
    """
    candidates = priors.where(F.col("prior").isNotNull()).withColumn(
        "standing", F.row_number().over(Window.orderBy(F.desc("prior"), "campaign"))
    )
    received = users.select("userId", F.explode("campaigns"), F.lit(1)).toDF(
        *USER_CAMPAIGN_KEY, "seen"
    )
    user_evidence = (
        users.select("userId", F.explode("opened").alias("campaign_a"))
        .join(log_lift, "campaign_a")
        .select("userId", F.col("campaign_b").alias("campaign"), "weight")
        .unionByName(received, allowMissingColumns=True)
        .groupBy(*USER_CAMPAIGN_KEY)
        .agg(F.sum("weight").alias("evidence"), F.max("seen").alias("seen"))
    )
    top_by_prior = (
        user_evidence.groupBy("userId")
        .count()
        .withColumn("standing", F.explode(F.sequence(F.lit(1), F.col("count") + top_k)))
        .join(candidates, "standing")
        .select(*USER_CAMPAIGN_KEY)
    )
    score = F.col("prior") + F.coalesce("evidence", F.lit(0.0))
    rank_window = Window.partitionBy("userId").orderBy(score.desc(), "campaign")
    return (
        user_evidence.join(top_by_prior, USER_CAMPAIGN_KEY, "full")
        .where(F.col("seen").isNull())
        .join(candidates, "campaign")
        .select("userId", F.row_number().over(rank_window).alias("place"), "campaign")
        .where(F.col("place") <= top_k)
    )
