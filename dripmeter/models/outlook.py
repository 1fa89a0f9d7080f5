"""Predict whether users will complete a campaign or stop opening in the next two weeks.

Both models compute features as of two dates: the cutoff for scoring, and one horizon earlier for
training. The training labels are fully observed by the cutoff, which avoids data leakage.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dripmeter.functions.actions import DELIVERED, OPENED, is_delivery, is_open
from dripmeter.models.logistic import fit_logistic_regression, smoothed_log_odds
from dripmeter.operators.campaigns import flatten_dated_listings
from dripmeter.operators.inboxes import Inboxes, per_user
from dripmeter.schemas import USER_CAMPAIGN_KEY
from dripmeter.sources.scratch import materialize

HORIZON_DAYS = 14
RECENT_DAYS = 7
ENGAGED_DAYS = 28


def predict_completions(
    events: DataFrame, listings: DataFrame, cutoff: date
) -> DataFrame:
    """Predict completion per user-campaign with a recent delivery and steps left at ``cutoff``."""
    opens = F.col("opens_before")
    deliveries = F.col("deliveries")
    steps = F.col("steps")
    end_date = F.col("end_date")
    campaigns = (
        _explode_as_of_dates(flatten_dated_listings(listings), cutoff)
        .where(F.col("snapshot_date") < F.col("as_of"))
        .groupBy(F.col("campaign_id").alias("campaign"), "as_of")
        .agg(F.max("number_of_steps").alias("steps"), F.max(end_date).alias("end_date"))
    )
    by_user = Window.partitionBy("userId", "as_of")
    user_log_odds = smoothed_log_odds(
        F.sum(opens).over(by_user), F.sum(deliveries).over(by_user)
    )

    def build_features(inboxes: Inboxes) -> DataFrame:
        return (
            _events_with_age(inboxes, cutoff)
            .groupBy(*USER_CAMPAIGN_KEY, "as_of")
            .agg(
                _count_before(is_open()).alias("opens_before"),
                _count_before(is_delivery()).alias("deliveries"),
                _days_since(is_delivery()).alias("quiet_days"),
                F.count_if(is_open()).alias("opens_by_end"),
            )
            .withColumn("keenness", user_log_odds)
        )

    examples = (
        per_user(events, build_features)
        .where(F.col("quiet_days") <= RECENT_DAYS)
        .join(campaigns, ["campaign", "as_of"])
        .where(opens < steps)
        .withColumn("completed", F.col("opens_by_end") >= steps)
    )
    steps_left = steps - opens
    unopened = F.greatest(deliveries - opens, F.lit(0))
    days_left = F.least(F.abs(F.datediff(end_date, "as_of") + 1), F.lit(HORIZON_DAYS))
    features = [
        F.log(steps_left),
        unopened > 0,
        F.log1p(unopened),
        F.log1p(opens),
        F.col("keenness"),
        F.col("keenness") * F.log(steps_left),
        F.col("quiet_days"),
        F.log1p(days_left),
    ]
    scored = _train_and_score(examples, features, "completed", cutoff)
    return scored.select(*USER_CAMPAIGN_KEY, opens, "completed", "probability")


def predict_lapses(events: DataFrame, cutoff: date) -> DataFrame:
    """Predict the lapse probability of users with an open in the four weeks before ``cutoff``."""

    def build_features(inboxes: Inboxes) -> DataFrame:
        return (
            _events_with_age(inboxes, cutoff)
            .groupBy("userId", "as_of")
            .agg(
                _count_before(is_open(), ENGAGED_DAYS).alias("recent_opens"),
                _count_before(is_delivery(), ENGAGED_DAYS).alias("deliveries"),
                _count_before(is_open(), RECENT_DAYS).alias("last_week_opens"),
                _count_before(is_delivery(), RECENT_DAYS).alias("last_week_deliveries"),
                _days_since(is_open()).alias("idle_days"),
                F.least(_days_since(is_delivery()), F.lit(ENGAGED_DAYS)).alias(
                    "quiet_days"
                ),
                (~F.bool_or(is_open() & (F.col("age") <= 0))).alias("lapsed"),
            )
        )

    examples = per_user(events, build_features).where(F.col("recent_opens") > 0)
    feature_cols = [
        name for name in examples.columns if name not in ("userId", "as_of", "lapsed")
    ]
    scored = _train_and_score(
        examples, [F.log1p(name) for name in feature_cols], "lapsed", cutoff
    )
    return scored.select("userId", "recent_opens", "lapsed", "probability")


def _explode_as_of_dates(df: DataFrame, cutoff: date) -> DataFrame:
    dates = [cutoff - timedelta(days=HORIZON_DAYS), cutoff]
    return df.withColumn("as_of", F.explode(F.lit(dates)))


def _events_with_age(inboxes: Inboxes, cutoff: date) -> DataFrame:
    """Return events up to the end of each horizon. ``age`` is positive before ``as_of``."""
    return (
        _explode_as_of_dates(inboxes.unique_events(DELIVERED, OPENED), cutoff)
        .withColumn("age", F.datediff("as_of", "event_date"))
        .where(F.col("age") > -HORIZON_DAYS)
    )


def _count_before(condition: Column, lookback_days: int | None = None) -> Column:
    age = F.col("age")
    return F.count_if(
        condition
        & (age > 0 if lookback_days is None else age.between(1, lookback_days))
    )


def _days_since(condition: Column) -> Column:
    return F.min(F.when(condition & (F.col("age") > 0), F.col("age")))


def _train_and_score(
    examples: DataFrame, features: list[Column], label: str, cutoff: date
) -> DataFrame:
    dataset = materialize(examples, "examples")
    probability = fit_logistic_regression(
        dataset.where(F.col("as_of") < cutoff), features, label
    )
    return dataset.where(F.col("as_of") == cutoff).withColumn(
        "probability", probability
    )
