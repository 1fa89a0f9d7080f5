"""Predict the probability that a delivered message is opened within a day."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dripmeter.functions.times import (
    DAY,
    HOUR,
    period_index,
    epoch_seconds_to_date,
    epoch_seconds_to_timestamp,
)
from dripmeter.models.logistic import (
    cyclical_time_features,
    fit_logistic_regression,
    smoothed_log_odds,
)
from dripmeter.operators.inboxes import Inboxes, per_user
from dripmeter.operators.messages import delivered_messages, is_opened_within
from dripmeter.partitions import repartition_by_keys
from dripmeter.schemas import USER_CAMPAIGN_KEY
from dripmeter.sources.scratch import materialize

# At the start of a day, labels are final for deliveries dated at least this many days earlier.
SETTLED_AFTER_DAYS = 2
USER_RECORDS = {"pair": USER_CAMPAIGN_KEY, "user": ["userId"]}


def score_deliveries(events: DataFrame, cutoff: date, days: int = 7) -> DataFrame:
    """Train on events before ``cutoff`` and score deliveries in the ``days`` starting at it.

    Features are the delivery time and the engagement of the user, campaign and user-campaign pair
    on earlier days. ``opened`` is the actual outcome, for evaluating ``probability``.
    """
    day_offset = F.datediff("event_date", F.lit(cutoff))
    deliveries = materialize(
        per_user(events, _with_user_history).where(day_offset < days), "deliveries"
    )
    campaign_history = materialize(_campaign_history(deliveries), "campaign-records")
    examples = deliveries.join(campaign_history, ["campaign", "event_date"])
    features = [
        *[_open_log_odds(entity) for entity in ("user", "pair", "campaign")],
        # Cumulative counts would outgrow the training range, so use a bounded transform.
        1 / (1 + F.col("pair_deliveries")),
        1 / (1 + F.col("user_deliveries")),
        F.weekday("event_date") >= 5,
        *cyclical_time_features(F.col("second")),
    ]
    probability = fit_logistic_regression(
        examples.where(day_offset <= -SETTLED_AFTER_DAYS), features, "answered"
    )
    return examples.where(day_offset >= 0).select(
        *USER_CAMPAIGN_KEY,
        epoch_seconds_to_timestamp(F.col("second")).alias("delivered_at"),
        F.col("answered").alias("opened"),
        probability.alias("probability"),
    )


def _with_user_history(inboxes: Inboxes) -> DataFrame:
    """Return deliveries with earlier days' delivery and open counts per user and user-campaign.

    A message counts as a delivery on its delivery date and, if opened within a day, as an open on
    its open date. Each day's events arrive in one file, so same-day events are not yet available.
    """
    sent_at = F.col("sent")
    is_open_event = F.col("is_opening")
    event_time = sent_at + F.when(is_open_event, F.col("wait")).otherwise(0)
    message_events = (
        delivered_messages(inboxes)
        .withColumnRenamed("second", "sent")
        .withColumn("is_opening", F.explode(F.lit([False, True])))
        .where(is_opened_within(DAY) | ~is_open_event)
        .withColumn("second", period_index(event_time, DAY) * DAY)
    )
    if inboxes.flooded:
        # Even one day of a skewed user's events can overload a task, so pre-aggregate by hour.
        join_keys = [*USER_CAMPAIGN_KEY, "second", "real_hour", "is_opening"]
        hourly = message_events.withColumn("real_hour", period_index(event_time, HOUR))
        hourly = materialize(
            hourly.select(*join_keys, "sent", "wait"), "flooded-moments"
        )
        totals = _with_prior_day_counts(
            inboxes, hourly.groupBy(*join_keys).count(), F.col("count")
        )
        message_events = repartition_by_keys(
            hourly, *join_keys, tasks=inboxes.tasks
        ).join(totals, join_keys)
    else:
        message_events = _with_prior_day_counts(inboxes, message_events, F.lit(1))
    count_cols = [
        f"{entity}_{metric}"
        for entity in USER_RECORDS
        for metric in ("deliveries", "opens")
    ]
    return message_events.where(~is_open_event).select(
        *USER_CAMPAIGN_KEY,
        sent_at.alias("second"),
        epoch_seconds_to_date(sent_at).alias("event_date"),
        is_opened_within(DAY).alias("answered"),
        *[F.zeroifnull(name).alias(name) for name in count_cols],
    )


def _with_prior_day_counts(
    inboxes: Inboxes, df: DataFrame, message_count: Column
) -> DataFrame:
    """Add earlier days' totals per ``USER_RECORDS`` key, weighting rows by ``message_count``."""
    is_open_event = F.col("is_opening")
    for entity, keys in USER_RECORDS.items():
        counts = {
            f"{entity}_deliveries": (F.sum, F.when(~is_open_event, message_count)),
            f"{entity}_opens": (F.sum, F.when(is_open_event, message_count)),
        }
        df = inboxes.with_earlier(df, keys, **counts)
    return df


def _campaign_history(deliveries: DataFrame) -> DataFrame:
    history_window = (
        Window.partitionBy("campaign")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(Window.unboundedPreceding, -SETTLED_AFTER_DAYS)
    )
    counts = {
        "campaign_deliveries": F.count("*"),
        "campaign_opens": F.count_if("answered"),
    }
    return (
        deliveries.groupBy("campaign", "event_date")
        .agg(*[count.alias(name) for name, count in counts.items()])
        .withColumns(
            {name: F.zeroifnull(F.sum(name).over(history_window)) for name in counts}
        )
    )


def _open_log_odds(entity: str) -> Column:
    return smoothed_log_odds(F.col(f"{entity}_opens"), F.col(f"{entity}_deliveries"))
