"""Message-level open attribution and open rates.

Events have no message id, so each open is attributed to the latest delivery at or before it for
the same user and campaign. Deliveries in the same second count as one message.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dripmeter.functions.actions import DELIVERED, OPENED, is_delivery, is_open
from dripmeter.functions.times import (
    hour_of_day,
    epoch_seconds_to_date,
    epoch_seconds_to_timestamp,
)
from dripmeter.operators.campaigns import explode_steps
from dripmeter.operators.events import drop_failures, filter_valid_events
from dripmeter.operators.inboxes import Inboxes, per_user
from dripmeter.operators.percentiles import build_histogram, percentile
from dripmeter.operators.timelines import with_trailing_week_sum
from dripmeter.schemas import USER_CAMPAIGN_KEY


def build_message_timeline(inboxes: Inboxes) -> DataFrame:
    """Deduplicate each user-campaign pair's activity and attribute every row to a message.

    A row is a delivery (``delivered``), an open (``open_timestamp``), or some other action.
    ``delivery_second`` and ``delivery_number`` are null before a pair's first delivery.
    ``first_open`` is true on one row per opened message, and ``opens_so_far`` includes the
    current row. Spark prunes any of these columns that go unused.
    """
    delivered = F.col("delivered")
    second = F.col("second")
    opened = F.col("open_timestamp").isNotNull()
    activity = filter_valid_events(drop_failures(inboxes.rows)).select(
        *USER_CAMPAIGN_KEY,
        second,
        F.when(is_open(), F.col("eventTimestamp")).alias("open_timestamp"),
        is_delivery().alias("delivered"),
    )
    timeline = inboxes.with_earlier(
        inboxes.distinct(activity),
        USER_CAMPAIGN_KEY,
        "open_timestamp",
        last_delivery=(F.max, F.when(delivered, second)),
        last_open=(F.max, F.when(opened, second)),
        deliveries=(F.sum, delivered.cast("long")),
        opens=(F.sum, opened.cast("long")),
    )
    delivery_second = F.when(delivered, second).otherwise(F.col("last_delivery"))
    unread = F.coalesce(
        F.col("last_open") < delivery_second, delivery_second.isNotNull()
    )
    return timeline.select(
        *activity.columns,
        opened.alias("opened"),
        delivery_second.alias("delivery_second"),
        F.nullifzero(F.zeroifnull("deliveries") + delivered.cast("long")).alias(
            "delivery_number"
        ),
        (opened & unread).alias("first_open"),
        (F.zeroifnull("opens") + opened.cast("long")).alias("opens_so_far"),
    )


def delivered_messages(inboxes: Inboxes) -> DataFrame:
    """Return one row per message with its delivery ``second``, ``opened`` flag and open ``delay``.

    ``wait`` is the time to the user-campaign pair's next open, even if that open is attributed to
    a later message. The lookahead is implemented as a lookback over negated timestamps.
    """
    negated_second = -F.col("second")
    delivered = F.col("delivered")
    reversed_events = filter_valid_events(inboxes.rows, DELIVERED, OPENED).select(
        *USER_CAMPAIGN_KEY,
        negated_second.alias("second"),
        is_delivery().alias("delivered"),
    )
    with_next_events = inboxes.with_earlier(
        inboxes.distinct(reversed_events),
        USER_CAMPAIGN_KEY,
        "delivered",
        next_open=(F.min, F.when(~delivered, negated_second)),
        next_delivery=(F.min, F.when(delivered, negated_second)),
    )
    next_open = F.col("next_open")
    opened = F.coalesce(next_open < F.col("next_delivery"), next_open.isNotNull())
    return with_next_events.where(delivered).select(
        *USER_CAMPAIGN_KEY,
        negated_second.alias("second"),
        opened.alias("opened"),
        F.when(opened, next_open - negated_second).alias("delay"),
        (next_open - negated_second).alias("wait"),
    )


def is_opened_within(seconds: int) -> Column:
    """Check whether any open followed a ``delivered_messages`` row in at most ``seconds``."""
    return F.coalesce(F.col("wait") <= seconds, F.lit(False))


def attribute_opens(events: DataFrame) -> DataFrame:
    """Return each open with its attributed delivery, its delay, and a first-open flag."""
    delivery_second = F.col("delivery_second")
    return (
        per_user(events, build_message_timeline)
        .where("opened")
        .select(
            *USER_CAMPAIGN_KEY,
            F.col("open_timestamp").alias("eventTimestamp"),
            epoch_seconds_to_timestamp(delivery_second).alias("delivered_at"),
            "delivery_number",
            (F.col("second") - delivery_second).alias("delay_seconds"),
            F.when(delivery_second.isNotNull(), F.col("first_open")).alias(
                "is_first_open"
            ),
        )
    )


def compute_open_rates_by_template(
    events: DataFrame, listings: DataFrame, prior_state: DataFrame
) -> DataFrame:
    """Compute open rates per template, mapping a user's k-th delivery in a campaign to step k.

    User-campaign pairs in ``prior_state`` are excluded because their first deliveries are missing
    from the event log.
    """
    join_keys = ["campaign", "delivery_number"]
    templates = (
        explode_steps(listings)
        .where(F.col("template_id").isNotNull())
        .groupBy("campaign_id", "step_number")
        .agg(F.max(F.struct("file_date", "template_id"))["template_id"])
        .toDF(*join_keys, "template_id")
    )
    return _with_open_rate(
        per_user(events, build_message_timeline)
        .join(templates, join_keys)
        .where(F.col("delivered") | F.col("first_open"))
        .join(
            prior_state.select(*USER_CAMPAIGN_KEY).distinct(),
            USER_CAMPAIGN_KEY,
            "left_anti",
        )
        .groupBy("template_id")
        .agg(
            F.count_distinct("campaign").alias("campaigns"),
            F.count_if("delivered").alias("deliveries"),
            F.count_if("first_open").alias("opened_deliveries"),
        )
    )


def compute_open_rates_by_send_time(events: DataFrame) -> DataFrame:
    """Compute the open rate and median time to first open by delivery weekday and hour."""
    delivery_second = F.col("second")
    slot_columns = {
        "iso_weekday": F.weekday(epoch_seconds_to_date(delivery_second)) + 1,
        "hour_of_day": hour_of_day(delivery_second),
    }
    messages = per_user(events, delivered_messages).withColumns(slot_columns)
    slot_stats = (
        build_histogram(
            messages, list(slot_columns), F.col("delay"), *_message_count_aggs()
        )
        .groupBy(*slot_columns)
        .agg(*_message_count_sum_aggs(), percentile(0.5).alias("median"))
    )
    return (
        _with_open_rate(slot_stats)
        .withColumn("median_delay_seconds", F.col("median"))
        .drop("median")
    )


def compute_open_rates_by_volume(events: DataFrame, max_bucket: int = 20) -> DataFrame:
    """Compute open rates by the user's delivery count over the prior week, across all campaigns.

    The last bucket covers ``max_bucket`` or more messages.
    """
    volume_bucket = (
        F.least("load", F.lit(max_bucket)).cast("int").alias("prior_deliveries")
    )

    def count_by_bucket(inboxes: Inboxes) -> DataFrame:
        counts_per_second = (
            delivered_messages(inboxes)
            .groupBy("userId", "second")
            .agg(*_message_count_aggs())
        )
        with_volume = with_trailing_week_sum(
            counts_per_second, ["userId"], "deliveries", "load"
        )
        return with_volume.groupBy("userId", volume_bucket).agg(
            *_message_count_sum_aggs()
        )

    return _with_open_rate(
        per_user(events, count_by_bucket)
        .groupBy("prior_deliveries")
        .agg(*_message_count_sum_aggs(), F.count("*").alias("users"))
    )


def _message_count_aggs() -> list[Column]:
    return [
        F.count("*").alias("deliveries"),
        F.count_if("opened").alias("opened_deliveries"),
    ]


def _message_count_sum_aggs() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("deliveries", "opened_deliveries")]


def _with_open_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "open_rate", F.col("opened_deliveries") / F.col("deliveries")
    )
