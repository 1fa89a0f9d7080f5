"""Message deliverability metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dripmeter.functions.actions import (
    DELIVERED,
    FAILED,
    OPENED,
    action_counts,
    is_delivery,
    is_failure,
)
from dripmeter.functions.times import (
    DAY,
    WEEK,
    period_index,
    epoch_seconds_to_timestamp,
)
from dripmeter.operators.events import unique_events, filter_valid_events
from dripmeter.operators.inboxes import Inboxes, per_user
from dripmeter.schemas import USER_CAMPAIGN_KEY


def build_delivery_rollup(events: DataFrame) -> DataFrame:
    """Aggregate event counts and exact reach by campaign and day, by campaign, by day and overall.

    Cubing user-level rows would shuffle every user once per grain. Instead, at each grain a user
    is attributed to just one of their campaign-day rows, which makes all metrics additive.
    """
    dimensions = ["campaign", "event_date"]
    grains = ["campaign_day", "campaign", "day", "all"]
    reached = F.col("reached")
    by_campaign = Window.partitionBy("userId", reached).orderBy(
        "campaign", "event_date"
    )
    by_day = Window.partitionBy("userId", reached).orderBy("event_date", "campaign")
    prev_campaign = F.lag("campaign").over(by_campaign)
    prev_day = F.lag("event_date").over(by_day)
    reach_flags = {
        "campaign_day_users": reached,
        "campaign_users": reached & ~prev_campaign.eqNullSafe(F.col("campaign")),
        "day_users": reached & ~prev_day.eqNullSafe(F.col("event_date")),
        "all_users": reached & prev_campaign.isNull(),
    }

    def aggregate_user_days(inboxes: Inboxes) -> DataFrame:
        return (
            inboxes.unique_events(DELIVERED, OPENED, FAILED)
            .groupBy(*USER_CAMPAIGN_KEY, "event_date")
            .agg(*action_counts(), F.bool_or(~is_failure()).alias("reached"))
            .withColumns(reach_flags)
        )

    delivered = F.sum("delivered")
    opened = F.sum("opened")
    failed = F.sum("failed")
    count_aggs = [
        delivered.alias("delivered"),
        opened.alias("opened"),
        failed.alias("failed"),
    ]
    grain_index = F.grouping_id().cast("int")
    totals = (
        per_user(events, aggregate_user_days)
        .groupBy(*dimensions)
        .agg(*count_aggs, *[F.count_if(name).alias(name) for name in reach_flags])
        .cube(*dimensions)
        .agg(
            *count_aggs,
            F.array(*[F.sum(name) for name in reach_flags])[grain_index].alias(
                "reached_users"
            ),
            F.try_divide(opened, delivered).alias("open_rate"),
            F.try_divide(failed, delivered + failed).alias("failure_rate"),
            F.lit(grains)[grain_index].alias("grain"),
        )
    )
    return totals.select("grain", *totals.columns[:-1])


def compute_failure_recovery(
    events: DataFrame, max_wait_seconds: int = DAY
) -> DataFrame:
    """Return the failure recovery rate and mean time to recovery per campaign.

    A failure counts as recovered if a delivery follows within ``max_wait_seconds``.
    """
    negated_second = -F.col("second")
    is_failed = F.col("failure").isNotNull()
    wait_seconds = F.col("next_delivery") - negated_second
    recovery_seconds = F.when(
        is_failed & (wait_seconds <= max_wait_seconds), wait_seconds
    )

    def aggregate_user_recovery(inboxes: Inboxes) -> DataFrame:
        reversed_events = filter_valid_events(
            inboxes.rows, DELIVERED, OPENED, FAILED
        ).select(
            *USER_CAMPAIGN_KEY,
            negated_second.alias("second"),
            is_delivery().alias("delivered"),
            F.when(is_failure(), F.col("eventTimestamp")).alias("failure"),
        )
        with_next_delivery = inboxes.with_earlier(
            inboxes.distinct(reversed_events),
            USER_CAMPAIGN_KEY,
            "delivered",
            next_delivery=(F.min, F.when(F.col("delivered"), negated_second)),
        )
        return with_next_delivery.groupBy(*USER_CAMPAIGN_KEY).agg(
            F.count_if(is_failed).alias("failures"),
            F.count(recovery_seconds).alias("recovered"),
            F.sum(recovery_seconds).alias("waited"),
            F.bool_or(~is_failed).alias("reached"),
        )

    failures = F.sum("failures")
    recovered = F.sum("recovered")
    return (
        per_user(events, aggregate_user_recovery)
        .where(F.col("failures") > 0)
        .groupBy("campaign")
        .agg(
            failures.alias("failures"),
            recovered.alias("recovered"),
            (recovered / failures).alias("recovery_rate"),
            F.try_divide(F.sum("waited"), recovered).alias("mean_wait_seconds"),
            F.count_if(~F.col("reached")).alias("never_reached_users"),
        )
    )


def detect_failure_spikes(
    events: DataFrame, factor: int = 3, min_failures: int = 3, baseline_days: int = 7
) -> DataFrame:
    """Return campaign days whose failure rate exceeds ``factor`` times the trailing baseline."""
    attempts = F.col("attempts")
    failed = F.col("failed")
    baseline_window = (
        Window.partitionBy("campaign")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-baseline_days, -1)
    )
    daily_counts = (
        unique_events(events, DELIVERED, FAILED)
        .groupBy("campaign", "event_date")
        .agg(F.count("*").alias("attempts"), F.count_if(is_failure()).alias("failed"))
        .withColumn("attempts_before", F.sum(attempts).over(baseline_window))
        .withColumn("failed_before", F.sum(failed).over(baseline_window))
    )
    # Cross-multiply as decimals to compare the rates without rounding or overflow.
    decimal_type = "decimal(19, 0)"
    is_spike = (
        failed.cast(decimal_type) * F.col("attempts_before")
        > attempts.cast(decimal_type) * F.col("failed_before") * factor
    )
    return daily_counts.where((failed >= min_failures) & is_spike).select(
        "campaign",
        "event_date",
        attempts,
        failed,
        (failed / attempts).alias("failure_rate"),
        (F.col("failed_before") / F.col("attempts_before")).alias("baseline_rate"),
    )


def build_suppression_list(events: DataFrame, min_failures: int = 3) -> DataFrame:
    """Return users with at least ``min_failures`` failures since their last delivery or open.

    Failures are joined to the user's last success on user and week, which reduces skew from users
    with very many events.
    """
    join_keys = ["userId", "week"]
    week = period_index(F.col("second"), WEEK)
    last_reached = F.col("last_reached")
    failure_weeks = (
        filter_valid_events(events, DELIVERED, OPENED, FAILED)
        .withColumn("week", week)
        .groupBy(*join_keys)
        .agg(
            F.max(F.when(~is_failure(), F.col("second"))).alias("last_reached"),
            F.max(F.when(is_failure(), F.col("second"))).alias("last_failed"),
        )
        .withColumn(
            "last_reached", F.max(last_reached).over(Window.partitionBy("userId"))
        )
        .where(last_reached.isNull() | (F.col("last_failed") > last_reached))
    )
    return (
        unique_events(events, FAILED)
        .withColumn("week", week)
        .join(failure_weeks, join_keys)
        .where(last_reached.isNull() | (F.col("second") > last_reached))
        .groupBy("userId")
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("campaign").alias("campaigns"),
            epoch_seconds_to_timestamp(F.min("second")).alias("first_failed_at"),
            epoch_seconds_to_timestamp(F.max("second")).alias("last_failed_at"),
            epoch_seconds_to_timestamp(F.max(last_reached)).alias("last_reached_at"),
        )
        .where(F.col("failures") >= min_failures)
    )
