"""User-level metrics: engagement, retention and transitions between campaigns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dripmeter.functions.actions import (
    DELIVERED,
    OPENED,
    action_counts,
    is_delivery,
    is_failure,
    is_open,
)
from dripmeter.functions.times import week_start
from dripmeter.operators.events import (
    latest_file_date,
    unique_events,
    filter_valid_events,
)
from dripmeter.operators.inboxes import Inboxes, per_user
from dripmeter.schemas import USER_CAMPAIGN_KEY


def build_user_profiles(events: DataFrame) -> DataFrame:
    """Return each user's message counts, open rate, days since last open and top campaign."""
    top_campaign_sort_key = F.when(
        F.col("opened") > 0, F.struct(-F.col("opened"), "campaign")
    )

    def aggregate_profiles(inboxes: Inboxes) -> DataFrame:
        return (
            inboxes.unique_events()
            .groupBy(*USER_CAMPAIGN_KEY)
            .agg(
                *action_counts(),
                F.bool_or(~is_failure()).alias("reached"),
                F.max(F.when(is_open(), F.col("event_date"))).alias("last_open"),
            )
            .groupBy("userId")
            .agg(
                F.count_if("reached").alias("campaigns"),
                *[
                    F.sum(name).alias(name)
                    for name in ("delivered", "opened", "failed")
                ],
                F.try_divide(F.sum("opened"), F.sum("delivered")).alias("open_rate"),
                F.max("last_open").alias("last_open"),
                F.min(top_campaign_sort_key).alias("favourite"),
            )
        )

    return (
        per_user(events, aggregate_profiles)
        .withColumn(
            "days_since_open", F.datediff(latest_file_date(events), "last_open")
        )
        .withColumn("top_campaign", F.col("favourite.campaign"))
        .drop("last_open", "favourite")
    )


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute the share of users who open each week, per campaign and first-delivery cohort."""
    weekly_activity = (
        filter_valid_events(events, DELIVERED, OPENED)
        .groupBy(*USER_CAMPAIGN_KEY, week_start(F.col("event_date")).alias("week"))
        .agg(
            F.bool_or(is_delivery()).alias("delivered"),
            F.bool_or(is_open()).alias("opened"),
        )
    )
    cohort_week = F.min(F.when(F.col("delivered"), F.col("week"))).over(
        Window.partitionBy(*USER_CAMPAIGN_KEY)
    )
    cohort_age = F.col("weeks_since")
    cohort_counts = (
        weekly_activity.withColumn("cohort_week", cohort_week)
        .withColumn("weeks_since", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .where((cohort_age == 0) | ((cohort_age > 0) & F.col("opened")))
        .groupBy("campaign", "cohort_week", cohort_age)
        .agg(
            F.count_if(cohort_age == 0).alias("entrants"),
            F.count_if("opened").alias("open_users"),
        )
    )
    cohort_users = F.sum("entrants").over(Window.partitionBy("campaign", "cohort_week"))
    return cohort_counts.select(
        "campaign",
        "cohort_week",
        cohort_age,
        cohort_users.alias("cohort_users"),
        "open_users",
        (F.col("open_users") / cohort_users).alias("retention"),
    )


def count_rolling_openers(
    events: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Return the exact distinct count of openers in each rolling window, per campaign and date.

    On any date, a user is counted only by their latest open. Open dates are aggregated by how many
    days they remain the latest, and only those aggregates are exploded across report dates.
    """
    next_open_date = F.lead("event_date").over(
        Window.partitionBy(*USER_CAMPAIGN_KEY).orderBy("event_date")
    )
    interval_counts = (
        filter_valid_events(events, OPENED)
        .select(*USER_CAMPAIGN_KEY, "event_date")
        .distinct()
        .withColumn(
            "days",
            F.least(F.datediff(next_open_date, "event_date"), F.lit(max(window_days))),
        )
        .groupBy("campaign", "event_date", "days")
        .count()
    )
    first_file_date = events.select(F.min("file_date")).scalar()

    def count_users_within(days: int) -> Column:
        return F.sum(F.when(F.col("age") < days, F.col("count")).otherwise(0))

    return (
        interval_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
        )
        .withColumn("report_date", F.date_add("event_date", "age"))
        .where(F.col("report_date").between(first_file_date, latest_file_date(events)))
        .groupBy("campaign", "report_date")
        .agg(
            *[count_users_within(days).alias(f"users_{days}d") for days in window_days]
        )
    )


def get_top_openers(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each campaign's ``top_n`` users by open count, with their share of its opens.

    Spark applies the top-N limit within each partition before shuffling by campaign.
    """
    openers = (
        unique_events(events, OPENED)
        .groupBy(*USER_CAMPAIGN_KEY)
        .agg(F.count("*").alias("open_count"))
    )
    campaign_totals = openers.groupBy("campaign").agg(
        F.sum("open_count").alias("all_opens")
    )
    rank_window = Window.partitionBy("campaign").orderBy(F.desc("open_count"), "userId")
    return (
        openers.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .join(campaign_totals, "campaign")
        .withColumn("open_share", F.col("open_count") / F.col("all_opens"))
        .select("campaign", "place", "userId", "open_count", "open_share")
    )


def compute_campaign_transitions(events: DataFrame) -> DataFrame:
    """Count user transitions between campaigns, ordered by first open, with the mean time gap."""
    user_window = Window.partitionBy("userId").orderBy("first_open", "campaign")
    transitions = (
        filter_valid_events(events, OPENED)
        .groupBy(*USER_CAMPAIGN_KEY)
        .agg(F.min("second").alias("first_open"))
        .select(
            F.col("campaign").alias("from_campaign"),
            F.lead("campaign").over(user_window).alias("to_campaign"),
            (F.lead("first_open").over(user_window) - F.col("first_open")).alias("gap"),
        )
        .where(F.col("to_campaign").isNotNull())
        .groupBy("from_campaign", "to_campaign")
        .agg(F.count("*").alias("users"), F.avg("gap").alias("mean_gap_seconds"))
    )
    share = F.col("users") / F.sum("users").over(Window.partitionBy("from_campaign"))
    return transitions.select(
        "from_campaign",
        "to_campaign",
        "users",
        share.alias("share"),
        "mean_gap_seconds",
    )
