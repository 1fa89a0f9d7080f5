"""Analysis of randomized campaign holdout experiments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dripmeter.functions.actions import DELIVERED, OPENED
from dripmeter.operators.events import unique_events, filter_valid_events
from dripmeter.schemas import USER_CAMPAIGN_KEY

ARMS = ("treated", "held_out")


def get_participants(assignments: DataFrame) -> DataFrame:
    """Return the earliest ``assigned_on`` and the ``arm`` for each user-campaign pair.

    Pairs assigned to both arms are labeled ``conflicting``.
    """
    arm = (
        F.when(F.bool_and("is_held_out"), "held_out")
        .when(F.bool_or("is_held_out"), "conflicting")
        .otherwise("treated")
    )
    grouped = assignments.dropna(
        subset=[*USER_CAMPAIGN_KEY, "is_held_out", "assigned_on"]
    ).groupBy(*USER_CAMPAIGN_KEY)
    return grouped.agg(F.min("assigned_on").alias("assigned_on"), arm.alias("arm"))


def compute_cross_campaign_lift(events: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute each campaign's lift in mean post-assignment opens of other campaigns.

    This is an intention-to-treat analysis: users count in their assigned arm regardless of what
    they were sent. Opens are pre-aggregated by day before the join, so even a skewed user
    contributes only one row per campaign and day.
    """
    daily_opens = (
        unique_events(events, OPENED).groupBy(*USER_CAMPAIGN_KEY, "event_date").count()
    )
    daily_opens = daily_opens.toDF("opener", "opened_in", "opened_on", "opens")
    join_condition = (
        (F.col("userId") == F.col("opener"))
        & (F.col("campaign") != F.col("opened_in"))
        & (F.col("assigned_on") <= F.col("opened_on"))
    )
    outcomes = (
        get_participants(assignments)
        .where(F.col("arm").isin(*ARMS))
        .join(daily_opens, join_condition, "left")
        .groupBy(*USER_CAMPAIGN_KEY, "arm")
        .agg(F.zeroifnull(F.sum("opens")).alias("opens"))
    )
    treated, held_out = opens_by_arm = [
        _when_in_arm(arm, F.col("opens")) for arm in ARMS
    ]
    return outcomes.groupBy("campaign").agg(
        *(
            F.count(opens).alias(f"{arm}_users")
            for arm, opens in zip(ARMS, opens_by_arm)
        ),
        *(F.avg(opens).alias(f"{arm}_mean") for arm, opens in zip(ARMS, opens_by_arm)),
        (F.avg(treated) - F.avg(held_out)).alias("lift"),
        F.sqrt(_variance_of_mean(treated) + _variance_of_mean(held_out)).alias(
            "standard_error"
        ),
    )


def check_holdout_validity(events: DataFrame, assignments: DataFrame) -> DataFrame:
    """Report arm sizes, noncompliance, and the pre-assignment share of openers per campaign."""
    last_exposures = filter_valid_events(events, DELIVERED, OPENED).groupBy(
        *USER_CAMPAIGN_KEY
    )
    last_exposures = last_exposures.agg(F.max("event_date").alias("last_reached"))
    first_opens = filter_valid_events(events, OPENED).groupBy("userId")
    first_opens = first_opens.agg(F.min("event_date").alias("first_opened"))

    was_reached = F.coalesce(
        F.col("last_reached") >= F.col("assigned_on"), F.lit(False)
    )
    has_prior_open = F.when(F.col("first_opened") < F.col("assigned_on"), 1).otherwise(
        0
    )
    return (
        get_participants(assignments)
        .join(last_exposures, USER_CAMPAIGN_KEY, "left")
        .join(first_opens, "userId", "left")
        .groupBy("campaign")
        .agg(
            *(
                F.count_if(F.col("arm") == arm).alias(f"{arm}_users")
                for arm in (*ARMS, "conflicting")
            ),
            F.count_if(_when_in_arm("held_out", was_reached)).alias("leaked_users"),
            F.count_if(_when_in_arm("treated", ~was_reached)).alias("unreached_users"),
            *(
                F.avg(_when_in_arm(arm, has_prior_open)).alias(f"{arm}_prior_share")
                for arm in ARMS
            ),
        )
    )


def _when_in_arm(arm: str, value: Column) -> Column:
    return F.when(F.col("arm") == arm, value)


def _variance_of_mean(values: Column) -> Column:
    return F.try_divide(F.var_samp(values), F.count(values))
