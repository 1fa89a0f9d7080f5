"""Forecast daily opens per campaign.

The model is multiplicative: campaign level * lifecycle stage factor * weekday factor. The factors
are estimated across campaigns; the level is exponentially weighted towards recent days.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dripmeter.functions.actions import OPENED
from dripmeter.operators.campaigns import latest_schedules
from dripmeter.operators.events import unique_events

HISTORY_DAYS = 28
ACTIVE_DAYS = 7
RAMP_DAYS = 10
LEVEL_HALF_LIFE_DAYS = 6
# Pseudo-count of opens that shrinks each factor towards its prior.
PRIOR_OPENS = 50
# Clip spikes (e.g. after a new step) more than this many standard deviations above the level.
SPIKE_DEVIATIONS = 2


def forecast_opens(
    events: DataFrame, listings: DataFrame, cutoff: date, horizon_days: int = 7
) -> DataFrame:
    """Forecast ``horizon_days`` from ``cutoff`` for campaigns with opens in the preceding week.

    Uses only events and listings dated before the cutoff. ``actual_opens`` is for evaluation.
    """
    offset = F.col("offset")
    opens = F.col("opens")
    day = F.col("forecast_date")
    is_history = offset < 0
    by_campaign = Window.partitionBy("campaign")
    schedules = latest_schedules(listings.where(F.col("file_date") < cutoff))
    opens_with_stage = (
        _daily_opens(events, cutoff, horizon_days)
        .join(schedules, F.col("campaign") == F.col("campaign_id"), "left")
        .withColumn("stage", _campaign_stage(day))
    )

    is_steady = is_history & (F.col("stage") == "steady")

    def estimate_factor(group_key: Column, condition: Column, prior: Column) -> Column:
        def group_sum(value: Column) -> Column:
            is_eligible = condition & (F.col("steady_opens") > 0)
            return F.sum(F.when(is_eligible, value).otherwise(0)).over(
                Window.partitionBy(group_key)
            )

        return (group_sum(opens) + PRIOR_OPENS * prior) / (
            group_sum(F.col("steady_opens")) + PRIOR_OPENS
        )

    def estimate_opens(observed: Column) -> Column:
        weight = F.when(is_history, F.pow(0.5, -offset / LEVEL_HALF_LIFE_DAYS))
        exposure = F.greatest(
            F.sum(weight * F.col("shape")).over(by_campaign), F.lit(0.25)
        )
        return F.col("shape") * F.sum(weight * observed).over(by_campaign) / exposure

    is_scheduled = (F.col("stage") != "off").cast("int")
    stage_factor = estimate_factor(F.col("stage"), is_history, is_scheduled)
    weekday_factor = estimate_factor(F.weekday(day), is_steady, F.lit(1))
    expected = F.col("expected")
    return (
        opens_with_stage.withColumn(
            "steady_opens", F.avg(F.when(is_steady, opens)).over(by_campaign)
        )
        .withColumn("shape", stage_factor * weekday_factor)
        .withColumn("expected", estimate_opens(opens))
        .withColumn(
            "usual", F.least(opens, expected + SPIKE_DEVIATIONS * F.sqrt(expected) + 1)
        )
        .withColumn("forecast_opens", estimate_opens(F.col("usual")))
        .where(~is_history)
        .select("campaign", day, opens.alias("actual_opens"), "forecast_opens")
    )


def _daily_opens(events: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Count opens per active campaign and day ``offset`` from the cutoff, zero-filling gaps."""
    offset = F.col("offset")
    return (
        unique_events(events, OPENED)
        .withColumn("offset", F.datediff("event_date", F.lit(cutoff)))
        .where(offset.between(-HISTORY_DAYS, horizon_days - 1))
        .groupBy("campaign", offset)
        .count()
        .groupBy("campaign")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(offset, "count"))).alias(
                "by_offset"
            ),
            F.bool_or(offset.between(-ACTIVE_DAYS, -1)).alias("is_running"),
        )
        .where("is_running")
        .withColumn(
            "offset",
            F.explode(F.sequence(F.lit(-HISTORY_DAYS), F.lit(horizon_days - 1))),
        )
        .select(
            "campaign",
            offset,
            F.date_add(F.lit(cutoff), offset).alias("forecast_date"),
            F.coalesce(F.try_element_at("by_offset", offset), F.lit(0)).alias("opens"),
        )
    )


def _campaign_stage(day: Column) -> Column:
    """Return the lifecycle stage on ``day``, or "steady" if the schedule is missing or invalid."""
    age = F.datediff(day, "start_date")
    days_since_end = F.datediff(day, "end_date")
    return (
        F.when(F.col("end_date") < F.col("start_date"), "steady")
        .when((age < 0) | (days_since_end > 1), "off")
        .when(days_since_end == 1, "just_ended")
        .when(age < RAMP_DAYS, F.concat(F.lit("day_"), age.cast("string")))
        .otherwise("steady")
    )
