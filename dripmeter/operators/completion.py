"""Per-user campaign completion and campaign rankings.

A campaign may gain steps while it runs. To avoid lowering the completion of users who had already
finished, each user is measured against the campaign as of their last activity date.

Users with the same last activity date share a snapshot, so the reports pre-aggregate them before
joining. Each report costs one scan of the state, regardless of the length of the campaign history.
"""

from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dripmeter.functions.names import columns
from dripmeter.functions.times import is_valid_on
from dripmeter.operators.campaigns import (
    build_campaign_catalog,
    daily_snapshots,
    active_campaigns,
)
from dripmeter.operators.state import summarize_state
from dripmeter.run_dates import PLACEHOLDER_DATE
from dripmeter.schemas import USER_STATE

REPORT_ORDER = ["rank", "campaign_name"]
# Round means before ranking so that floating-point summation order cannot break a tie.
RANKING_DECIMALS = 9
REPORTED_DECIMALS = 2


def join_snapshots(state: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join state rows to the snapshot of their exact last activity date. Drop unmatched rows."""
    return state.join(snapshots, _snapshot_join_condition()).select(
        "userId", "campaign_id", "campaign_name", "open_count", "number_of_steps"
    )


def join_versions_as_of(state: DataFrame, versions: DataFrame) -> DataFrame:
    """Left join each state row to the campaign version valid on its last activity date."""
    join_cond = (F.col("campaign") == F.col("campaign_id")) & is_valid_on(
        F.col("last_event_date")
    )
    return state.join(versions, join_cond, "left").select(
        *state.columns,
        F.col("campaign_id").isNotNull().alias("has_snapshot"),
        "campaign_name",
        "number_of_steps",
    )


def find_unmatched_states(state: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the state rows that ``join_snapshots`` drops, with a ``reason`` column."""
    date_ranges = build_campaign_catalog(snapshots).select(
        F.col("campaign_id").alias("campaign"), "first_listed", "last_listed"
    )
    reason = (
        F.when(F.col("first_listed").isNull(), "unknown_campaign")
        .when(F.col("last_event_date") < F.col("first_listed"), "before_first")
        .when(F.col("last_event_date") > F.col("last_listed"), "after_last")
        .otherwise("gap")
    )
    return (
        state.join(snapshots, _snapshot_join_condition(), "left_anti")
        .join(date_ranges, "campaign", "left")
        .select(*USER_STATE.names, reason.alias("reason"))
    )


def with_completion(matched: DataFrame) -> DataFrame:
    """Add ``percent_completion``: opens per step, where 1 means complete.

    Events do not identify a step, so repeat opens can push the value above 1. It is null for
    campaigns without steps.
    """
    return matched.withColumn("percent_completion", _opens_per_step("open_count"))


def rank_campaigns(completions: DataFrame) -> DataFrame:
    """Return the user count, average completion and dense rank per campaign id and name."""
    means = completions.groupBy("campaign_id", "campaign_name").agg(
        F.count("*").alias("users"), F.avg("percent_completion").alias("mean")
    )
    return _rank_by_mean(means).orderBy(*REPORT_ORDER)


def engagement_report(state: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Build the ``rank_campaigns`` report for users whose last activity date has a snapshot."""
    return build_report_from_summary(summarize_state(state), snapshots)


def build_report_from_summary(summary: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Build the ``engagement_report`` from the output of ``summarize_state``.

    The join yields at most a few rows per snapshot, so one task ranks them with no more shuffles.
    """
    matched = summary.join(snapshots, _snapshot_join_condition()).coalesce(1)
    means = _aggregate_mean_completion(matched, "campaign_id", "campaign_name")
    return _rank_by_mean(means).orderBy(*REPORT_ORDER)


def build_reports_from_summaries(
    summaries: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Build a report per ``as_of_date`` in ``summaries``, using only snapshots up to that date."""
    summaries = summaries.withColumnRenamed("as_of_date", "report_date")
    join_cond = _snapshot_join_condition() & (
        F.col("snapshot_date") <= F.col("report_date")
    )
    keys = ["report_date", "campaign_id", "campaign_name"]
    return _rank_by_mean(
        _aggregate_mean_completion(summaries.join(snapshots, join_cond), *keys),
        "report_date",
    )


def build_as_of_report(state: DataFrame, versions: DataFrame) -> DataFrame:
    """Build the report from version history, tolerating missing snapshots and campaign renames."""
    matched = join_versions_as_of(summarize_state(state), versions).where(
        "has_snapshot"
    )
    means = _aggregate_mean_completion(
        matched.withColumnRenamed("campaign", "campaign_id"), "campaign_id"
    )
    latest_names = versions.where(F.col("valid_to").isNull()).select(
        "campaign_id", "campaign_name"
    )
    return _rank_by_mean(latest_names.join(means, "campaign_id"))


def build_running_campaigns_report(state: DataFrame, listings: DataFrame) -> DataFrame:
    """Build the report for campaigns active on the latest list's date, with or without users."""
    matched = summarize_state(state).join(
        daily_snapshots(listings), _snapshot_join_condition()
    )
    return _rank_by_mean(
        active_campaigns(listings)
        .select("campaign_id", "campaign_name")
        .join(_aggregate_mean_completion(matched, "campaign_id"), "campaign_id", "left")
        .fillna({"users": 0})
    )


def build_reports_by_date(
    versions: DataFrame, snapshots: DataFrame, dates: list[date]
) -> DataFrame:
    """Build a point-in-time report for each ``report_date`` in ``dates``.

    State is not rebuilt per date. Each row of ``state_versions`` is added to its campaign's totals
    on one date and subtracted on another, and a running sum of these deltas yields all the reports.
    """
    effective_from = F.greatest("valid_from", "snapshot_date")
    effective_to = F.col("valid_to")
    signed_dates = F.array(
        F.struct(effective_from.alias("day"), F.lit(1).alias("sign")),
        F.struct(effective_to.alias("day"), F.lit(-1).alias("sign")),
    )
    campaign_cols = ["campaign_id", "campaign_name", "number_of_steps"]
    deltas = (
        versions.join(snapshots, _snapshot_join_condition())
        .where(effective_to.isNull() | (effective_from < effective_to))
        .select(*campaign_cols, "open_count", F.inline(signed_dates))
        .where(F.col("day").isNotNull())
        .groupBy(*campaign_cols, "day")
        .agg(
            F.sum("sign").alias("users"),
            F.sum(F.col("sign") * F.col("open_count")).alias("opens"),
        )
    )
    campaign_window = Window.partitionBy(*campaign_cols).orderBy("day")
    running_totals = deltas.select(
        *campaign_cols,
        F.col("day").alias("valid_from"),
        F.lead("day").over(campaign_window).alias("valid_to"),
        F.sum("users").over(campaign_window).alias("users"),
        F.sum("opens").over(campaign_window).alias("opens"),
    )
    valid_through = F.coalesce(
        F.date_sub("valid_to", 1), F.lit(max(dates, default=PLACEHOLDER_DATE))
    )
    daily_totals = (
        running_totals.where(
            (F.col("users") > 0) & (F.col("valid_from") <= valid_through)
        )
        .withColumn("report_date", F.explode(F.sequence("valid_from", valid_through)))
        .where(F.col("report_date").isin(dates))
    )
    means = _aggregate_mean_completion(
        daily_totals, "report_date", "campaign_id", "campaign_name"
    )
    return _rank_by_mean(means, "report_date")


@cache
def _snapshot_join_condition() -> Column:
    same_date = F.col("last_event_date") == F.col("snapshot_date")
    return (F.col("campaign") == F.col("campaign_id")) & same_date


def _opens_per_step(opens_col: str) -> Column:
    step_count = F.col("number_of_steps")
    return F.when(step_count > 0, F.col(opens_col) / step_count)


def _aggregate_mean_completion(totals: DataFrame, *keys: str) -> DataFrame:
    """Compute mean completion from ``users`` and ``opens`` pre-aggregated by step count."""
    return totals.groupBy(*columns(*keys)).agg(*_completion_aggs())


@cache
def _completion_aggs() -> tuple[Column, Column]:
    measured_users = F.sum(F.when(F.col("number_of_steps") > 0, F.col("users")))
    return F.sum("users").alias("users"), (
        F.sum(_opens_per_step("opens")) / measured_users
    ).alias("mean")


def _rank_by_mean(means: DataFrame, *within: str) -> DataFrame:
    """Replace ``mean`` with the rounded average and rank. Each window has one row per campaign."""
    return means.withColumns(_average_and_rank_columns(*within)).drop("mean")


@cache
def _average_and_rank_columns(*within: str) -> dict[str, Column]:
    rounded_mean = F.round("mean", RANKING_DECIMALS)
    rank_window = Window.partitionBy(*within).orderBy(rounded_mean.desc_nulls_last())
    return {
        "average_percent_completion": F.round(rounded_mean, REPORTED_DECIMALS),
        "rank": F.dense_rank().over(rank_window),
    }
