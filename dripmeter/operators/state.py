"""User state: cumulative open count and last activity date, per user and campaign."""

from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dripmeter.functions.actions import OPENED, is_open
from dripmeter.functions.names import columns
from dripmeter.functions.times import is_valid_on
from dripmeter.operators.events import (
    deduplicate_events,
    drop_failures,
    get_file_date_columns,
    filter_valid_events,
    with_event_time_columns,
)
from dripmeter.operators.inboxes import Inboxes, per_user
from dripmeter.partitions import in_portions
from dripmeter.schemas import EVENT_KEY, USER_CAMPAIGN_KEY, USER_STATE

# Placeholder for an unknown last activity date.
SENTINEL_DATE = date(1900, 1, 1)


def build_activity_entries(
    events: DataFrame, recount_copies: bool = False
) -> DataFrame:
    """Convert raw events to unaggregated user state rows.

    Opens are deduplicated globally or, with ``recount_copies``, within each ``file_date`` to match
    daily runs. Other actions only update the last activity date, which is idempotent, so only opens
    are shuffled for deduplication.
    """
    date_cols = get_file_date_columns(events) if recount_copies else []
    opens = deduplicate_events(
        filter_valid_events(events, OPENED).select(*columns(*EVENT_KEY, *date_cols))
    )
    non_opens = filter_valid_events(drop_failures(events).where(~is_open()))
    return to_state_entries(with_event_time_columns(opens), *date_cols).unionByName(
        to_state_entries(non_opens, *date_cols)
    )


def to_state_entries(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Map each event from ``filter_valid_events`` to a state row for that event alone."""
    return events.select(
        *columns(*extra_cols, *USER_CAMPAIGN_KEY), *_state_entry_columns()
    )


def aggregate_entries(entries: DataFrame, *extra_keys: str) -> DataFrame:
    """Return total opens and the latest date, grouped by user, campaign and ``extra_keys``."""
    return entries.groupBy(*columns(*extra_keys, *USER_CAMPAIGN_KEY)).agg(
        *_state_aggs()
    )


def daily_activity(events: DataFrame) -> DataFrame:
    """Compute the user state delta for each ``file_date`` from raw events."""
    keys = ["file_date", *USER_CAMPAIGN_KEY]
    opened_at = F.when(is_open(), F.col("eventTimestamp")).alias("opened_at")
    valid_events = filter_valid_events(drop_failures(events)).select(
        *keys, opened_at, "event_date"
    )
    open_count = F.count_distinct("opened_at").alias("open_count")
    last_event_date = F.max("event_date").alias("last_event_date")
    return in_portions(
        valid_events,
        keys,
        lambda df: df.groupBy(*keys).agg(open_count, last_event_date),
    )


def aggregate_activity_as_received(events: DataFrame) -> DataFrame:
    """Build user state as daily runs would, recounting duplicates received on different days."""
    return aggregate_entries(build_activity_entries(events, recount_copies=True))


def aggregate_deduplicated_activity(events: DataFrame) -> DataFrame:
    """Build user state from raw events, deduplicated across all files."""
    return aggregate_entries(build_activity_entries(events))


def add_activity(state: DataFrame, activity: DataFrame) -> DataFrame:
    """Sum the opens and keep the latest date for every user-campaign key in either input.

    Unlike a full outer join, a union and aggregate combines rows before the shuffle and tolerates
    duplicate keys, so the output of ``build_activity_entries`` can be passed in directly.
    """
    return aggregate_entries(
        state.selectExpr(USER_STATE.names).union(activity.selectExpr(USER_STATE.names))
    )


def merge_state(state: DataFrame, activity: DataFrame) -> DataFrame:
    """Add activity to imported state, dropping null keys and flooring dates at ``SENTINEL_DATE``."""
    merged = add_activity(state.where(has_state_key()), activity.where(has_state_key()))
    return merged.withColumn(
        "last_event_date", F.greatest("last_event_date", F.lit(SENTINEL_DATE))
    )


def find_null_key_states(state: DataFrame) -> DataFrame:
    """Return the null-key rows that ``merge_state`` drops, with a ``reason`` column."""
    reason = F.when(F.col("userId").isNull(), "null_user").otherwise("null_campaign")
    return state.where(~has_state_key()).withColumn("reason", reason)


def has_state_key() -> Column:
    return F.col("userId").isNotNull() & F.col("campaign").isNotNull()


def state_versions(activity: DataFrame) -> DataFrame:
    """Build SCD Type 2 history from ``daily_activity``: one row per change in a key's state.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for the current version.
    Even for a hot key, the window holds at most one row per day.
    """
    window = Window.partitionBy(*USER_CAMPAIGN_KEY).orderBy("file_date")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    running_totals = activity.withColumns(
        {
            "total_opens": F.sum("open_count").over(running_window),
            "latest": F.max("last_event_date").over(running_window),
            "latest_before": F.max("last_event_date").over(preceding_window),
        }
    )
    has_changed = (F.col("open_count") > 0) | ~F.col("latest").eqNullSafe(
        F.col("latest_before")
    )
    return running_totals.where(has_changed).select(
        *USER_CAMPAIGN_KEY,
        F.col("file_date").alias("valid_from"),
        F.lead("file_date").over(window).alias("valid_to"),
        F.col("total_opens").alias("open_count"),
        F.col("latest").alias("last_event_date"),
    )


def build_state_history(events: DataFrame) -> DataFrame:
    """Compute ``state_versions`` directly from raw events in a single shuffle."""

    def build_versions(inboxes: Inboxes) -> DataFrame:
        valid_events = filter_valid_events(drop_failures(inboxes.rows)).select(
            "file_date", *EVENT_KEY
        )
        entries = to_state_entries(
            with_event_time_columns(inboxes.distinct(valid_events)), "file_date"
        )
        return state_versions(aggregate_entries(entries, "file_date"))

    return per_user(events, build_versions)


def state_on(versions: DataFrame, as_of_date: date) -> DataFrame:
    """Return user state after the run for ``as_of_date``, from ``state_versions`` output."""
    return versions.where(is_valid_on(F.lit(as_of_date))).select(*USER_STATE.names)


def summarize_state(state: DataFrame, *extra_keys: str | Column) -> DataFrame:
    """Aggregate ``users`` and ``opens`` per campaign and last activity date, as reports need."""
    return state.groupBy(*extra_keys, *columns("campaign", "last_event_date")).agg(
        *_summary_aggs()
    )


def summarize_state_by_date(versions: DataFrame, as_of_dates: list[date]) -> DataFrame:
    """Compute ``summarize_state`` for each ``as_of_date``, from ``state_versions`` output."""
    interval_summaries = summarize_state(versions, "valid_from", "valid_to")
    dates_in_interval = F.filter(F.lit(as_of_dates).cast("array<date>"), is_valid_on)
    return (
        interval_summaries.withColumn("as_of_date", F.explode(dates_in_interval))
        .groupBy("as_of_date", "campaign", "last_event_date")
        .agg(F.sum("users").alias("users"), F.sum("opens").alias("opens"))
    )


def compute_state_totals(state: DataFrame, *keys: str) -> DataFrame:
    """Compute control totals per group: ``users``, ``opens`` and the latest ``last_event_date``."""
    return state.groupBy(*keys).agg(
        F.count("*").alias("users"),
        F.sum("open_count").alias("opens"),
        F.max("last_event_date").alias("last_event_date"),
    )


def find_double_counted_opens(events: DataFrame) -> DataFrame:
    """Find user-campaign keys that daily runs overcount due to duplicate opens in later files."""
    file_dates_per_open = (
        filter_valid_events(events, OPENED)
        .groupBy(*USER_CAMPAIGN_KEY, "eventTimestamp")
        .agg(F.sort_array(F.collect_set("file_date")).alias("dates"))
    )
    return (
        file_dates_per_open.groupBy(*USER_CAMPAIGN_KEY)
        .agg(
            F.sum(F.size("dates")).alias("daily_open_count"),
            F.count("*").alias("true_open_count"),
            F.min(F.get("dates", 1)).alias("first_wrong_date"),
        )
        .where(F.col("first_wrong_date").isNotNull())
    )


@cache
def _state_entry_columns() -> tuple[Column, Column]:
    return is_open().cast("long").alias("open_count"), F.col("event_date").alias(
        "last_event_date"
    )


@cache
def _state_aggs() -> tuple[Column, Column]:
    last_event_date = F.max("last_event_date").alias("last_event_date")
    return F.sum("open_count").alias("open_count"), last_event_date


@cache
def _summary_aggs() -> tuple[Column, Column]:
    return F.count("*").alias("users"), F.sum("open_count").alias("opens")
