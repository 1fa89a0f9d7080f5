"""Validation and deduplication of engagement events.

The vendor uses at-least-once delivery, so duplicates can arrive on the same day or weeks later.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dripmeter.functions.actions import is_failure
from dripmeter.functions.times import (
    parse_leading_date,
    parse_epoch_seconds,
    starts_with_timestamp,
)
from dripmeter.partitions import in_portions
from dripmeter.schemas import EVENT_KEY


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate on the event key, plus ``file_date`` if that column is present."""
    keys = EVENT_KEY + get_file_date_columns(events)
    return in_portions(events, keys, lambda df: df.dropDuplicates(keys))


def drop_failures(events: DataFrame) -> DataFrame:
    """Drop failed deliveries and rows with a null action, since neither reached the user."""
    return events.where(~is_failure())


@cache
def event_rejection_reason() -> Column:
    """Return the first validation failure for a row, or null if the row is valid."""
    return (
        F.when(F.col("userId").isNull(), "null_user")
        .when(F.col("campaign").isNull(), "null_campaign")
        .when(F.col("action").isNull(), "null_action")
        .when(~_has_valid_timestamp(), "bad_timestamp")
    )


def filter_invalid_events(events: DataFrame) -> DataFrame:
    """Return the rows that ``filter_valid_events`` rejects, with an added ``reason`` column."""
    return events.withColumn("reason", event_rejection_reason()).where(
        "reason IS NOT NULL"
    )


def filter_valid_events(events: DataFrame, *actions: str) -> DataFrame:
    """Return valid rows with time columns, limited to ``actions`` if given. Duplicates are kept."""
    return with_event_time_columns(events.where(_is_valid_event(*actions)))


def unique_events(events: DataFrame, *actions: str) -> DataFrame:
    """Apply ``filter_valid_events`` and deduplicate the events across all source files."""
    return with_event_time_columns(
        deduplicate_events(filter_valid_events(events, *actions).select(*EVENT_KEY))
    )


def with_event_time_columns(events: DataFrame) -> DataFrame:
    """Add ``event_date`` and ``second``. Timestamps must already be validated."""
    return events.withColumns(_event_time_columns())


def get_file_date_columns(events: DataFrame) -> list[str]:
    """Return ``["file_date"]`` if present, or an empty list, as for a single day's records."""
    return ["file_date"] if "file_date" in events.columns else []


def latest_file_date(df: DataFrame) -> Column:
    """Return the maximum ``file_date`` in ``df`` as a scalar subquery, usable in any DataFrame."""
    return df.select(F.max("file_date")).scalar()


@cache
def _is_valid_event(*actions: str) -> Column:
    action = F.col("action")
    return (
        F.col("userId").isNotNull()
        & F.col("campaign").isNotNull()
        & (action.isin(*actions) if actions else action.isNotNull())
        & _has_valid_timestamp()
    )


@cache
def _has_valid_timestamp() -> Column:
    return starts_with_timestamp(F.col("eventTimestamp"))


@cache
def _event_time_columns() -> dict[str, Column]:
    timestamp = F.col("eventTimestamp")
    return {
        "event_date": parse_leading_date(timestamp),
        "second": parse_epoch_seconds(timestamp),
    }
