"""Late data handling and deduplication for event streams that arrive in ``file_date`` order.

Lateness is measured against a row's own ``file_date`` rather than against other rows. The result
is therefore independent of batch boundaries, and clock skew cannot make other events late.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dripmeter.functions.times import (
    date_to_epoch_seconds,
    parse_leading_date,
    epoch_seconds_to_date,
)
from dripmeter.operators.events import event_rejection_reason, filter_valid_events
from dripmeter.schemas import EVENTS_SCHEMA, USER_CAMPAIGN_KEY

MAX_LATENESS_DAYS = 7


def is_on_time() -> Column:
    """Check whether a raw row is dated 0 to ``MAX_LATENESS_DAYS`` days before its ``file_date``."""
    return _arrival_lag_days().between(0, MAX_LATENESS_DAYS)


def filter_on_time_events(events: DataFrame, *actions: str) -> DataFrame:
    """Return the events that pass ``filter_valid_events`` and arrived on time."""
    return filter_valid_events(events, *actions).where(is_on_time())


def rejection_reason() -> Column:
    """Return the reason ``filter_on_time_events`` rejects a raw row, or null if it is accepted."""
    lag_days = _arrival_lag_days()
    timing_reason = F.when(lag_days < 0, "future_dated").when(
        lag_days > MAX_LATENESS_DAYS, "too_late"
    )
    return F.coalesce(event_rejection_reason(), timing_reason)


def late_rejection_reason(max_file_date: date | None) -> Column:
    """Return ``out_of_order`` if an event is too late relative to ``max_file_date``, else null."""
    lag_days = F.datediff(
        F.lit(max_file_date).cast("date"), parse_leading_date(F.col("eventTimestamp"))
    )
    return F.when(lag_days > MAX_LATENESS_DAYS, "out_of_order")


def deduplicate_event_stream(events: DataFrame) -> DataFrame:
    """Deduplicate on-time events, keeping a ``file_date`` from the first batch each appears in.

    Rows pass through the state store one at a time, so no task buffers its partition in memory.
    State is evicted once no on-time duplicate can arrive: the allowed lateness plus one day, since
    a file covers a full day. Keys start with the time to colocate events that arrive together.
    """
    day_start = F.timestamp_seconds(date_to_epoch_seconds(F.col("event_date")))
    return (
        filter_on_time_events(events)
        .select(*EVENTS_SCHEMA.names, day_start.alias("day"))
        .withWatermark("day", f"{MAX_LATENESS_DAYS + 1} days")
        .dropDuplicates(["day", "eventTimestamp", *USER_CAMPAIGN_KEY, "action"])
        .drop("day")
    )


def watermark_second(file_date: Column) -> Column:
    """Return the earliest epoch second still on time once the stream has reached ``file_date``."""
    return date_to_epoch_seconds(F.date_sub(file_date, MAX_LATENESS_DAYS))


def is_finalized(second: Column, event_seconds_df: DataFrame) -> Column:
    """Check whether ``second`` is before the watermark derived from ``event_seconds_df``."""
    max_second = event_seconds_df.select(F.max(event_seconds_df.columns[0])).scalar()
    return F.coalesce(
        second < watermark_second(epoch_seconds_to_date(max_second)), F.lit(False)
    )


def _arrival_lag_days() -> Column:
    return F.datediff("file_date", parse_leading_date(F.col("eventTimestamp")))
