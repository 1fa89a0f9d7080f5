"""Parsing and conversion of the vendor's dates and timestamps.

Timestamps are wall-clock times without a time zone. Operators represent them as ``second``, the
whole seconds since 1970-01-01T00:00:00, so results are independent of the session time zone and
daylight saving time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def parse_strict_date(text: Column) -> Column:
    """Parse ``text`` if it is exactly a valid ``yyyy-MM-dd`` date; otherwise return null."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def starts_with_timestamp(text: Column) -> Column:
    """Check whether ``text`` starts with a valid ``yyyy-MM-ddTHH:mm:ss``; false for null."""
    return (
        text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}")
        & parse_leading_date(text).isNotNull()
    )


def parse_leading_date(text: Column) -> Column:
    """Parse the date from a string that starts with a timestamp."""
    return F.substring(text, 1, 10).try_cast("date")


def parse_epoch_seconds(text: Column) -> Column:
    """Parse a leading timestamp to epoch seconds, ignoring any fraction or time zone suffix."""
    hours, minutes, seconds = (
        F.substring(text, pos, 2).try_cast("int") for pos in (12, 15, 18)
    )
    return (
        date_to_epoch_seconds(parse_leading_date(text))
        + hours * HOUR
        + minutes * MINUTE
        + seconds
    )


def parse_timestamp(text: Column) -> Column:
    """Parse the leading timestamp of ``text`` with microsecond precision; null if there is none."""
    timestamp_text = F.regexp_extract(text, r"\A.{19}(?:\.\d{1,6})?", 0)
    return F.when(starts_with_timestamp(text), timestamp_text.try_cast("timestamp_ntz"))


def date_to_epoch_seconds(day: Column) -> Column:
    """Return the start of ``day`` in epoch seconds."""
    return F.unix_date(day).cast("long") * DAY


def epoch_seconds_to_date(epoch_seconds: Column) -> Column:
    return F.date_from_unix_date(period_index(epoch_seconds, DAY).cast("int"))


def epoch_seconds_to_timestamp(epoch_seconds: Column) -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + epoch_seconds.cast(
        "interval second"
    )


def hour_of_day(epoch_seconds: Column) -> Column:
    return period_index(F.pmod(epoch_seconds, F.lit(DAY)), HOUR).cast("int")


def period_index(epoch_seconds: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period that contains ``epoch_seconds``."""
    return F.floor(epoch_seconds / period_seconds)


def week_start(day: Column) -> Column:
    return F.date_sub(day, F.weekday(day))


def is_valid_on(day: Column) -> Column:
    """Check whether ``day`` is in ``[valid_from, valid_to)``. A null ``valid_to`` is open-ended."""
    return (F.col("valid_from") <= day) & (
        F.col("valid_to").isNull() | (day < F.col("valid_to"))
    )
