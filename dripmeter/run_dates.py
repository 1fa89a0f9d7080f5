"""Helpers for run dates, formatted as ``yyyyMMdd`` in commands, file names and report folders."""

import re
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fallback for the max date of an empty table, where any date gives the same result.
PLACEHOLDER_DATE = date(2000, 1, 1)


def parse_run_date(date_str: str) -> date:
    """Parse a ``yyyyMMdd`` string, raising ``ValueError`` if the format or date is invalid."""
    try:
        if re.fullmatch(r"[0-9]{8}", date_str):
            return date(int(date_str[:4]), int(date_str[4:6]), int(date_str[6:]))
    except ValueError as error:
        raise ValueError(f"run date {date_str!r} is not in the calendar") from error
    raise ValueError(f"run date {date_str!r} is not written as yyyyMMdd")


def format_run_date(day: date) -> str:
    return day.isoformat().replace("-", "")


def collect_distinct_dates(dates_df: DataFrame) -> list[date]:
    """Return the sorted, distinct non-null dates in a single-column DataFrame.

    Dates have low cardinality, so they are safe to collect to the driver.
    """
    return sorted(row[0] for row in dates_df.toDF("day").dropna().distinct().collect())


def collect_max_file_date(df: DataFrame, *other_dfs: DataFrame) -> date:
    """Return the max ``file_date`` across the DataFrames, or ``PLACEHOLDER_DATE`` if none."""
    dates_df = df.select("file_date")
    for other_df in other_dfs:
        dates_df = dates_df.union(other_df.select("file_date"))
    return dates_df.agg(F.max("file_date")).first()[0] or PLACEHOLDER_DATE
