"""Ingest the vendor's JSON files into date-partitioned Parquet tables."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dripmeter.concurrency import run_concurrently
from dripmeter.functions.encodings import DEFAULT_ENCODING
from dripmeter.functions.file_names import (
    NameRule,
    name_date,
    file_name_error,
    matches_word_then_date,
)
from dripmeter.operators.files import (
    compute_control_totals,
    build_file_log,
    explode_file_records,
)
from dripmeter.plans.store import ReceivedFeed
from dripmeter.run_dates import collect_distinct_dates, format_run_date
from dripmeter.schemas import Feed
from dripmeter.sources.filesystem import Location
from dripmeter.sources.landing import LandedFiles, list_landed_files, read_files
from dripmeter.sources.tables import save


def list_file_names_for_days(landing: Location, days: Iterable[date]) -> list[str]:
    """Return the file names that contain any of ``days``, using a single directory listing."""
    return list_landed_files(landing, f"*{{{','.join(map(format_run_date, days))}}}*")


def select_files_for_day(
    landing: Location,
    file_names: list[str],
    feed: Feed,
    day: date,
    rule: NameRule = matches_word_then_date,
) -> LandedFiles:
    """Return the files in ``file_names`` that match ``feed`` and ``day``."""
    date_str = format_run_date(day)
    candidates = [name for name in file_names if feed.name in name and date_str in name]
    return read_files(landing, candidates).where(
        rule(F.col("file_name"), feed.name, F.lit(date_str))
    )


def read_records_for_day(
    landing: Location, file_names: list[str], feed: Feed, day: date
) -> DataFrame:
    """Read the records of a date's valid files directly from the landing folder."""
    contents = explode_file_records(
        select_files_for_day(landing, file_names, feed, day).bodies, feed.record
    )
    records = contents.where(F.col("position").isNotNull())
    return records.select(*feed.record.names, F.lit(day).alias("file_date"))


def ingest_folder(landing: Location, received: ReceivedFeed) -> None:
    """Load all dates of a feed in one job, overwriting the partitions for those dates.

    A file is assigned to the first date in its name. Files that have an invalid name or are not a
    complete JSON array of objects produce no records and are logged with the rejection reason.
    """
    files = read_files(landing)
    file_date = name_date(F.col("file_name"))
    name_error = file_name_error(F.col("file_name"), received.feed.name)
    bodies = files.bodies.where(name_error.isNull()).withColumn("file_date", file_date)
    days = collect_distinct_dates(files.names.select(file_date))
    received.contents.replace_days(
        explode_file_records(bodies, received.feed.record), len(days)
    )
    contents = received.contents.read().where(F.col("file_date").isin(days))
    file_log = build_file_log(contents, files.names)
    received.file_log.replace_days(
        file_log.withColumns(
            {"file_date": file_date, "reason": F.coalesce(name_error, "reason")}
        )
    )


def load_and_reconcile(landing: Location, feed: Feed, folder: Location) -> DataFrame:
    """Load all files, regardless of name or encoding, into tables under a new ``folder``.

    Writes a ``records`` table and a ``quarantine`` table of invalid files with rejection reasons.
    Returns each file's encoding and control totals, to reconcile against the vendor's figures.
    """
    files = read_files(landing)
    contents = save(explode_file_records(files.bodies, feed.record), folder / "records")
    file_log = build_file_log(contents, files.names)
    _, totals = run_concurrently(
        landing.spark,
        [
            lambda: save(
                file_log.where(F.col("reason").isNotNull()), folder / "quarantine"
            ),
            lambda: save(
                compute_control_totals(files.bodies, feed.id_field), folder / "totals"
            ),
        ],
    )
    return file_log.join(totals, "file_name", "left").select(
        "file_name",
        F.coalesce("encoding", F.lit(DEFAULT_ENCODING)).alias("encoding"),
        F.when(F.col("reason").isNull(), F.col("records")).alias("records"),
        "distinct_ids",
        "greatest_id",
    )
