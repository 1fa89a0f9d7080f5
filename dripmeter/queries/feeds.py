"""Ingestion and data quality checks for the vendor feeds."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dripmeter.functions.times import parse_timestamp
from dripmeter.operators import files, quality
from dripmeter.plans import screening
from dripmeter.plans.ingest import ingest_folder
from dripmeter.plans.store import ReceivedFeed
from dripmeter.schemas import ENGAGEMENT_FEED, FEEDS, Feed
from dripmeter.sources.inputs import Inputs
from dripmeter.sources.landing import restore_files
from dripmeter.sources.scratch import (
    materialize,
    create_scratch_folder,
    temporary_folder,
)


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which run would read each file, whether it is valid and whether it is a duplicate.

    Helps diagnose missing or duplicated records. No data is ingested.
    """
    inputs = Inputs(spark, data_dir)
    metadata_df = _union_feeds(
        lambda feed: files.extract_file_metadata(inputs.files(feed))
    )
    inventory_df = files.flag_duplicate_files(materialize(metadata_df, "inventory"))
    return inventory_df.drop("landed_at", "fingerprint")


def engagement_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest engagement files by date and return each record with its source file and event time.

    Records are stored as received, including duplicates and invalid values. Truncated files are
    skipped entirely, since a partial load would look like a low-volume day.
    """
    received_feed = ReceivedFeed(
        create_scratch_folder(spark, "received"), ENGAGEMENT_FEED
    )
    with temporary_folder(spark, "landing") as landing_dir:
        restore_files(Inputs(spark, data_dir).files(ENGAGEMENT_FEED), landing_dir)
        ingest_folder(landing_dir, received_feed)
    return received_feed.records().withColumn(
        "event_time", parse_timestamp(F.col("eventTimestamp"))
    )


def json_lines_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse engagement files sent in JSON Lines format and return one row per line.

    The daily job skips these files. Here, lines flagged ``is_corrupt`` are quarantined with their
    raw text and the remaining lines are kept.
    """
    files_df = Inputs(spark, data_dir).files(ENGAGEMENT_FEED)
    quality_split = screening.split_json_lines_by_quality(
        files_df, create_scratch_folder(spark, "screened") / "lines"
    )
    return quality_split.together().drop("corrupt_text")


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed fields and JSON types with the declared schema, per feed and date.

    Reading with a declared schema silently returns null for a renamed field. Here, a rename appears
    as one field that is ``missing`` and another that is not ``as_declared``.
    """
    inputs = Inputs(spark, data_dir)
    return _union_feeds(
        lambda feed: files.profile_field_types(inputs.files(feed), feed.record)
    )


def event_quality_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split events into clean and quarantine tables and return row counts by date and verdict.

    Every raw row gets exactly one verdict, so each date's counts sum to its raw row count.
    """
    events_df = Inputs(spark, data_dir).events
    quality_split = screening.split_events_by_quality(
        events_df, create_scratch_folder(spark, "screened") / "events"
    )
    return (
        quality_split.together()
        .groupBy("file_date", "verdict")
        .agg(F.count("*").alias("row_count"))
    )


def campaign_quality_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split listings into clean and quarantine tables and return the problems found in both.

    Listings are counted per campaign, problem and date. ``steps_lost`` flags a violation of the
    vendor's guarantee that steps are only ever added.
    """
    listings_df = Inputs(spark, data_dir).listings
    quality_split = screening.split_listings_by_quality(
        listings_df, create_scratch_folder(spark, "screened") / "listings"
    )
    return quality.count_listing_problems(quality_split.together())


def input_day_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each date for missing feeds, volume anomalies and campaign lists over the vendor limit.

    Dates with no files are included. ``volume_ratio`` is relative to the previous seven days.
    """
    inputs = Inputs(spark, data_dir)
    return quality.check_daily_feeds(inputs.events, inputs.listings)


def stored_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count integrity violations in the carried-over user state and snapshots, by check.

    Run this before importing those tables. Returns one row per check, including checks that pass.
    """
    inputs = Inputs(spark, data_dir)
    return quality.audit_tables(inputs.carried_state, inputs.carried_snapshots)


def event_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival lag of events and their duplicates to help choose a lateness threshold.

    Returns one row per lag in days from event date to file date. ``arrived_share`` is the
    cumulative share of events that arrive within that lag.
    """
    return quality.profile_arrival_lag(Inputs(spark, data_dir).events)


def off_schedule_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events that reference an unknown campaign or fall outside their campaign's schedule.

    These indicate an incomplete campaign list or sends that continued past the end date. Returns
    one row per campaign, verdict and action.
    """
    inputs = Inputs(spark, data_dir)
    return quality.count_off_schedule_events(inputs.events, inputs.listings)


def _union_feeds(build_feed_df: Callable[[Feed], DataFrame]) -> DataFrame:
    feed_dfs = [
        build_feed_df(feed).select(F.lit(feed.name).alias("feed"), "*")
        for feed in FEEDS
    ]
    return reduce(DataFrame.unionByName, feed_dfs)
