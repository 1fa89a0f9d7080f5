"""End-to-end daily job queries: initial runs, reruns, restarts and restatements."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dripmeter.functions.file_names import matches_first_date, name_date
from dripmeter.operators.state import compute_state_totals
from dripmeter.plans import daily
from dripmeter.plans.backfill import import_history, republish_reports
from dripmeter.plans.restatement import restate
from dripmeter.plans.store import Store
from dripmeter.run_dates import (
    collect_distinct_dates,
    format_run_date,
    collect_max_file_date,
)
from dripmeter.schemas import CAMPAIGN_FEED, ENGAGEMENT_FEED, FEEDS, Feed
from dripmeter.sources.inputs import Inputs
from dripmeter.sources.landing import restore_files
from dripmeter.sources.scratch import create_scratch_folder


def daily_campaign_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the archived files and return all engagement reports.

    Starts from an empty store and runs once per landing date. Returns one row per campaign entry
    in the report for each ``report_date``.
    """
    store, run_dates = _create_store_with_files(Inputs(spark, data_dir), *FEEDS)
    for run_date in run_dates:
        daily.run_daily_job(spark, store.root.path, format_run_date(run_date))
    return store.engagement_report.read()


def campaign_overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each date's campaign overview from the archived files and return the CSV rows.

    Returns one row per listed campaign and ``report_date``, whether or not it was running.
    """
    store, run_dates = _create_store_with_files(Inputs(spark, data_dir), CAMPAIGN_FEED)
    daily.publish_overviews(store, *run_dates)
    return store.overview.read()


def daily_run_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all dates, replay the last and the first, and return the user state.

    Runs must be idempotent so that scheduler retries do not inflate counts. Returns one row per
    user and campaign.
    """
    store, run_dates = _create_store_with_files(Inputs(spark, data_dir), *FEEDS)
    for batch_dates in (run_dates, run_dates[-1:], run_dates[:1]):
        daily.run_daily_job(spark, store.root.path, *map(format_run_date, batch_dates))
    return store.current_state()


def daily_run_without_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all dates, deduplicating opens across dates, and return the user state.

    Standard daily runs deduplicate only within a date. This run uses a ledger of opens to detect
    duplicates with no time limit. Returns one row per user and campaign.
    """
    store, run_dates = _create_store_with_files(Inputs(spark, data_dir), *FEEDS)
    daily.run_days(store, run_dates, skip_resends=True)
    return store.current_state()


def campaign_engagement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the latest date incrementally and return its campaign ranking.

    Carried-over tables and earlier dates are imported first, so the job resumes from storage like a
    regular daily run. Returns one row per campaign and name, so a renamed campaign can have several.
    """
    inputs = Inputs(spark, data_dir)
    store, run_date = _create_store_before_latest_date(inputs)
    daily.run_on_records(store, run_date, inputs.events, inputs.listings)
    return store.engagement_report.read_day(run_date)


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the latest run before it publishes reports, restart it and return control totals.

    The restart relies only on state persisted by the first attempt. Returns one row per campaign,
    with totals for its stored user states and snapshots.
    """
    inputs = Inputs(spark, data_dir)
    interrupted_store, run_date = _create_store_before_latest_date(inputs)
    daily.update_tables(interrupted_store, run_date, inputs.events, inputs.listings)

    store = Store(interrupted_store.root)
    daily.run_on_records(store, run_date, inputs.events, inputs.listings)
    snapshot_counts = (
        store.campaign_history().groupBy(F.col("campaign_id").alias("campaign")).count()
    )
    return (
        compute_state_totals(store.current_state(), "campaign")
        .join(
            snapshot_counts.withColumnRenamed("count", "snapshot_rows"),
            "campaign",
            "full",
        )
        .select("campaign", "users", "opens", "snapshot_rows", "last_event_date")
        .fillna(0)
    )


def late_file_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process on-time files, restate with late-arriving files and return totals before and after.

    A file is late if it lands after the date in its name. Returns one row per campaign and state
    version, showing how much previously published figures changed.
    """
    files = Inputs(spark, data_dir).files(ENGAGEMENT_FEED)
    file_date = name_date(F.col("file_name"))
    is_late = F.coalesce(F.to_date("landed_at") > file_date, F.lit(False))
    store = Store(create_scratch_folder(spark, "store"))

    restore_files(files.where(~is_late), store.landing)
    daily.run_days(
        store, collect_distinct_dates(files.select(file_date)), matches_first_date
    )
    restore_files(files.where(is_late), store.landing)
    totals = restate(store, matches_first_date)

    valid_files = (
        store.received(ENGAGEMENT_FEED).file_log.read().where(F.col("reason").isNull())
    )
    return totals.join(
        valid_files, F.col("as_of_date") == F.col("file_date"), "left_semi"
    )


def engagement_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the engagement reports for all historical dates in one job.

    Each report uses only records with a file date on or before its report date, so it matches what
    that day's run would have written.
    """
    inputs = Inputs(spark, data_dir)
    return republish_reports(
        inputs.events, inputs.listings, create_scratch_folder(spark, "reports")
    )


def _create_store_with_files(inputs: Inputs, *feeds: Feed) -> tuple[Store, list[date]]:
    """Return a new store with the archived files in its landing folder, and their landing dates."""
    files = reduce(DataFrame.unionByName, map(inputs.files, feeds))
    store = Store(create_scratch_folder(inputs.spark, "store"))
    restore_files(files, store.landing)
    return store, collect_distinct_dates(files.select(F.to_date("landed_at")))


def _create_store_before_latest_date(inputs: Inputs) -> tuple[Store, date]:
    """Return a new store seeded with all history before the latest file date, and that date."""
    latest_date = collect_max_file_date(inputs.events, inputs.listings)
    store = Store(create_scratch_folder(inputs.spark, "store"))
    import_history(
        store,
        latest_date - timedelta(days=1),
        state=inputs.carried_state,
        snapshots=inputs.carried_snapshots,
        events=inputs.events,
        listings=inputs.listings,
        recount_copies=True,
    )
    return store, latest_date
