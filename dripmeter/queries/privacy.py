"""Data subject requests (export and erasure) and data retention."""

from pyspark.sql import DataFrame, SparkSession

from dripmeter.operators.completion import build_reports_from_summaries
from dripmeter.plans.backfill import backfill_store
from dripmeter.plans.erasure import erase_users
from dripmeter.plans.event_log import EventLog
from dripmeter.plans.export import export_users, read_export
from dripmeter.plans.redaction import redact_files
from dripmeter.plans.store import Store
from dripmeter.schemas import ENGAGEMENT_FEED, USER_CAMPAIGN_KEY
from dripmeter.sources.inputs import Inputs
from dripmeter.sources.landing import restore_files
from dripmeter.sources.scratch import discard, create_scratch_folder, temporary_folder


def user_data_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a JSON document for each user who requested erasure and return the exported rows.

    Returns one row per stored record, labeled with its source table. Records are not cleaned.
    """
    inputs = Inputs(spark, data_dir)
    export_dir = create_scratch_folder(spark, "export") / "documents"
    sources = {
        "erasure_requests": (inputs.erasure_requests, "requested_on"),
        "engagement_events": (inputs.events, "file_date"),
        "carried_user_state": (inputs.carried_state, "last_event_date"),
        "holdout_assignments": (inputs.holdout_assignments, "assigned_on"),
    }
    tables = {
        name: df.withColumnRenamed(date_col, "record_date")
        for name, (df, date_col) in sources.items()
    }
    export_users(inputs.erasure_requests, tables, export_dir)
    return read_export(export_dir)


def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all daily runs, apply the erasure requests and return the restated reports.

    Deletes the original store containing those users. Returns one row per campaign and report date.
    """
    inputs = Inputs(spark, data_dir)
    with temporary_folder(spark, "store") as root:
        backfill_store(Store(root), inputs.events, inputs.listings)
        purged_store = erase_users(
            Store(root), inputs.erasure_requests, create_scratch_folder(spark, "store")
        )
    return build_reports_from_summaries(
        purged_store.summaries.read(), purged_store.campaign_history()
    )


def landing_file_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact erased users' records from the raw engagement files and return a summary per file.

    Files flagged ``needs_review`` contain unparseable text that may still identify an erased user.
    """
    inputs = Inputs(spark, data_dir)
    landing_dir = create_scratch_folder(spark, "landing")
    restore_files(inputs.files(ENGAGEMENT_FEED), landing_dir)
    return redact_files(landing_dir, inputs.erasure_requests)


def event_log_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact events older than 30 days into a baseline, delete them and return the rebuilt state.

    Returns one row per user and campaign, including the portion of state held in the baseline.
    """
    inputs = Inputs(spark, data_dir)
    event_log = EventLog(create_scratch_folder(spark, "event-log"))
    event_log.start_with(inputs.carried_state)
    event_log.store(inputs.events)
    for expired_dir in event_log.expire():
        discard(expired_dir)
    baseline_df = event_log.baseline().toDF(
        *USER_CAMPAIGN_KEY, "baseline_open_count", "baseline_last_event_date"
    )
    return baseline_df.join(event_log.state(), USER_CAMPAIGN_KEY, "right")
