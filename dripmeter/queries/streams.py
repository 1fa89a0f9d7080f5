"""Queries that replay stored history through the streaming jobs and return their final tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dripmeter.functions.actions import is_open
from dripmeter.operators.campaigns import daily_snapshots
from dripmeter.run_dates import collect_max_file_date
from dripmeter.schemas import ENGAGEMENT_FEED
from dripmeter.sources.inputs import Inputs
from dripmeter.sources.scratch import create_scratch_folder, temporary_folder
from dripmeter.streaming import totals
from dripmeter.streaming.completions import CompletionAlerts
from dripmeter.streaming.intake import EventIngestionJob, FileIngestionJob
from dripmeter.streaming.reminders import ReminderCandidates
from dripmeter.streaming.replay import replay_files, replay_table
from dripmeter.streaming.sessions import OpenSessions


def stream_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each engagement file once on arrival; return file, record and open counts per date.

    Late-arriving files are always ingested. Invalid files are logged with a rejection reason.
    """
    with temporary_folder(spark, "landing") as landing_folder:
        job = FileIngestionJob(
            create_scratch_folder(spark, "file-intake"), landing_folder
        )
        replay_files(Inputs(spark, data_dir).files(ENGAGEMENT_FEED), job)
    records_df = job.read()
    return records_df.groupBy("file_date").agg(
        F.count_distinct("file_name").alias("files"),
        F.count("*").alias("records"),
        F.count_if(is_open()).alias("opens"),
    )


def stream_event_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest events and return the deduplicated on-time events.

    Failed deliveries are dropped. Rows that are malformed, too late or dated after their file date
    are quarantined.
    """
    job = EventIngestionJob(create_scratch_folder(spark, "event-intake"))
    replay_table(Inputs(spark, data_dir).events, job)
    return job.read()


def stream_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial user state updated with deduplicated on-time events.

    Unlike default daily runs, this deduplicates across dates. One row per user and campaign.
    """
    inputs = Inputs(spark, data_dir)
    job = totals.LiveUserState(
        create_scratch_folder(spark, "live-state"), inputs.carried_state
    )
    replay_table(inputs.events, job)
    return job.read()


def stream_engagement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the engagement report, which is republished after every micro-batch.

    The job starts with empty state and has all campaign snapshots available up front.
    """
    inputs = Inputs(spark, data_dir)
    snapshots_df = daily_snapshots(inputs.listings)
    job = totals.LiveEngagementReport(
        create_scratch_folder(spark, "live-report"), snapshots_df
    )
    replay_table(inputs.events, job)
    return job.read()


def stream_campaign_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known version of each campaign.

    Lists may arrive out of order: an older list never overwrites a newer one. Delisted campaigns
    are retained.
    """
    job = totals.CampaignCatalog(create_scratch_folder(spark, "catalog"))
    replay_table(Inputs(spark, data_dir).listings, job)
    return job.read()


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries, opens and failures per campaign and hour, updating for late events.

    Used to monitor a send in progress. Each hour is emitted as soon as it has an event.
    """
    job = totals.HourlyCounts(create_scratch_folder(spark, "hourly-counts"))
    replay_table(Inputs(spark, data_dir).events, job)
    return job.read()


def stream_unopened_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reminder candidate for each message that was not opened within 24 hours.

    Output is append-only, so a candidate is emitted only once no late open can still arrive. When
    the replay ends, all deliveries due by then are finalized.
    """
    events_df = Inputs(spark, data_dir).events
    job = ReminderCandidates(create_scratch_folder(spark, "reminders"))
    replay_table(events_df, job)
    job.close(collect_max_file_date(events_df))
    return job.read()


def stream_completion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time at which each user completed a campaign.

    A late open can move the completion time earlier. Steps added later do not undo a completion.
    """
    inputs = Inputs(spark, data_dir)
    job = CompletionAlerts(create_scratch_folder(spark, "completions"), inputs.listings)
    replay_table(inputs.events, job)
    return job.read()


def stream_open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's open events.

    An inactivity gap of over 30 minutes ends a session. A late open can merge two sessions.
    """
    job = OpenSessions(create_scratch_folder(spark, "sessions"))
    replay_table(Inputs(spark, data_dir).events, job)
    return job.read()
