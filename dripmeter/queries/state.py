"""Queries that build and persist user state from raw events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dripmeter.operators import state
from dripmeter.operators.campaigns import build_campaign_catalog, daily_snapshots
from dripmeter.operators.events import deduplicate_events, drop_failures
from dripmeter.plans.archive import StateArchive
from dripmeter.plans.backfill import import_history
from dripmeter.plans.ledger import EventLedger
from dripmeter.plans.state_table import StateTable
from dripmeter.plans.store import Store
from dripmeter.run_dates import collect_max_file_date
from dripmeter.schemas import USER_STATE
from dripmeter.sources.inputs import Inputs
from dripmeter.sources.scratch import materialize, create_scratch_folder


def current_state(inputs: Inputs) -> DataFrame:
    """Merge all daily activity into the carried-over user state, matching the daily runs."""
    activity_df = state.build_activity_entries(inputs.events, recount_copies=True)
    return state.merge_state(inputs.carried_state, activity_df)


def clean_daily_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop failed deliveries and deduplicate events within each file date.

    Invalid values are not corrected, and duplicates that arrive on different dates are kept.
    """
    cleaned_df = deduplicate_events(drop_failures(Inputs(spark, data_dir).events))
    return cleaned_df.select(
        "file_date", "userId", "campaign", "action", "eventTimestamp"
    )


def dedupe_across_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest date's events into a ledger of all earlier events and return the ledger.

    Returns one row per event with its first arrival date. Unlike the streaming jobs, this detects
    duplicates regardless of how late they arrive.
    """
    events_df = Inputs(spark, data_dir).events
    is_latest = F.col("file_date") == collect_max_file_date(events_df)
    ledger = EventLedger(create_scratch_folder(spark, "ledger") / "events")
    ledger.admit(events_df.where(~is_latest))
    ledger.admit(events_df.where(is_latest))
    return ledger.read()


def daily_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the open count and last event date per file date, user and campaign.

    These rows are the daily increments to user state. Users with only deliveries have zero opens.
    """
    activity_table = Store(create_scratch_folder(spark, "store")).activity
    activity_table.replace_days(state.daily_activity(Inputs(spark, data_dir).events))
    return activity_table.read().select("file_date", *USER_STATE.names)


def user_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all events into the stored carried-over state and return the new version.

    The old version stays readable until the merge completes. Returns one row per user and campaign.
    """
    inputs = Inputs(spark, data_dir)
    state_table = StateTable(create_scratch_folder(spark, "user-state"))
    state_table.start_with(inputs.carried_state)
    state_table.merge(inputs.events, load=1)
    return state_table.read()


def user_state_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a store with user state rebuilt from the full, deduplicated event history.

    Use this to recover from lost or overcounted state. Input files may overlap, and daily runs can
    resume from the result.
    """
    events_df = Inputs(spark, data_dir).events
    store = Store(create_scratch_folder(spark, "store"))
    import_history(store, collect_max_file_date(events_df), events=events_df)
    return store.current_state()


def user_state_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize every version of user state with its validity date range (SCD Type 2).

    ``operators.state.state_on`` reads the state as of any past date from these rows, which need far
    less storage than a full snapshot per date.
    """
    return materialize(
        state.build_state_history(Inputs(spark, data_dir).events), "state-versions"
    )


def double_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose open counts were inflated by duplicates in later files.

    Returns one row per user and campaign, with the count from the daily runs, the deduplicated
    count and the date they first diverged.
    """
    return state.find_double_counted_opens(Inputs(spark, data_dir).events)


def retired_state_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the state of retired campaigns and return which table holds each campaign's state.

    A campaign is retired once it has not been listed for more than 30 days. Campaigns that were
    never listed stay active.
    """
    inputs = Inputs(spark, data_dir)
    catalog_df = build_campaign_catalog(
        daily_snapshots(inputs.listings, inputs.carried_snapshots)
    )
    state_archive = StateArchive(create_scratch_folder(spark, "state-archive"))
    state_archive.start_with(current_state(inputs))
    state_archive.retire(catalog_df, collect_max_file_date(inputs.listings))

    active_df = state_archive.active().withColumn("store", F.lit("active"))
    archived_df = state_archive.archived().withColumn("store", F.lit("archive"))
    return (
        state.compute_state_totals(
            active_df.unionByName(archived_df), "campaign", "store"
        )
        .join(catalog_df, F.col("campaign") == F.col("campaign_id"), "left")
        .select("campaign", "store", "last_listed", "users", "opens")
    )
