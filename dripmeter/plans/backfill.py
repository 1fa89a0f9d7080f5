"""Backfill jobs that process the full history in one batch instead of day by day."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dripmeter import schemas
from dripmeter.concurrency import run_concurrently
from dripmeter.operators.campaigns import daily_snapshots
from dripmeter.operators.completion import (
    REPORT_ORDER,
    build_reports_by_date,
    build_reports_from_summaries,
)
from dripmeter.operators.events import filter_invalid_events
from dripmeter.operators.quality import rejected_listings, rejected_snapshots
from dripmeter.operators.state import (
    SENTINEL_DATE,
    build_activity_entries,
    aggregate_entries,
    daily_activity,
    find_null_key_states,
    merge_state,
    build_state_history,
    state_versions,
    summarize_state_by_date,
)
from dripmeter.partitions import repartition_by_keys
from dripmeter.plans.resends import first_opens
from dripmeter.plans.store import ReceivedFeed, Store
from dripmeter.run_dates import collect_distinct_dates
from dripmeter.sources.csv_reports import read_csv, write_csv, write_csv_by_date
from dripmeter.sources.filesystem import Location
from dripmeter.sources.tables import empty


def import_history(
    store: Store,
    through: date,
    *,
    state: DataFrame | None = None,
    snapshots: DataFrame | None = None,
    events: DataFrame | None = None,
    listings: DataFrame | None = None,
    recount_copies: bool = False,
    skip_resends: bool = False,
) -> None:
    """Bootstrap a new store with history up to ``through``, for daily runs to continue from.

    ``state`` and ``snapshots`` are existing external tables. Raw ``events`` and ``listings`` with a
    ``file_date`` on or before ``through`` are merged into them. Events are deduplicated globally
    or, with ``recount_copies``, within each file date to match daily runs. With ``skip_resends``,
    later runs skip opens already ingested from ``events`` or by an earlier run.
    """
    store.begin_opening(through, skip_resends)
    within_cutoff = F.col("file_date") <= F.lit(through)
    writes = {}

    activity = empty(store.root, schemas.USER_STATE)
    if events is not None:
        activity = build_activity_entries(events.where(within_cutoff), recount_copies)
        writes[store.rejected_events] = filter_invalid_events(
            events.where(within_cutoff)
        ).hint("rebalance")
        if skip_resends:
            seen_opens = first_opens(events.where(within_cutoff))
            writes[store.open_ledger] = seen_opens.sortWithinPartitions("event_date")
    if state is None:
        writes[store.states] = aggregate_entries(activity)
    else:
        writes[store.states] = merge_state(state, activity)
        writes[store.rejected_states] = find_null_key_states(state).hint("rebalance")

    if listings is None:
        listings = empty(store.root, schemas.CAMPAIGN_LISTINGS)
    else:
        writes[store.rejected_listings] = rejected_listings(
            listings.where(within_cutoff)
        )
    if snapshots is not None:
        writes[store.rejected_snapshots] = rejected_snapshots(snapshots)
    writes[store.opening_snapshots] = daily_snapshots(
        listings.where(within_cutoff), snapshots
    )

    run_concurrently(
        store.spark,
        [partial(table.replace, through, writes[table]) for table in writes],
    )


def backfill_store(store: Store, events: DataFrame, listings: DataFrame) -> None:
    """Backfill a new store to match a daily run for every ``file_date``, with one job per table."""
    store.require_new()
    run_dates = collect_distinct_dates(
        events.select("file_date").union(listings.select("file_date"))
    )
    store.begin_run(run_dates)
    run_date_column = {"run_date": F.col("file_date")}
    writes = {
        store.received(schemas.ENGAGEMENT_FEED).contents: ReceivedFeed.as_contents(
            events
        ),
        store.received(schemas.CAMPAIGN_FEED).contents: ReceivedFeed.as_contents(
            listings
        ),
        store.activity: daily_activity(events),
        store.snapshots: daily_snapshots(listings),
        store.rejected_events: filter_invalid_events(events).withColumns(
            run_date_column
        ),
        store.rejected_listings: rejected_listings(listings).withColumns(
            run_date_column
        ),
    }
    run_concurrently(
        store.spark, [partial(table.fill, writes[table], run_dates) for table in writes]
    )
    backfill_state_and_reports(store)


def backfill_state_and_reports(store: Store) -> None:
    """Write every date's state and reports for a new store that has all activity and snapshots."""
    run_dates = store.journal.days()
    bootstrap_date = store.journal.opened_on()
    activity = store.activity.read()
    affected_buckets = activity.select("file_date", store.states.shelf()).distinct()
    buckets_by_date = dict(
        affected_buckets.groupBy("file_date").agg(F.collect_list("shelf")).collect()
    )
    if bootstrap_date:
        initial_state = store.states.read(bootstrap_date).withColumn(
            "file_date", F.lit(bootstrap_date)
        )
        clamped_date = F.greatest("last_event_date", F.lit(SENTINEL_DATE))
        activity = activity.unionByName(initial_state).withColumn(
            "last_event_date", clamped_date
        )

    def write_states_and_reports() -> None:
        changed_buckets = {
            run_date: set(buckets_by_date.get(run_date, ())) for run_date in run_dates
        }
        versions = state_versions(
            repartition_by_keys(activity, *schemas.USER_CAMPAIGN_KEY)
        )
        versions = store.states.fill(versions, bootstrap_date, changed_buckets)
        store.summaries.fill(summarize_state_by_date(versions, run_dates), run_dates)
        reports = build_reports_from_summaries(
            store.summaries.read(), store.campaign_history()
        )
        store.engagement_report.fill(reports, "report_date", run_dates)

    write_overviews = partial(
        store.overview.fill, store.snapshots.read(), "snapshot_date", run_dates
    )
    run_concurrently(store.spark, [write_states_and_reports, write_overviews])
    store.journal.finish()


def republish_reports(
    events: DataFrame, listings: DataFrame, output_dir: Location
) -> DataFrame:
    """Write the engagement report of every past date under ``report_date=<date>/``.

    Each report sees only what had been filed by its date. Returns the reports as written.
    """
    file_dates = events.select("file_date").union(listings.select("file_date"))
    report_dates = collect_distinct_dates(file_dates)
    reports = build_reports_by_date(
        build_state_history(events), daily_snapshots(listings), report_dates
    )
    write_csv_by_date(reports, output_dir, "report_date", REPORT_ORDER)
    for partition_name in {f"report_date={day}" for day in report_dates} - set(
        output_dir.names()
    ):
        write_csv(
            reports.drop("report_date").limit(0),
            output_dir / partition_name,
            REPORT_ORDER,
        )
    return read_csv(reports.schema, output_dir)
