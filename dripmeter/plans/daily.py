"""Daily job that turns vendor files into campaign snapshots, user state and two reports.

Every write overwrites one date partition, and each date's state is derived from the previous
date's state. Runs are therefore idempotent: any date can be rerun, and a failed run can be
restarted. A run reads and writes state only for campaigns that had activity.
"""

from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dripmeter.concurrency import background_executor, run_concurrently
from dripmeter.functions.file_names import NameRule, matches_word_then_date
from dripmeter.operators.campaigns import daily_snapshots
from dripmeter.operators.completion import build_report_from_summary
from dripmeter.operators.events import filter_invalid_events
from dripmeter.operators.files import build_file_log, explode_file_records
from dripmeter.operators.quality import rejected_listings
from dripmeter.operators.state import aggregate_deduplicated_activity
from dripmeter.plans.ingest import (
    select_files_for_day,
    list_file_names_for_days,
    read_records_for_day,
)
from dripmeter.plans.resends import store_deduplicated_activity
from dripmeter.plans.store import ReceivedFeed, Store
from dripmeter.run_dates import parse_run_date
from dripmeter.schemas import CAMPAIGN_FEED, ENGAGEMENT_FEED, Feed
from dripmeter.sources.filesystem import Location

WriteTask = Callable[[], object]


def run_daily_job(
    spark: SparkSession, root: str, *run_dates: str, skip_resends: bool | None = None
) -> None:
    """Process the files for each run date (``yyyyMMdd``) under the storage ``root``.

    Passing several dates, e.g. after an outage, gives the same output as running them in sequence.
    With ``skip_resends``, an open is counted only on the first date it was received. The first run
    persists this setting for the root; by default events are not deduplicated across dates.
    """
    days = [parse_run_date(run_date) for run_date in run_dates]
    run_days(Store(Location(spark, root)), days, skip_resends=skip_resends)


def run_days(
    store: Store,
    days: Iterable[date],
    rule: NameRule = matches_word_then_date,
    skip_resends: bool | None = None,
) -> None:
    """Process the files of ``days``, and of any date whose run did not finish.

    The state and the engagement report of every later date are brought up to date as well.
    """
    days = sorted({*days, *store.journal.unfinished_days()})
    if not days:
        return
    store.begin_run(days, skip_resends)
    file_names = list_file_names_for_days(store.landing, days)

    # Only events, state and the report must run in sequence. Other writes run in the background.
    with background_executor(store.spark) as submit:

        def ingest_feed(feed: Feed, day: date) -> DataFrame:
            files = select_files_for_day(store.landing, file_names, feed, day, rule)
            contents = store.blank_erased(
                explode_file_records(files.bodies, feed.record)
            )
            received = store.received(feed)
            received.contents.replace(day, contents)
            submit(partial(_write_file_log, received, day, files.names))
            return received.records(day)

        def ingest_listings(day: date) -> None:
            listings = ingest_feed(CAMPAIGN_FEED, day)
            submit(partial(_write_rejected_listings, store, day, listings))
            store.snapshots.replace(day, daily_snapshots(listings))
            submit(partial(_publish_stored_overview, store, day))

        def ingest_events(day: date) -> DataFrame:
            events = ingest_feed(ENGAGEMENT_FEED, day)
            submit(partial(_write_rejected_events, store, day, events))
            return events

        listings_future = submit(
            lambda: run_concurrently(
                store.spark, [partial(ingest_listings, d) for d in days]
            )
        )
        events = run_concurrently(
            store.spark, [partial(ingest_events, day) for day in days]
        )
        _update_state(store, dict(zip(days, events)))
        listings_future.result()
        run_concurrently(store.spark, _build_engagement_writes(store))
    store.journal.finish()


def run_on_records(
    store: Store, day: date, events: DataFrame, listings: DataFrame
) -> None:
    """Run the daily job for a date whose records are already loaded into tables."""
    update_tables(store, day, events, listings)
    publish_reports(store)


def update_tables(
    store: Store, day: date, events: DataFrame, listings: DataFrame
) -> None:
    """Update tables from rows whose ``file_date`` is ``day`` (stage one of ``run_on_records``)."""
    store.begin_run([day])
    events = store.without_erased(events.where(events["file_date"] == day))
    listings = listings.where(listings["file_date"] == day)
    if store.journal.skips_resends():
        received = store.received(ENGAGEMENT_FEED)
        received.contents.replace(day, received.as_contents(events))
    writes = [
        partial(_update_state, store, {day: events}),
        lambda: store.snapshots.replace(day, daily_snapshots(listings)),
        partial(_write_rejected_events, store, day, events),
        partial(_write_rejected_listings, store, day, listings),
    ]
    run_concurrently(store.spark, writes)


def publish_reports(store: Store) -> None:
    """Write the reports from the stored tables and mark the run as finished (stage two)."""
    days = store.journal.unfinished_days()
    overview_writes = [partial(_publish_stored_overview, store, day) for day in days]
    run_concurrently(store.spark, _build_engagement_writes(store) + overview_writes)
    store.journal.finish()


def publish_overviews(store: Store, *days: date) -> None:
    """Write only the campaign overviews for ``days``, which do not depend on event data."""
    file_names = list_file_names_for_days(store.landing, days)

    def publish_day(day: date) -> None:
        listings = read_records_for_day(store.landing, file_names, CAMPAIGN_FEED, day)
        store.overview.publish(day, daily_snapshots(listings))

    run_concurrently(store.spark, [partial(publish_day, day) for day in days])


def _update_state(store: Store, events: dict[date, DataFrame]) -> None:
    """Write the activity for each date in ``events`` and incrementally update user state."""

    def write_activity(day: date) -> None:
        store.activity.replace(day, aggregate_deduplicated_activity(events[day]))

    def get_affected_buckets(day: date) -> set[int]:
        df = events[day] if day in events else store.activity.read_day(day)
        return store.states.shelves_of(df)

    outdated_days = store.journal.outdated_days()
    writes = []
    if store.journal.skips_resends():
        store_deduplicated_activity(store, outdated_days)
    else:
        writes = [partial(write_activity, day) for day in events]
    affected_buckets = run_concurrently(
        store.spark,
        [partial(get_affected_buckets, day) for day in outdated_days] + writes,
    )
    store.carry_state_forward(dict(zip(outdated_days, affected_buckets)))


def _build_engagement_writes(store: Store) -> list[WriteTask]:
    def publish_day(day: date) -> None:
        summary = store.summary_on(day)

        def write_report() -> None:
            report = build_report_from_summary(summary, store.campaign_history(day))
            store.engagement_report.publish(day, report)

        run_concurrently(
            store.spark, [write_report, partial(store.summaries.replace, day, summary)]
        )

    return [partial(publish_day, day) for day in store.journal.outdated_days()]


def _write_file_log(received: ReceivedFeed, day: date, names: DataFrame) -> None:
    received.file_log.replace(
        day, build_file_log(received.contents.read_day(day), names)
    )


def _publish_stored_overview(store: Store, day: date) -> None:
    store.overview.publish(day, store.snapshots.read_day(day))


def _write_rejected_events(store: Store, day: date, events: DataFrame) -> None:
    store.rejected_events.replace(day, filter_invalid_events(events).hint("rebalance"))


def _write_rejected_listings(store: Store, day: date, listings: DataFrame) -> None:
    store.rejected_listings.replace(day, rejected_listings(listings))
