"""Tests for streaming jobs: late data, micro-batch boundaries and replayed batches."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dripmeter.operators.campaigns import daily_snapshots
from dripmeter.queries import streams_sql
from dripmeter.sources import watch
from dripmeter.sources.watch import read_file_stream, read_table_stream
from dripmeter.streaming import totals
from dripmeter.streaming.completions import CompletionAlerts
from dripmeter.streaming.intake import EventIngestionJob, FileIngestionJob
from dripmeter.streaming.job import MicroBatchMergeJob
from dripmeter.streaming.reminders import ReminderCandidates
from dripmeter.streaming.replay import replay_table
from dripmeter.streaming.sessions import OpenSessions
from tests.support.awkward_data import LAST_DAY
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.files import (
    read_csv_lines,
    get_file_mtimes,
    write_feed_file,
    write_file,
)
from tests.support.rows import (
    day,
    delivered,
    events,
    make_listing,
    listings,
    make_timestamp,
    opened,
)

JOBS = {
    "STREAM_EVENT_INTAKE": lambda folder, _: EventIngestionJob(folder),
    "STREAM_USER_STATE": lambda folder, tables: totals.LiveUserState(
        folder, tables.carried_state
    ),
    "STREAM_HOURLY_COUNTS": lambda folder, _: totals.HourlyCounts(folder),
    "STREAM_UNOPENED_DELIVERIES": lambda folder, _: ReminderCandidates(folder),
    "STREAM_COMPLETION_ALERTS": lambda folder, tables: CompletionAlerts(
        folder, tables.listings
    ),
    "STREAM_OPEN_SESSIONS": lambda folder, _: OpenSessions(folder),
}


def feed(job: MicroBatchMergeJob, batch_df) -> None:
    batch_df.write.mode("append").parquet((job.folder / "feed").path)
    job.catch_up(read_table_stream(job.folder / "feed", batch_df.schema))


def delete_last_commit(job: MicroBatchMergeJob) -> None:
    """Delete each checkpoint's last commit to simulate a crash between a batch's writes and its commit."""
    for commits_dir in Path(job.folder.path).glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("statement", JOBS)
def test_results_are_unaffected_by_batch_boundaries_and_replayed_batches(
    awkward, folder, monkeypatch, statement
):
    job = JOBS[statement](folder, awkward)
    crash_schedule = iter([True, False, False, True])

    def catch_up_with_crashes(stream_df, original_catch_up=job.catch_up):
        original_catch_up(stream_df)
        if next(crash_schedule, False):
            delete_last_commit(job)

    monkeypatch.setattr(job, "catch_up", catch_up_with_crashes)
    replay_table(awkward.events, job, instalments=7)
    if isinstance(job, ReminderCandidates):
        job.close(day(LAST_DAY))
    assert_same_rows(
        job.read(), run_sql(awkward.folder, getattr(streams_sql, statement))[1]
    )


def test_ingestion_quarantines_late_and_future_events_and_evicts_old_state(folder):
    job = EventIngestionJob(folder)
    feed(
        job,
        events(
            opened(on=10, second=86399), opened(on=4000, filed=10), opened(None, on=10)
        ),
    )
    feed(job, events(opened(on=10, second=86399)))
    feed(job, events(opened(on=3, filed=10), opened(on=2, second=86399, filed=10)))
    assert collect_sorted_rows(job.read(), "event_time") == [
        (make_timestamp(3),),
        (make_timestamp(10, 86399),),
    ]
    assert collect_sorted_rows(job.quarantine(), "reason") == [
        ("future_dated",),
        ("null_user",),
        ("too_late",),
    ]

    feed(job, events(opened(on=30)))
    feed(job, events(opened(on=31)))
    state_store_df = folder.spark.read.format("statestore").load(job.checkpoint.path)
    assert state_store_df.count() == 2


def test_deduplication_state_is_stored_on_disk_on_a_cluster(folder, monkeypatch):
    monkeypatch.setattr(watch, "is_local", lambda _: False)
    job = totals.HourlyCounts(folder)
    feed(job, events(opened()))
    feed(job, events(opened(filed=2), delivered(filed=2)))
    assert collect_sorted_rows(job.read()) == [("c1", make_timestamp(1), 1, 1, 0)]
    assert any(Path(folder.path).rglob("*.changelog"))


def test_events_from_out_of_order_file_are_counted_or_quarantined(folder):
    job = totals.LiveUserState(folder)
    feed(job, events(opened(on=20)))
    feed(job, events(opened(on=20, second=1)))
    feed(
        job,
        events(
            opened(on=13, filed=17), opened(on=12, filed=17), opened(on=10, filed=17)
        ),
    )
    assert collect_sorted_rows(job.read()) == [("ann", "c1", 3, day(20))]
    assert collect_sorted_rows(job.quarantine(), "reason") == [("out_of_order",)] * 2


@pytest.mark.parametrize("table", ["user_state", "opens"])
def test_single_event_batch_is_merged_immediately_and_rewrites_few_rows(folder, table):
    listings_df = listings(*[make_listing(f"c{i}", steps=2) for i in range(10)])
    if table == "opens":
        job = CompletionAlerts(folder, listings_df)
        column = "open_count"
    else:
        job = totals.LiveEngagementReport(folder, daily_snapshots(listings_df))
        column = "rank"
    feed(job, events(*[opened(f"u{i}", f"c{i % 10}") for i in range(3000)]))
    mtimes_before = get_file_mtimes(folder / table)
    feed(job, events(opened("u1", second=1)))

    mtimes_after = get_file_mtimes(folder / table)
    assert mtimes_before.items() <= mtimes_after.items()
    new_files = [
        path
        for path in mtimes_after.keys() - mtimes_before.keys()
        if path.suffix == ".parquet"
    ]
    assert 0 < sum(pq.read_metadata(path).num_rows for path in new_files) < 40
    assert collect_sorted_rows(job.read(), column) == (
        [(2,)] if table == "opens" else [(1,)] + [(2,)] * 9
    )


def test_each_landing_file_is_ingested_or_rejected_exactly_once(folder):
    landing = folder / "landing"
    job = FileIngestionJob(folder / "job", landing)
    write_feed_file(landing, "engagement", 2, opened())
    write_file(landing, "zero_engagement_20250302.json", "")
    job.catch_up(read_file_stream(landing))
    delete_last_commit(job)
    write_feed_file(landing, "engagement", 1, opened(), opened())
    write_feed_file(landing, "engagement", 1, tag="[copy]")
    write_file(landing, "notes.txt", "[{}]")
    job.catch_up(read_file_stream(landing))
    write_file(landing, "_engagement_20250303.json", "[{}]")
    job.catch_up(read_file_stream(landing))

    assert collect_sorted_rows(job.read(), "file_date") == [
        (day(1),),
        (day(1),),
        (day(2),),
        (day(3),),
    ]
    assert collect_sorted_rows(job.unusable_files(), "reason") == [
        ("blank",),
        ("unexpected_name",),
    ]


def test_report_is_published_after_every_batch(folder):
    snapshots_df = daily_snapshots(
        listings(make_listing(on=1), make_listing(on=2, steps=5))
    )
    job = totals.LiveEngagementReport(folder, snapshots_df)
    for day_number, expected_line in (
        (1, "c1,welcome,1,0.25,1"),
        (2, "c1,welcome,1,0.4,1"),
    ):
        feed(job, events(opened(on=day_number), opened(filed=day_number)))
        assert read_csv_lines(job.report_folder)[1:] == [expected_line]


def test_older_listing_does_not_overwrite_newer_listing(folder):
    job = totals.CampaignCatalog(folder)
    feed(job, listings(make_listing(steps=2, on=5, name="new")))
    feed(job, listings(make_listing(steps=9, on=3, name="old")))
    assert collect_sorted_rows(
        job.read(), "campaign_name", "first_listed", "last_listed"
    ) == [("new", day(3), day(5))]


def test_reminder_waits_for_late_opens(folder):
    job = ReminderCandidates(folder)
    feed(job, events(delivered(), delivered("bob")))
    feed(job, events(opened(on=2, filed=9), delivered("cy", on=9)))
    assert job.read().isEmpty()

    feed(job, events(delivered("dee", on=10)))
    assert collect_sorted_rows(job.read()) == [
        ("bob", "c1", make_timestamp(1), make_timestamp(2))
    ]
    job.close(day(10))
    job.close(day(10))
    assert collect_sorted_rows(job.read(), "userId") == [("bob",), ("cy",)]


def test_late_open_moves_completion_time_earlier(folder):
    job = CompletionAlerts(
        folder, listings(make_listing(steps=2), make_listing(steps=9, on=6))
    )
    feed(job, events(opened(on=1), opened(on=5)))
    assert collect_sorted_rows(job.read()) == [("ann", "c1", make_timestamp(5), 2, 2)]
    feed(job, events(opened(on=3, filed=8), opened(on=8)))
    assert collect_sorted_rows(job.read()) == [("ann", "c1", make_timestamp(3), 2, 2)]


def test_late_open_merges_two_sessions(folder):
    job = OpenSessions(folder)
    feed(job, events(opened(), opened(second=3600)))
    assert job.read().count() == 2
    feed(job, events(opened(campaign="c2", second=1800, filed=8)))
    assert collect_sorted_rows(job.read()) == [
        ("ann", make_timestamp(1), make_timestamp(1, 3600), 3, 2)
    ]


def test_ingestion_uses_streaming_deduplication_without_aggregating_in_memory(
    folder, capsys
):
    job = EventIngestionJob(folder)
    events_df = events(opened(), opened(), opened(filed=2))
    events_df.write.parquet((folder / "feed").path)
    query = job.start(
        read_table_stream(folder / "feed", events_df.schema), availableNow=True
    )
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "StreamingDeduplicate" in plan and "Aggregate" not in plan
    assert collect_sorted_rows(job.read(), "event_time") == [(make_timestamp(1),)]


def test_job_that_stops_after_each_batch_resumes_from_state_snapshot(
    folder, monkeypatch
):
    monkeypatch.setattr(watch, "is_local", lambda _: False)
    job = totals.HourlyCounts(folder)
    replay_table(events(opened(), opened(filed=2), delivered(filed=2)), job)
    assert collect_sorted_rows(job.read()) == [("c1", make_timestamp(1), 1, 1, 0)]
    assert any(Path(folder.path).rglob("1.zip"))
    assert not any(Path(folder.path).rglob("*.changelog"))


def test_opens_stay_in_deduplication_state_only_until_the_watermark_passes(folder):
    job = totals.LiveUserState(folder)
    first_open_kwargs = {"on": 1, "second": 86399}
    feed(job, events(opened(**first_open_kwargs), opened(on=8, second=86399)))
    feed(job, events(opened(on=8)))
    feed(job, events(opened(**first_open_kwargs, filed=8), opened(on=9)))
    feed(job, events(opened(on=9)))
    assert collect_sorted_rows(job.read()) == [("ann", "c1", 4, day(9))]
    assert job.quarantine().isEmpty()
    assert folder.spark.read.format("statestore").load(job.checkpoint.path).count() == 3
