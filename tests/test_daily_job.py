"""End-to-end tests for the daily job: reruns, restarts, late files and storage failures."""

from pathlib import Path

import pytest

from dripmeter.plans import daily
from dripmeter.plans.backfill import import_history, republish_reports
from dripmeter.plans.restatement import find_days_with_late_files, restate
from dripmeter.plans.store import Store
from dripmeter.schemas import CAMPAIGN_FEED, ENGAGEMENT_FEED
from dripmeter.sources.csv_reports import DatedReport
from dripmeter.sources.filesystem import Location, StorageError
from dripmeter.sources.shelves import BucketedTable
from dripmeter.sources.tables import DatedTable
from tests.support.compare import collect_sorted_rows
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
    failed,
    to_json_array,
    make_listing,
    listings,
    opened,
    make_snapshot,
    snapshots,
    states,
)

REPORT_HEADER = "campaign_name,average_percent_completion,rank"


@pytest.fixture
def store(folder) -> Store:
    return Store(folder)


@pytest.fixture
def two_days(store) -> Store:
    """Land a four-step campaign: Ann opens once a day, Bob four times on day 1 (0.75 by day 2)."""
    for day_num in (1, 2):
        write_feed_file(store.landing, "campaign", day_num, make_listing())
        write_feed_file(store.landing, "engagement", day_num, opened(on=day_num))
    write_feed_file(
        store.landing,
        "engagement",
        1,
        *[opened("bob", second=i) for i in range(4)],
        tag="b",
    )
    return store


def run(store: Store, *days: int) -> None:
    for day_num in days:
        daily.run_daily_job(store.spark, store.root.path, f"{day(day_num):%Y%m%d}")


def assert_both_days_counted_once(store: Store) -> None:
    assert collect_sorted_rows(store.current_state()) == [
        ("ann", "c1", 2, day(2)),
        ("bob", "c1", 4, day(1)),
    ]
    assert collect_sorted_rows(store.campaign_history()) == [
        make_snapshot(on=1),
        make_snapshot(on=2),
    ]
    assert collect_sorted_rows(store.engagement_report.read()) == [
        (day(1), "welcome", 0.63, 1),
        (day(2), "welcome", 0.75, 1),
    ]
    assert collect_sorted_rows(store.overview.read(), "report_date") == [
        (day(1),),
        (day(2),),
    ]


def test_added_steps_do_not_reduce_completion_for_finished_users(store):
    write_feed_file(
        store.landing,
        "campaign",
        1,
        make_listing("c1", 3),
        make_listing("c2", 4, name="digest"),
    )
    write_feed_file(
        store.landing,
        "campaign",
        2,
        make_listing("c1", 5),
        make_listing("c2", 4, name="digest"),
    )
    completion_events = [
        factory(second=i) for i in range(3) for factory in (delivered, opened)
    ]
    write_feed_file(
        store.landing,
        "engagement",
        1,
        *completion_events,
        opened("bob", "c2"),
        opened("bob", "c2"),
    )
    write_feed_file(store.landing, "engagement", 2, failed(on=2))
    run(store, 1, 2)

    reports_dir = store.root / "output/reports"
    for date_str, num_steps in (("20250301", 3), ("20250302", 5)):
        report_name = "current_campaign_engagement_report"
        assert read_csv_lines(
            reports_dir / report_name / f"{report_name}_{date_str}"
        ) == [
            REPORT_HEADER,
            "welcome,1.0,1",
            "digest,0.25,2",
        ]
        assert read_csv_lines(
            reports_dir / f"campaign_overview/campaign_overview_{date_str}"
        ) == [
            "campaign_id,campaign_name,number_of_steps,start_date,end_date",
            f"c1,welcome,{num_steps},2025-03-01,2025-03-31",
            "c2,digest,4,2025-03-01,2025-03-31",
        ]


@pytest.mark.parametrize("order", [(1, 2), (1, 2, 2, 1), (2, 1)], ids=str)
def test_runs_are_idempotent_and_order_independent(two_days, order):
    run(two_days, *order)
    assert_both_days_counted_once(two_days)


def test_rerun_drops_records_removed_from_source_files(two_days):
    run(two_days, 1, 2)
    write_feed_file(two_days.landing, "engagement", 1, tag="b")
    write_feed_file(two_days.landing, "campaign", 1)
    run(two_days, 1)
    assert collect_sorted_rows(two_days.current_state()) == [("ann", "c1", 2, day(2))]
    assert collect_sorted_rows(two_days.engagement_report.read()) == [
        (day(2), "welcome", 0.5, 1)
    ]


def test_open_resent_after_60_days_counts_once_even_if_first_file_is_late(store):
    write_feed_file(store.landing, "engagement", 3, opened(), opened(on=3))
    write_feed_file(store.landing, "engagement", 63, opened(on=3))
    daily.run_days(store, [day(1), day(3)], skip_resends=True)
    run(store, 63)
    assert collect_sorted_rows(store.current_state()) == [("ann", "c1", 2, day(3))]
    write_feed_file(store.landing, "engagement", 1, opened())
    restate(store)

    open_counts = collect_sorted_rows(store.activity.read(), "file_date", "open_count")
    assert open_counts == [(day(1), 1), (day(3), 1), (day(63), 0)]
    assert collect_sorted_rows(store.current_state()) == [("ann", "c1", 2, day(3))]
    with pytest.raises(StorageError, match="skips resent opens"):
        daily.run_days(store, [day(64)], skip_resends=False)


def test_run_does_not_read_or_write_inactive_campaign_state(store, monkeypatch):
    for day_num, campaign in ((1, "ended"), (2, "c1"), (3, "c1")):
        write_feed_file(
            store.landing, "campaign", day_num, make_listing(campaign, name=campaign)
        )
        write_feed_file(
            store.landing, "engagement", day_num, opened(campaign=campaign, on=day_num)
        )
    run(store, 1, 2)
    state_backup = {
        path: path.read_bytes()
        for path in get_file_mtimes(store.states.folder_of(day(1)))
    }
    for path in state_backup:
        if path.suffix == ".parquet":
            path.write_bytes(b"made unreadable for the test")

    listed_dirs, original = [], Location.names
    monkeypatch.setattr(
        Location,
        "names",
        lambda loc, *glob: listed_dirs.append(loc) or original(loc, *glob),
    )
    run(store, 3)
    assert listed_dirs.count(store.landing) == 1
    assert collect_sorted_rows(store.engagement_report.read_day(day(3))) == [
        ("c1", 0.5, 1),
        ("ended", 0.25, 2),
    ]
    written_df = store.spark.read.parquet(store.states.folder_of(day(3)).path)
    assert collect_sorted_rows(written_df, "campaign") == [("c1",)]

    for path, content in state_backup.items():
        path.write_bytes(content)
    assert collect_sorted_rows(store.current_state()) == [
        ("ann", "c1", 2, day(3)),
        ("ann", "ended", 1, day(1)),
    ]
    with pytest.raises(StorageError, match="counts resent opens again"):
        daily.run_days(store, [day(4)], skip_resends=True)


def test_loads_files_with_unusual_names_and_encodings(store):
    files = {
        "_engagement_20250301.json": ("", "utf-8"),
        ".engagement_20250301.json": ("\ufeff", "utf-16-le"),
        "engagement_20250301T16:20:30.json": ("", "utf-8"),
        "a_engagement_20250301.json": ("\ufeff", "utf-8"),
        "b_engagement_20250301.json": ("\ufeff", "utf-16-be"),
        "*_engagement_20250301.json": ("", "utf-8"),
    }
    for name, (bom, encoding) in files.items():
        body = to_json_array(opened(f"é{name}"), ensure_ascii=False)
        write_file(store.landing, name, bom + body, encoding)
    write_file(
        store.landing,
        "campaign_20250301.json",
        "\ufeff" + to_json_array(make_listing()),
        "utf-16-le",
    )
    # Synthetic UTF-16 file truncated in the middle of a character.
    Path(store.landing.path, "cut_engagement_20250301.json").write_bytes(
        b"\xff\xfe[\0{"
    )
    run(store, 1)

    assert collect_sorted_rows(store.current_state(), "userId") == [
        (f"é{name}",) for name in sorted(files)
    ]
    assert collect_sorted_rows(store.engagement_report.read_day(day(1))) == [
        ("welcome", 0.25, 1)
    ]
    file_log_df = store.received(ENGAGEMENT_FEED).file_log.read()
    assert collect_sorted_rows(file_log_df, "reason") == [(None,)] * len(files) + [
        ("broken",)
    ]


def crash_while_writing(monkeypatch, table: str, on: int) -> None:
    """Simulate a failed write that leaves an incomplete partition for the given table and day."""
    write_methods = {
        DatedTable: "replace",
        BucketedTable: "replace",
        DatedReport: "publish",
    }
    for writer_cls, method_name in write_methods.items():

        def write(self, date, *args, original=getattr(writer_cls, method_name)):
            original(self, date, *args)
            if self.folder.path.endswith(table) and date == day(on):
                (Path(self.folder_of(date).path) / "_SUCCESS").unlink()
                write_file(self.folder_of(date), "part-half.parquet", "cut off")
                raise ConnectionError("storage went away")

        monkeypatch.setattr(writer_cls, method_name, write)


@pytest.mark.parametrize(
    "table",
    [
        "engagement/contents",
        "daily_activity",
        "campaign_snapshot",
        "user_state",
        "_report",
    ],
)
def test_recovers_from_write_failure_at_any_stage(two_days, monkeypatch, table):
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        crash_while_writing(patch, table, on=1)
        run(two_days, 1)
    assert two_days.current_state().isEmpty()

    run(two_days, 2)
    assert_both_days_counted_once(two_days)


def test_incomplete_run_of_earlier_date_invalidates_later_versions(
    two_days, monkeypatch
):
    run(two_days, 2)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        crash_while_writing(patch, "user_state", on=1)
        run(two_days, 1)
    with pytest.raises(StorageError, match="did not finish"):
        daily.run_on_records(two_days, day(3), events(), listings())

    run(two_days, 1)
    assert_both_days_counted_once(two_days)


def test_day_without_files_produces_empty_reports(store):
    run(store, 1)
    assert read_csv_lines(store.engagement_report.folder_of(day(1))) == [REPORT_HEADER]
    assert store.overview.read_day(day(1)).isEmpty()


def test_quarantines_invalid_files_and_records_with_reason(store):
    # The malformed file contents are synthetic.
    for name, body in {
        "zero": "",
        "none": "[]",
        "cut": '[{"a": 1}, {',
        "lines": "{}\n{}",
    }.items():
        write_file(store.landing, f"{name}_engagement_20250301.json", body)
    write_feed_file(
        store.landing,
        "engagement",
        1,
        opened(),
        opened(None),
        opened(eventTimestamp="noon"),
    )
    write_feed_file(
        store.landing,
        "campaign",
        1,
        make_listing(),
        make_listing(steps=1),
        make_listing(None),
    )
    run(store, 1)

    file_log_df = store.received(ENGAGEMENT_FEED).file_log.read()
    assert {
        name.split("_")[0]: reason
        for name, reason in collect_sorted_rows(file_log_df, "file_name", "reason")
    } == {
        "vendor": None,
        "none": None,
        "zero": "blank",
        "cut": "broken",
        "lines": "lines",
    }
    assert collect_sorted_rows(store.rejected_events.read(), "reason") == [
        ("bad_timestamp",),
        ("null_user",),
    ]
    assert collect_sorted_rows(store.rejected_listings.read(), "reason") == [
        ("null_id",),
        ("repeated_id",),
    ]
    assert store.received(CAMPAIGN_FEED).records().count() == 3
    assert collect_sorted_rows(store.engagement_report.read_day(day(1))) == [
        ("welcome", 0.25, 1)
    ]


@pytest.mark.parametrize(
    "text", ["2025-03-01", "2025031", "20250230", "2025030*", "２０２５０３０１", ""]
)
def test_rejects_malformed_run_date_before_writing(store, text):
    with pytest.raises(ValueError, match="run date"):
        daily.run_daily_job(store.spark, store.root.path, text)
    assert store.root.names() == []


def test_rejects_existing_state_table_without_recorded_run(two_days):
    two_days.states.folder.make_folder()
    with pytest.raises(StorageError, match="not written by a recorded run"):
        run(two_days, 1)


def test_missing_state_success_marker_fails_next_run(two_days):
    run(two_days, 1)
    (Path(two_days.states.folder_of(day(1)).path) / "_SUCCESS").unlink()
    with pytest.raises(StorageError, match="not written to its end"):
        run(two_days, 2)


@pytest.mark.parametrize("expired", [(1,), (2,), (1, 2)], ids=str)
def test_rebuilds_expired_versions_from_daily_activity(two_days, tmp_path, expired):
    daily.run_daily_job(two_days.spark, two_days.root.path, "20250301", "20250302")
    for day_num in expired:
        Path(two_days.states.folder_of(day(day_num)).path).rename(
            tmp_path / f"expired-{day_num}"
        )
    assert_both_days_counted_once(two_days)

    run(two_days, 2)
    assert_both_days_counted_once(two_days)


def test_late_file_restates_only_from_its_date_onward(two_days):
    daily.run_days(two_days, [day(1), day(2), day(3)])
    mtimes_before = get_file_mtimes(two_days.states.folder_of(day(1)))
    late_body = to_json_array(opened(on=2), opened("cy", on=2))
    write_file(two_days.landing, "account12345678_engagement_20250302.json", late_body)
    write_feed_file(two_days.landing, "engagement", 4, opened(on=4))

    assert find_days_with_late_files(two_days) == [day(2)]
    assert collect_sorted_rows(restate(two_days)) == [
        (day(1), "c1", 2, 5, 2, 5),
        (day(2), "c1", 2, 6, 3, 7),
        (day(3), "c1", 2, 6, 3, 7),
    ]
    assert get_file_mtimes(two_days.states.folder_of(day(1))) == mtimes_before
    assert collect_sorted_rows(two_days.engagement_report.read_day(day(3))) == [
        ("welcome", 0.58, 1)
    ]
    assert find_days_with_late_files(two_days) == []


def test_runs_continue_from_imported_history(two_days):
    import_history(
        two_days,
        day(1),
        state=states(("bob", "c1", 4, day(0)), (None, "c1", 1, day(0))),
        snapshots=snapshots(make_snapshot(on=0), make_snapshot(None, on=0)),
        events=events(opened(on=0), opened(on=0, filed=1), opened(None), opened(on=2)),
    )
    run(two_days, 2)

    assert collect_sorted_rows(two_days.engagement_report.read_day(day(2))) == [
        ("welcome", 0.75, 1)
    ]
    quarantine_tables = (
        two_days.rejected_states,
        two_days.rejected_snapshots,
        two_days.rejected_events,
    )
    assert [table.read().count() for table in quarantine_tables] == [1, 1, 1]
    with pytest.raises(StorageError, match="already counts"):
        run(two_days, 1)
    with pytest.raises(StorageError, match="in use"):
        import_history(two_days, day(1))


def test_republish_writes_one_sorted_report_per_date(folder):
    events_df = events(opened(on=2), opened("bob", "c2", on=2, filed=3))
    listings_df = listings(
        make_listing(on=1), make_listing(on=2), make_listing("c2", 2, on=2, name="zest")
    )
    republish_reports(events_df, listings_df, folder)
    assert [
        read_csv_lines(folder / f"report_date={day(day_num)}") for day_num in (1, 2, 3)
    ] == [
        [
            REPORT_HEADER.replace("campaign_name", "campaign_id,campaign_name,users"),
            *lines,
        ]
        for lines in (
            [],
            ["c1,welcome,1,0.25,1"],
            ["c2,zest,1,0.5,1", "c1,welcome,1,0.25,2"],
        )
    ]
