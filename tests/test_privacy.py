"""Tests for export, erasure, redaction and expiry. All users and files, even malformed ones, are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dripmeter.plans import daily
from dripmeter.plans.backfill import backfill_store, import_history
from dripmeter.plans.erasure import erase_users
from dripmeter.plans.event_log import EventLog
from dripmeter.plans.export import export_users
from dripmeter.plans.redaction import redact_files
from dripmeter.plans.store import Store
from dripmeter.schemas import ENGAGEMENT_FEED, TEXT, build_schema
from dripmeter.sources.filesystem import StorageError
from dripmeter.sources.scratch import discard, create_scratch_folder
from tests.support.compare import collect_sorted_rows
from tests.support.files import get_file_mtimes, write_feed_file, write_file
from tests.support.rows import (
    day,
    events,
    create_df,
    make_listing,
    listings,
    opened,
    make_snapshot,
    snapshots,
    states,
)


def users(*user_ids: str | None):
    return create_df(build_schema(userId=TEXT), [(user_id,) for user_id in user_ids])


def read_stored_user_ids(store: Store) -> set[str | None]:
    tables = (
        pq.ParquetFile(path).read() for path in Path(store.root.path).rglob("*.parquet")
    )
    return {
        user_id for table in tables for user_id in table.to_pydict().get("userId", [])
    }


def test_export_writes_one_valid_document_per_user_with_only_their_rows(folder):
    events_df = events(
        opened(), opened(), opened("Ann"), opened(""), opened("bob"), opened(None)
    )
    tables = {"events": events_df.withColumnRenamed("file_date", "record_date")}
    export_users(users("ann", "ann", "", None), tables, folder / "export")
    documents = [
        json.loads(path.read_text()) for path in Path(folder.path).rglob("part-*")
    ]
    assert sorted([row["userId"] for row in rows] for rows in documents) == [
        [""],
        ["ann", "ann"],
    ]


def test_erased_user_is_removed_everywhere_and_not_reingested(folder):
    def write_landing_files(store: Store) -> None:
        for day_number in (1, 2):
            write_feed_file(store.landing, "campaign", day_number, make_listing())
            write_feed_file(
                store.landing,
                "engagement",
                day_number,
                opened(on=day_number),
                opened(None),
                opened(on=1),
            )
            invalid_event = opened("bob", eventTimestamp="noon")
            write_feed_file(
                store.landing,
                "engagement",
                day_number,
                opened("bob", on=day_number),
                invalid_event,
                tag="bob",
            )

    source_store = Store(folder / "old")
    initial_state_df = states(("bob", "c1", 3, day(0)), ("cy", "c1", 3, day(0)))
    snapshots_df = snapshots(make_snapshot(on=0))
    import_history(
        source_store,
        day(0),
        state=initial_state_df,
        snapshots=snapshots_df,
        skip_resends=True,
    )
    write_landing_files(source_store)
    daily.run_days(source_store, [day(1)])
    assert collect_sorted_rows(source_store.engagement_report.read()) == [
        (day(1), "welcome", 0.67, 1)
    ]

    mtimes_before = get_file_mtimes(source_store.root)
    erased_store = erase_users(source_store, users("bob", None), folder / "clean")
    erased_store = erase_users(erased_store, users("nobody"), folder / "again")
    assert get_file_mtimes(source_store.root) == mtimes_before
    assert collect_sorted_rows(erased_store.engagement_report.read()) == [
        (day(1), "welcome", 0.5, 1)
    ]
    assert read_stored_user_ids(erased_store) == {"ann", "cy", None}

    write_landing_files(erased_store)
    daily.run_days(erased_store, [day(2)])
    daily.run_days(erased_store, [day(1)])
    assert read_stored_user_ids(erased_store) == {"ann", "cy", None}
    assert collect_sorted_rows(erased_store.current_state()) == [
        ("ann", "c1", 2, day(2)),
        ("cy", "c1", 3, day(0)),
    ]
    assert (
        erased_store.received(ENGAGEMENT_FEED)
        .file_log.read()
        .where("reason IS NOT NULL")
        .isEmpty()
    )
    with pytest.raises(StorageError, match="in use"):
        erase_users(source_store, users("bob"), erased_store.root)


def test_erasure_stores_unchanged_state_once_and_keeps_every_date_readable(
    folder, tmp_path
):
    events_df = events(
        opened("bob"),
        opened("cy"),
        opened("dee", "c2"),
        *[opened(on=day_number) for day_number in (1, 2, 3)],
    )
    source_store = Store(folder / "old")
    listings_df = listings(make_listing())
    backfill_store(source_store, events_df, listings_df)
    erased_store = erase_users(source_store, users("bob"), folder / "clean")

    files = Path(erased_store.states.folder.path).rglob("*.parquet")
    assert sum(pq.read_metadata(path).num_rows for path in files) == 5
    unchanged_rows = [("cy", "c1", 1, day(1)), ("dee", "c2", 1, day(1))]
    for day_number in (1, 2, 3):
        assert collect_sorted_rows(erased_store.states.read(day(day_number))) == [
            ("ann", "c1", day_number, day(day_number)),
            *unchanged_rows,
        ]

    daily.run_on_records(
        erased_store, day(2), events(opened(on=2), opened(on=2, second=1)), listings_df
    )
    assert collect_sorted_rows(erased_store.states.read(day(1))) == [
        ("ann", "c1", 1, day(1)),
        *unchanged_rows,
    ]
    assert collect_sorted_rows(erased_store.states.read(day(3))) == [
        ("ann", "c1", 4, day(3)),
        *unchanged_rows,
    ]

    Path(erased_store.states.folder.path, "history").rename(tmp_path / "expired")
    assert collect_sorted_rows(erased_store.current_state()) == [
        ("ann", "c1", 4, day(3)),
        *unchanged_rows,
    ]


def test_redaction_removes_matching_records_and_preserves_all_other_bytes(folder):
    retained_record = '{"userId": 7, "n": 1.50, "x": {"userId": "bob"}, "é": "}"}'
    bob_record = '{"userId": "bob"}'
    files = {
        "array": (
            f'[\n {bob_record},\n {retained_record},\n {{"user_id": "b\\u006fb"}}\n]\n',
            f"[\n {retained_record}\n]\n",
        ),
        "_all": (f"[{bob_record}, {bob_record}]", "[]"),
        "lines": (
            f"{retained_record}\r\n{bob_record}\r\n\n{bob_record[:-1]}",
            f"{retained_record}\r\n\n{bob_record[:-1]}",
        ),
        "twice": ('[{"userId": "bob", "userId": "ann"}]',) * 2,
        "broken": (f"[{bob_record}",) * 2,
    }
    for name, (body, _) in files.items():
        write_file(folder, name, body)
    write_file(folder, "wide", f"\ufeff[{bob_record}, {retained_record}]", "utf-16-be")

    assert collect_sorted_rows(redact_files(folder, users("bob", "7", None))) == [
        ("_all", "array", 2, 0, False),
        ("array", "array", 2, 1, False),
        ("broken", "broken", 0, 0, True),
        ("lines", "lines", 1, 1, True),
        ("twice", "array", 0, 1, False),
        ("wide", "array", 1, 1, False),
    ]
    expected = {name: body.encode() for name, (_, body) in files.items()}
    expected["wide"] = f"\ufeff[{retained_record}]".encode("utf-16-be")
    first_run_mtimes = get_file_mtimes(folder)
    assert {path.name: path.read_bytes() for path in first_run_mtimes} == expected
    redact_files(folder, users("bob"))
    assert get_file_mtimes(folder) == first_run_mtimes


def test_expiry_preserves_state_even_when_interrupted(spark):
    event_log = EventLog(create_scratch_folder(spark, "event-log"))
    event_log.start_with(states(("ann", "c1", 5, day(0))))
    event_log.store(events(opened(on=1), opened(on=2), opened(on=3), opened(on=33)))
    expected = [("ann", "c1", 9, day(33))]

    discard(event_log.expire()[0])
    assert collect_sorted_rows(event_log.baseline()) == [("ann", "c1", 7, day(2))]
    assert collect_sorted_rows(event_log.state()) == expected
    for expired_folder in event_log.expire():
        discard(expired_folder)
    assert (collect_sorted_rows(event_log.state()), event_log.events.days()) == (
        expected,
        [day(3), day(33)],
    )
    with pytest.raises(StorageError, match="has expired"):
        event_log.store(events(opened(on=2)))
