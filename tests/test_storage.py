"""Tests for tables, reports and jobs that mainly persist data."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from dripmeter.operators.campaigns import build_campaign_catalog
from dripmeter.operators.state import add_activity
from dripmeter.plans import screening
from dripmeter.plans.archive import StateArchive
from dripmeter.plans.ingest import ingest_folder
from dripmeter.plans.ledger import EventLedger
from dripmeter.plans.state_table import StateTable
from dripmeter.plans.store import ReceivedFeed
from dripmeter.schemas import (
    ARCHIVED_FILES,
    ENGAGEMENT_FEED,
    INT,
    LONG,
    TEXT,
    USER_STATE,
    build_schema,
)
from dripmeter.sources import scratch
from dripmeter.sources.csv_reports import read_csv, write_csv
from dripmeter.sources.filesystem import Location, StorageError
from dripmeter.sources.journal import RunJournal
from dripmeter.sources.landing import read_files, restore_files
from dripmeter.sources.shelves import RollingBucketedTable
from dripmeter.sources.tables import BatchLog, RollingTable, TwoStageTable, empty
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.files import write_feed_file, write_file
from tests.support.rows import (
    day,
    events,
    create_df,
    make_timestamp,
    opened,
    make_snapshot,
    snapshots,
    states,
)

ID_SCHEMA = build_schema(id=LONG)
WRITE_ERRORS = (PySparkException, Py4JJavaError)


def inject_write_failure(df):
    return df.where(F.raise_error(F.lit("the write fails")).isNull())


def archived(*files: tuple[str, str]):
    return create_df(
        ARCHIVED_FILES, [(name, make_timestamp(1), body) for name, body in files]
    )


def test_csv_round_trip_preserves_nulls_and_special_characters(folder):
    names = [None, "", " ", " a ", "a,b", '"', '""', "\\", '\\"']
    names += ["a\nb", "a\r\nb", "\r", "#", "null", "é"]
    schema = build_schema(name=TEXT, place=INT)
    rows = [(name, position) for position, name in enumerate(names)]
    write_csv(create_df(schema, rows), folder / "report", ["place"])
    assert [tuple(row) for row in read_csv(schema, folder / "report").collect()] == rows


def test_rolling_table_retains_three_versions_and_skips_duplicate_version(
    spark, folder
):
    table = RollingTable(folder, ID_SCHEMA)
    for version in (0, 1, 2, 5):
        assert table.advance(version, lambda df: df.union(spark.range(1)))
    assert not table.advance(5, lambda df: df.union(spark.range(1)))
    assert (table.version(), table.read().count(), len(folder.names())) == (5, 4, 3)


def test_failed_two_stage_write_leaves_every_row_in_exactly_one_table(spark, folder):
    table = TwoStageTable(
        RollingTable(folder / "new", ID_SCHEMA), BatchLog(folder / "old", ID_SCHEMA)
    )
    table.advance(0, lambda _: (spark.range(0), spark.range(4)))
    with pytest.raises(WRITE_ERRORS):
        table.advance(1, lambda df: (df.where("id < 3"), inject_write_failure(df)))
    assert (table.settled().count(), table.pending().count()) == (0, 4)
    with pytest.raises(WRITE_ERRORS):
        table.advance(1, lambda df: (inject_write_failure(df), df.where("id >= 3")))
    assert (table.settled().count(), table.pending().count()) == (0, 4)

    table.advance(1, lambda df: (df.where("id < 3"), df.where("id >= 3")))
    assert (table.settled().count(), table.pending().count()) == (3, 1)


def test_scratch_folders_are_under_scratch_root_and_other_paths_cannot_be_discarded(
    spark,
):
    retained_folder = scratch.create_scratch_folder(spark, "kept")
    with scratch.temporary_folder(spark, "brief") as temp_folder:
        assert temp_folder.path.startswith(scratch.get_scratch_root(spark).path)
        (temp_folder / "file").touch()
    assert retained_folder.exists() and not temp_folder.exists()
    for untracked_folder in (
        scratch.get_scratch_root(spark),
        retained_folder / "..",
        temp_folder,
    ):
        with pytest.raises(StorageError, match="not made by this run"):
            scratch.discard(untracked_folder)


def test_rolling_bucketed_table_reuses_folders_and_applies_each_batch_once(folder):
    table = RollingBucketedTable(folder, USER_STATE)
    all_users_df = states(*[(f"u{i}", f"c{i % 9}", 1, day(1)) for i in range(90)])
    active_df = all_users_df.where("campaign <> 'c0'")
    for batch_id, batch_df in [
        (0, all_users_df),
        (1, active_df),
        (1, active_df),
        (2, active_df),
        (3, active_df),
        (4, states()),
    ]:
        table.advance(
            batch_id,
            table.table.shelves_of(batch_df),
            lambda state_df: add_activity(state_df, batch_df),
        )
    assert collect_sorted_rows(table.read().groupBy("open_count").count()) == [
        (1, 10),
        (4, 80),
    ]
    assert len(folder.names("slot=*")) == 3


def test_scratch_root_requires_checkpoint_dir_on_a_cluster():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.get_scratch_root(
            make_cluster_session({"spark.checkpoint.dir": "/shared"})
        ).path
        == "/shared"
    )
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(make_cluster_session({}))


@pytest.mark.parametrize("only_hadoop", [False, True])
def test_restore_preserves_file_names_and_contents(spark, folder, only_hadoop):
    files = [
        ("_a.json", "_"),
        ("a +%20 [1].json", "é\r\n"),
        ("a +%20.json", "+"),
        ("b.json", ""),
    ]
    if only_hadoop:
        mount_key = "fs.viewfs.mounttable.restored.link./files"
        spark._jsc.hadoopConfiguration().set(mount_key, folder.uri())
        folder = Location(spark, "viewfs://restored/files")
    landing = folder / "in put"
    restore_files(archived(*files), landing)
    assert collect_sorted_rows(read_files(landing).names) == [
        (name,) for name, _ in files
    ]
    assert (
        collect_sorted_rows(read_files(landing).bodies, "file_name", "body")
        == files[:-1]
    )


def test_restore_rejects_path_traversal(folder):
    with pytest.raises(WRITE_ERRORS, match="not the name of a file"):
        restore_files(archived(("../outside.json", "[]")), folder / "landing")
    assert not (Path(folder.path) / "outside.json").exists()


def test_reingesting_a_folder_overwrites_its_date_partitions(folder):
    landing = folder / "landing"
    received = ReceivedFeed(folder / "received", ENGAGEMENT_FEED)
    write_feed_file(landing, "engagement", 1, opened(), opened())
    write_feed_file(landing, "engagement", 2, opened(on=2))
    write_file(landing, "engagement_20250301.json.tmp", "[{}]")
    write_file(landing, "engagement_20251301.json", "[{}]")
    ingest_folder(landing, received)
    write_feed_file(landing, "engagement", 2)
    ingest_folder(landing, received)

    assert collect_sorted_rows(received.records(), "file_date") == [
        (day(1),),
        (day(1),),
    ]
    assert collect_sorted_rows(
        received.file_log.read(), "file_date", "records", "reason"
    ) == [
        (None, 0, "undated_name"),
        (day(1), 0, "unexpected_name"),
        (day(1), 2, None),
        (day(2), 0, None),
    ]


def test_quality_split_accounts_for_every_row(awkward, folder):
    events_split = screening.split_events_by_quality(awkward.events, folder / "events")
    assert_same_rows(events_split.together().drop("verdict"), awkward.events)
    assert_same_rows(events_split.accepted, events_split.accepted.distinct())

    listings_split = screening.split_listings_by_quality(
        awkward.listings, folder / "listings"
    )
    keys_df = awkward.listings.select("id", "file_date").dropna().distinct()
    assert_same_rows(listings_split.accepted.select("id", "file_date"), keys_df)
    assert listings_split.together().count() == awkward.listings.count()


def test_quality_split_does_not_overwrite_existing_folder(folder):
    write_file(folder, "precious.txt", "kept")
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        screening.split_events_by_quality(events(opened()), folder)
    assert folder.names() == ["precious.txt"]


def test_corrupt_line_is_quarantined_as_text_without_affecting_valid_lines(folder):
    # The truncated line is synthetic test data.
    body = '{"userId": "ann"}\n{"userId": "b\n\n{"userId": "cy"}'
    lines_split = screening.split_json_lines_by_quality(
        archived(("lines.json", body)), folder / "lines"
    )
    assert collect_sorted_rows(lines_split.accepted, "line_number", "userId") == [
        (1, "ann"),
        (4, "cy"),
    ]
    assert collect_sorted_rows(lines_split.rejected, "line_number", "corrupt_text") == [
        (2, '{"userId": "b')
    ]


def test_ledger_deduplicates_events_regardless_of_arrival_delay(folder):
    ledger = EventLedger(folder / "ledger")
    ledger.admit(events(opened(), opened(None, eventTimestamp=None)))
    later_batch_df = events(
        opened(filed=900), opened(None, eventTimestamp=None, filed=900), opened(on=900)
    )
    ledger.admit(later_batch_df)
    ledger.admit(later_batch_df)
    assert collect_sorted_rows(ledger.read(), "userId", "first_file_date") == [
        (None, day(1)),
        ("ann", day(1)),
        ("ann", day(900)),
    ]


def test_state_is_readable_after_failed_merge_and_retries_are_idempotent(folder):
    table = StateTable(folder)
    table.start_with(states(("ann", "c1", 1, day(1)), ("ann", None, 1, day(1))))
    events_df = events(opened(on=2), opened(None))
    with pytest.raises(WRITE_ERRORS):
        table.merge(inject_write_failure(events_df), load=1)
    assert collect_sorted_rows(table.read()) == [("ann", "c1", 1, day(1))]

    table.merge(events_df, load=1)
    table.merge(events_df, load=1)
    assert collect_sorted_rows(table.read()) == [("ann", "c1", 2, day(2))]
    assert (
        table.rejected_states.read().count()
        == table.rejected_events.read().count()
        == 1
    )


def test_state_archiving_is_idempotent(folder):
    archive = StateArchive(folder)
    archive.start_with(
        states(
            *[
                ("ann", campaign, 1, day(1))
                for campaign in ("gone", "recent", "unknown")
            ]
        )
    )
    catalog_df = build_campaign_catalog(
        snapshots(make_snapshot("gone", on=9), make_snapshot("recent", on=10))
    )
    for _ in range(2):
        archive.retire(catalog_df, day(40))
        assert collect_sorted_rows(archive.archived(), "campaign") == [("gone",)]
        assert collect_sorted_rows(archive.active(), "campaign") == [
            ("recent",),
            ("unknown",),
        ]


def test_journal_lists_its_folder_once_per_lookup(folder, monkeypatch):
    journal = RunJournal(folder)
    journal.open_on(day(1))
    assert journal.last_settled_day() == day(1)
    journal.start(day(2), day(3), day(5))
    journal.finish()
    journal.start(day(3))

    list_calls, original_names = [], Location.names
    monkeypatch.setattr(
        Location,
        "names",
        lambda location: list_calls.append(location) or original_names(location),
    )
    assert journal.last_settled_day() == day(2)
    assert journal.outdated_days() == [day(3), day(5)]
    assert journal.skipped_days() == [day(4)]
    assert len(list_calls) == 3


def test_empty_tables_with_same_schema_join_without_ambiguous_columns(folder):
    left_df = empty(folder, ID_SCHEMA)
    right_df = empty(folder, ID_SCHEMA)
    assert (
        left_df.join(right_df, left_df["id"] < right_df["id"], "full")
        .select(right_df["id"])
        .isEmpty()
    )
