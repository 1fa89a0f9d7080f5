"""Tests for flattening campaign listings and maintaining campaign history."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from dripmeter.operators import campaigns
from dripmeter.operators.quality import rejected_listings
from dripmeter.plans.campaign_history import ChangeHistory, DailyHistory
from dripmeter.sources.filesystem import StorageError
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.files import get_file_mtimes
from tests.support.rows import day, make_listing, listings, make_snapshot, snapshots


def test_flattens_listing_into_overview_row(spark):
    flat_df = campaigns.flatten_listings(listings(make_listing(steps=5)))
    assert flat_df.first().asDict() == {
        "campaign_id": "c1",
        "campaign_name": "welcome",
        "number_of_steps": 5,
        "start_date": date(2025, 3, 1),
        "end_date": date(2025, 3, 31),
    }


def test_distinguishes_empty_steps_from_null_steps(spark):
    flat_df = campaigns.flatten_listings(
        listings(make_listing(steps=None), make_listing(steps=0))
    )
    assert collect_sorted_rows(flat_df, "number_of_steps") == [(None,), (0,)]


@pytest.mark.parametrize(
    ("schedule", "dates"),
    [
        (None, (None, None)),
        (["2025-03-02"], (day(2), None)),
        (["2025-3-2", "2025-03-04"], (None, day(4))),
        (["2025-02-30", "2025-03-04T00:00:00"], (None, None)),
    ],
)
def test_unparseable_schedule_entry_is_null(spark, schedule, dates):
    flat_df = campaigns.flatten_listings(listings(make_listing(schedule=schedule)))
    assert collect_sorted_rows(flat_df, "start_date", "end_date") == [dates]


def test_deduplicates_same_day_listings_by_highest_step_count(spark):
    listings_df = listings(
        make_listing(steps=3, name="z"),
        make_listing(steps=4, name="a"),
        make_listing(None),
    )
    assert collect_sorted_rows(campaigns.daily_snapshots(listings_df)) == [
        make_snapshot(steps=4, name="a")
    ]


def test_creates_new_version_only_on_change(spark):
    steps_by_day = {1: 3, 4: 3, 5: 4, 6: 3}
    snapshots_df = snapshots(
        *[
            make_snapshot(steps=steps, on=day_num)
            for day_num, steps in steps_by_day.items()
        ]
    )
    versions_df = campaigns.snapshots_to_versions(snapshots_df)
    assert collect_sorted_rows(
        versions_df, "valid_from", "valid_to", "number_of_steps"
    ) == [
        (day(1), day(5), 3),
        (day(5), day(6), 4),
        (day(6), None, 3),
    ]


def test_change_history_is_incremental_and_idempotent(awkward, folder):
    snapshots_df = campaigns.daily_snapshots(awkward.listings)
    history = ChangeHistory(folder)
    for end_day in (10, 11, 11, 45):
        history.extend(
            snapshots_df.where(snapshots_df["snapshot_date"] <= day(end_day))
        )
    assert_same_rows(history.read(), campaigns.snapshots_to_versions(snapshots_df))


def test_change_history_accepts_new_snapshots_and_rejects_conflicting_late_data(folder):
    history = ChangeHistory(folder)
    history.extend(snapshots(make_snapshot(on=1), make_snapshot(on=3)))
    with pytest.raises(StorageError, match="came late"):
        history.extend(snapshots(make_snapshot(on=2, steps=9)))
    history.extend(snapshots(make_snapshot(on=2), make_snapshot(on=4, steps=5)))
    assert collect_sorted_rows(history.read(), "valid_from", "number_of_steps") == [
        (day(1), 4),
        (day(4), 5),
    ]


def test_rejecting_null_id_listings_preserves_partitioning(spark):
    null_id_df = listings(*[make_listing(None)] * 40).repartition(4)
    assert (
        rejected_listings(null_id_df).groupBy(F.spark_partition_id()).count().count()
        == 4
    )


def test_adding_date_overwrites_only_that_partition(folder):
    history = DailyHistory(folder)
    history.add(
        snapshots(
            make_snapshot(on=2), make_snapshot(on=1, steps=9), make_snapshot(None, on=2)
        )
    )
    mtimes_before = get_file_mtimes(history.snapshots.folder_of(day(2)))
    history.add(snapshots(make_snapshot(on=1)))

    assert collect_sorted_rows(history.read()) == [
        make_snapshot(on=1),
        make_snapshot(on=2),
    ]
    assert get_file_mtimes(history.snapshots.folder_of(day(2))) == mtimes_before
    assert collect_sorted_rows(history.rejected.read(), "reason", "snapshot_date") == [
        ("null_id", day(2))
    ]
