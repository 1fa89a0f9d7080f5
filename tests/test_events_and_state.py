"""Tests for cleaning events and aggregating them into user state."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from dripmeter.functions.actions import DELIVERED
from dripmeter.functions.times import parse_timestamp, epoch_seconds_to_timestamp
from dripmeter.operators import state
from dripmeter.operators.events import (
    filter_invalid_events,
    deduplicate_events,
    drop_failures,
    filter_valid_events,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.rows import (
    day,
    delivered,
    make_event,
    events,
    failed,
    opened,
    states,
)


def test_deduplicates_within_but_not_across_file_dates(spark):
    events_df = events(opened(), opened(), opened(filed=2))
    assert collect_sorted_rows(deduplicate_events(events_df), "file_date") == [
        (day(1),),
        (day(2),),
    ]
    assert deduplicate_events(events_df.drop("file_date")).count() == 1


def test_drop_failures_removes_only_exact_matches_and_null_actions(spark):
    events_df = events(
        delivered(), failed(), make_event(None), make_event("delivery_failed")
    )
    assert collect_sorted_rows(drop_failures(events_df), "action") == [
        (DELIVERED,),
        ("delivery_failed",),
    ]


def test_parses_timestamps_without_timezone_conversion(spark):
    expected_by_text = {
        "2025-03-09T02:30:00.1234567": datetime(2025, 3, 9, 2, 30, 0, 123456),
        "2025-03-04T23:30:00-05:00": datetime(2025, 3, 4, 23, 30),
        "1969-12-31T23:59:59.Z": datetime(1969, 12, 31, 23, 59, 59),
    }
    valid_df = filter_valid_events(
        events(*[opened(eventTimestamp=text) for text in expected_by_text])
    )
    parsed_df = valid_df.select(
        parse_timestamp(F.col("eventTimestamp")),
        epoch_seconds_to_timestamp(F.col("second")),
        "event_date",
    )
    assert_same_rows(
        parsed_df,
        [
            (ts, ts.replace(microsecond=0), ts.date())
            for ts in expected_by_text.values()
        ],
    )


@pytest.mark.parametrize(
    ("row", "reason"),
    [
        (make_event(None, None, None), "null_user"),
        (make_event(None, campaign=None), "null_campaign"),
        (make_event(None, eventTimestamp=None), "null_action"),
        (opened(eventTimestamp=None), "bad_timestamp"),
        (opened(eventTimestamp="2025-02-29T10:00:00"), "bad_timestamp"),
    ],
)
def test_rejects_invalid_event_with_reason(spark, row, reason):
    assert collect_sorted_rows(
        filter_invalid_events(events(row, opened())), "reason"
    ) == [(reason,)]
    assert filter_valid_events(events(row)).isEmpty()


def test_opens_are_counted_per_user_and_campaign(spark):
    events_df = events(
        opened(), opened(on=2), opened(campaign="c2"), opened("bob"), opened("bob")
    )
    assert collect_sorted_rows(state.aggregate_deduplicated_activity(events_df)) == [
        ("ann", "c1", 2, day(2)),
        ("ann", "c2", 1, day(1)),
        ("bob", "c1", 1, day(1)),
    ]


def test_user_without_opens_has_zero_open_count(spark):
    assert collect_sorted_rows(
        state.aggregate_deduplicated_activity(events(delivered()))
    ) == [("ann", "c1", 0, day(1))]


def test_all_actions_except_failures_update_last_event_date(spark):
    events_df = events(
        delivered(on=3), failed(on=9), opened(on=2), make_event("CLICKED", "bob", on=4)
    )
    assert collect_sorted_rows(
        state.aggregate_deduplicated_activity(events_df), "last_event_date"
    ) == [(day(3),), (day(4),)]


def test_resent_open_is_double_counted_only_in_as_received_activity(spark):
    events_df = events(opened(), opened(filed=5))
    assert collect_sorted_rows(
        state.aggregate_activity_as_received(events_df), "open_count"
    ) == [(2,)]
    assert collect_sorted_rows(
        state.aggregate_deduplicated_activity(events_df), "open_count"
    ) == [(1,)]
    assert collect_sorted_rows(state.find_double_counted_opens(events_df)) == [
        ("ann", "c1", 2, 1, day(5))
    ]


def test_merge_inserts_new_users_and_keeps_inactive_users(spark):
    existing_row = ("ann", "c1", 1, day(1))
    new_row = ("bob", "c1", 2, day(2))
    assert collect_sorted_rows(
        state.merge_state(states(existing_row), states(new_row))
    ) == [existing_row, new_row]


@pytest.mark.parametrize(
    ("activity_on", "expected_on"), [(6, 6), (2, 5)], ids=["newer", "late"]
)
def test_merge_sums_opens_and_keeps_latest_event_date(spark, activity_on, expected_on):
    activity_df = states(("ann", "c1", 2, day(activity_on)))
    merged_df = state.merge_state(states(("ann", "c1", 1, day(5))), activity_df)
    assert collect_sorted_rows(merged_df) == [("ann", "c1", 3, day(expected_on))]


def test_merge_handles_duplicate_keys_and_nulls_in_state(spark):
    corrupt_df = states(
        ("ann", "c1", 1, None), ("ann", "c1", 2, None), (None, "c1", 5, day(1))
    )
    assert collect_sorted_rows(state.merge_state(corrupt_df, states())) == [
        ("ann", "c1", 3, date(1900, 1, 1))
    ]
    assert collect_sorted_rows(
        state.find_null_key_states(corrupt_df), "open_count", "reason"
    ) == [(5, "null_user")]


def test_merge_is_order_independent(awkward):
    is_early = F.col("file_date") <= day(22)
    early_df = state.aggregate_activity_as_received(awkward.events.where(is_early))
    late_df = state.aggregate_activity_as_received(awkward.events.where(~is_early))
    assert_same_rows(
        state.merge_state(state.merge_state(awkward.carried_state, late_df), early_df),
        state.merge_state(awkward.carried_state, state.daily_activity(awkward.events)),
    )


@pytest.mark.parametrize("on", [1, 12, 30])
def test_versions_reconstruct_state_as_of_any_date(awkward, on):
    versions_df = state.state_versions(state.daily_activity(awkward.events))
    events_as_of_df = awkward.events.where(F.col("file_date") <= day(on))
    assert_same_rows(
        state.state_on(versions_df, day(on)),
        state.aggregate_activity_as_received(events_as_of_df),
    )
