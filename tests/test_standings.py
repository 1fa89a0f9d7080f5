"""Tests for campaign rank intervals, completion change decomposition and progress over time."""

import pytest

from dripmeter.operators import progress, standings
from dripmeter.operators.completion import join_snapshots, with_completion
from dripmeter.queries.completion import rank_confidence
from dripmeter.queries.daily_runs import campaign_engagement_report
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.rows import (
    day,
    delivered,
    events,
    make_listing,
    listings,
    opened,
    make_snapshot,
    snapshots,
    states,
)

CONTRIBUTION_COLUMNS = ["from_new_users", "from_lost_users", "from_opens", "from_steps"]


def completions(*state_rows: tuple):
    """Compute completion per state row. Every campaign has four steps on day 1; c1 has eight on day 2."""
    snapshots_df = snapshots(
        *map(make_snapshot, ["c1", "c2", "c3"]), make_snapshot(steps=8, on=2)
    )
    return with_completion(join_snapshots(states(*state_rows), snapshots_df))


def test_rank_interval_is_wider_for_one_user_than_for_many(spark):
    large_campaign_rows = [
        (f"u{i}", campaign, opens[i % 4], day(1))
        for campaign, opens in {"c1": (0, 4, 4, 2), "c2": (0, 0, 4, 2)}.items()
        for i in range(400)
    ]
    intervals_df = standings.compute_rank_intervals(
        completions(*large_campaign_rows, ("ann", "c3", 3, day(1)))
    )
    assert collect_sorted_rows(
        intervals_df, "campaign_id", "best_place", "worst_place"
    ) == [
        ("c1", 1, 2),
        ("c2", 2, 3),
        ("c3", 1, 3),
    ]


def test_rank_intervals_match_report_ranks_with_ties_renames_and_zero_steps(spark):
    renamed_snapshot = make_snapshot("c2", on=2, name="renamed")
    snapshots_df = snapshots(
        make_snapshot("c1"),
        make_snapshot("c2"),
        renamed_snapshot,
        make_snapshot("c3", steps=0),
    )
    groups = [("c1", 4, 1), ("c2", 4, 1), ("c2", 1, 2), ("c3", 1, 1)]
    state_df = states(
        *[
            (user, campaign, opens, day(day_number))
            for campaign, opens, day_number in groups
            for user in "abc"
        ]
    )
    intervals_df = standings.compute_rank_intervals(
        with_completion(join_snapshots(state_df, snapshots_df))
    )
    assert collect_sorted_rows(
        intervals_df,
        "campaign_id",
        "campaign_name",
        "rank",
        "best_place",
        "worst_place",
    ) == [
        ("c1", "welcome", 1, 1, 1),
        ("c2", "renamed", 2, 2, 2),
        ("c2", "welcome", 1, 1, 1),
        ("c3", "welcome", 3, 3, 3),
    ]


def test_every_report_rank_is_within_its_interval(spark, small_dir):
    intervals_df = rank_confidence(spark, small_dir).where(
        "rank BETWEEN best_place AND worst_place"
    )
    report_df = campaign_engagement_report(spark, small_dir)
    assert collect_sorted_rows(
        intervals_df, "campaign_name", "rank"
    ) == collect_sorted_rows(report_df, "campaign_name", "rank")


@pytest.mark.parametrize(
    ("others_after", "parts"),
    [
        ([("bob", "c1", 4, day(1)), ("cy", "c1", 0, day(1))], (-0.25, 0.0, 0.0, 0.0)),
        ([("bob", "c1", 4, day(9))], (0.0, -0.25, 0.0, 0.0)),
        ([("bob", "c1", 5, day(1))], (0.0, 0.0, 0.125, 0.0)),
        ([("bob", "c1", 6, day(2))], (0.0, 0.0, 0.125, -0.25)),
    ],
    ids=["newcomer", "no snapshot", "another open", "more steps"],
)
def test_completion_change_is_decomposed_into_contributions(spark, others_after, parts):
    unchanged_row = ("ann", "c1", 2, day(1))
    before_df = completions(unchanged_row, ("bob", "c1", 4, day(1)))
    (change,) = standings.decompose_completion_change(
        before_df, completions(unchanged_row, *others_after)
    ).collect()
    assert tuple(change[name] for name in CONTRIBUTION_COLUMNS) == pytest.approx(parts)
    assert change.mean_completion - change.mean_before == pytest.approx(sum(parts))


def test_recently_started_users_do_not_lower_completion_rate(spark):
    events_df = events(
        delivered(), opened(on=6), delivered("bob"), delivered("cy", on=9)
    )
    curve_df = progress.compute_completion_curves(
        events_df, listings(make_listing(steps=1)), states()
    )
    assert_same_rows(curve_df, [("c1", 5, 2, 1, 0.5)])


def test_completion_curve_excludes_users_who_started_before_the_event_log(spark):
    events_df = events(opened(), delivered("bob"))
    initial_state_df = states(("bob", "c1", 1, day(0)))
    curve_df = progress.compute_completion_curves(
        events_df, listings(make_listing(steps=1)), initial_state_df
    )
    assert_same_rows(curve_df, [("c1", 0, 1, 1, 1.0)])


def test_only_inactive_users_partway_through_a_running_campaign_are_stalled(spark):
    state_df = states(
        ("ann", "c1", 1, day(3)),
        ("active", "c1", 1, day(4)),
        ("unread", "c1", 0, day(3)),
        ("done", "c1", 4, day(3)),
        ("done before the fourth step", "c1", 3, day(2)),
        ("ann", "over", 1, day(3)),
    )
    listings_df = listings(
        make_listing(on=10),
        make_listing("over", on=10, schedule=["2025-03-01", "2025-03-09"]),
    )
    stalled_df = progress.find_stalled_states(
        state_df, listings_df, snapshots(make_snapshot(steps=3), make_snapshot(on=3))
    )
    assert collect_sorted_rows(stalled_df) == [("ann", "c1", 1, 3, day(3), day(31))]
