"""Tests for joining user state to campaign versions and ranking campaigns."""

import pytest

from dripmeter.operators import completion
from dripmeter.operators.campaigns import snapshots_to_versions
from dripmeter.queries.campaigns import load_all_snapshots
from dripmeter.queries.state import current_state
from dripmeter.schemas import DOUBLE, TEXT, build_schema
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.rows import day, create_df, make_snapshot, snapshots, states

REPORT_COLUMNS = ("campaign_name", "average_percent_completion", "rank")


def build_ranked_report(*completions: tuple[str, float | None]) -> list[tuple]:
    """Rank campaigns from (campaign, completion) pairs and return the rows in report order."""
    schema = build_schema(
        campaign_id=TEXT, campaign_name=TEXT, percent_completion=DOUBLE
    )
    df = create_df(schema, [(name, name, value) for name, value in completions])
    return [
        tuple(row)
        for row in completion.rank_campaigns(df).select(*REPORT_COLUMNS).collect()
    ]


def test_joins_snapshot_on_each_users_last_activity_date(spark):
    state_df = states(
        ("ann", "c1", 3, day(1)), ("bob", "c1", 3, day(2)), ("bob", "c2", 1, day(1))
    )
    snapshots_df = snapshots(
        make_snapshot(steps=3),
        make_snapshot(steps=5, on=2),
        make_snapshot("c2", 2, name="other"),
    )
    assert collect_sorted_rows(completion.join_snapshots(state_df, snapshots_df)) == [
        ("ann", "c1", "welcome", 3, 3),
        ("bob", "c1", "welcome", 3, 5),
        ("bob", "c2", "other", 1, 2),
    ]


def test_missing_snapshot_drops_user_from_exact_join_but_not_as_of_join(spark):
    state_df = states(("ann", "c1", 1, day(3)), ("bob", "c1", 1, day(1)))
    snapshots_df = snapshots(make_snapshot(steps=2, on=2), make_snapshot(steps=5, on=4))

    assert completion.join_snapshots(state_df, snapshots_df).isEmpty()
    unmatched_df = completion.find_unmatched_states(state_df, snapshots_df)
    assert collect_sorted_rows(unmatched_df, "userId", "reason") == [
        ("ann", "gap"),
        ("bob", "before_first"),
    ]
    as_of_df = completion.join_versions_as_of(
        state_df, snapshots_to_versions(snapshots_df)
    )
    assert collect_sorted_rows(as_of_df, "userId", "number_of_steps") == [
        ("ann", 2),
        ("bob", None),
    ]


@pytest.mark.parametrize(
    ("opens", "steps", "expected"),
    [
        (3, 4, 0.75),
        (0, 4, 0.0),
        (4, 4, 1.0),
        (6, 4, 1.5),
        (1, 0, None),
        (1, None, None),
    ],
)
def test_completion_is_opens_per_step(spark, opens, steps, expected):
    state_df = states(("ann", "c1", opens, day(1)))
    snapshots_df = snapshots(make_snapshot(steps=steps))
    completion_df = completion.with_completion(
        completion.join_snapshots(state_df, snapshots_df)
    )
    assert collect_sorted_rows(completion_df, "percent_completion") == [(expected,)]


def test_average_includes_zeros_and_ignores_nulls(spark):
    assert build_ranked_report(
        ("a", 1.0), ("a", 0.5), ("b", 0.5), ("b", 0.0), ("b", None)
    ) == [
        ("a", 0.75, 1),
        ("b", 0.25, 2),
    ]


def test_ranks_are_dense_and_ties_are_sorted_by_name(spark):
    assert build_ranked_report(
        ("none", None), ("low", 0.1), ("z", 0.5), ("y", 0.5)
    ) == [
        ("y", 0.5, 1),
        ("z", 0.5, 1),
        ("low", 0.1, 2),
        ("none", None, 3),
    ]


def test_ranking_uses_higher_precision_than_reported_average(spark):
    assert build_ranked_report(("a", 2 / 3), ("b", 0.674), ("c", 0.125)) == [
        ("b", 0.67, 1),
        ("a", 0.67, 2),
        ("c", 0.13, 3),
    ]


def test_floating_point_error_does_not_break_ties(spark):
    assert build_ranked_report(("a", 0.1), ("a", 0.2), ("b", 0.15)) == [
        ("a", 0.15, 1),
        ("b", 0.15, 1),
    ]


def test_campaigns_with_same_name_are_reported_separately(spark):
    state_df = states(("ann", "c1", 4, day(1)), ("ann", "c2", 1, day(1)))
    report_df = completion.engagement_report(
        state_df, snapshots(make_snapshot(), make_snapshot("c2"))
    )
    assert collect_sorted_rows(report_df, *REPORT_COLUMNS) == [
        ("welcome", 0.25, 2),
        ("welcome", 1.0, 1),
    ]


def test_preaggregated_report_matches_mean_over_users(awkward):
    state_df = current_state(awkward)
    snapshots_df = load_all_snapshots(awkward)
    completion_df = completion.with_completion(
        completion.join_snapshots(state_df, snapshots_df)
    )
    report_df = completion.engagement_report(state_df, snapshots_df)
    assert_same_rows(report_df, completion.rank_campaigns(completion_df))


def test_union_of_matched_and_unmatched_states_equals_input(awkward):
    state_df = current_state(awkward)
    snapshots_df = load_all_snapshots(awkward)
    matched_df = completion.join_snapshots(state_df, snapshots_df).select(
        "userId", "campaign_id"
    )
    unmatched_df = completion.find_unmatched_states(state_df, snapshots_df).select(
        "userId", "campaign"
    )
    assert_same_rows(
        matched_df.union(unmatched_df), state_df.select("userId", "campaign")
    )


def test_as_of_join_includes_all_exact_matches(awkward):
    state_df = current_state(awkward)
    snapshots_df = load_all_snapshots(awkward)
    as_of_df = completion.join_versions_as_of(
        state_df, snapshots_to_versions(snapshots_df)
    ).select("userId", "campaign", "campaign_name", "open_count", "number_of_steps")
    assert (
        completion.join_snapshots(state_df, snapshots_df).exceptAll(as_of_df).isEmpty()
    )
