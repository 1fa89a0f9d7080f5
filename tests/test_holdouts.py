"""Tests for holdout experiment analysis, using hand-calculated expected values."""

import pytest

from dripmeter.operators import holdouts
from dripmeter.schemas import HOLDOUT_ASSIGNMENTS
from tests.support.compare import assert_same_rows
from tests.support.rows import day, delivered, events, create_df, opened


@pytest.fixture
def trial(spark):
    """Return the events and assignments for a holdout experiment on campaign c1.

    In the treatment group, Ann has four opens in other campaigns and Bob has none.
    In the holdout group, Cy and Dee have one each.
    """
    assignments = [
        ("ann", False, 5),
        ("ann", False, 9),
        ("bob", False, 5),
        ("cy", True, 5),
    ]
    assignments += [
        ("dee", True, 5),
        ("both", True, 5),
        ("both", False, 6),
        ("unknown", None, 5),
    ]
    event_rows = [opened("ann", "c2", 5, second) for second in (0, 1, 2, 3, 3)]
    event_rows += [
        opened("ann", "c2", 4),
        opened(on=6),
        delivered("bob", on=4),
        delivered("cy", on=5),
    ]
    event_rows += [opened(user, "c3", 8) for user in ("cy", "dee", "both")]
    assignment_rows = [
        (user, "c1", held_out, day(day_num)) for user, held_out, day_num in assignments
    ]
    return events(*event_rows), create_df(HOLDOUT_ASSIGNMENTS, assignment_rows)


def test_lift_counts_cross_campaign_opens_since_first_assignment(trial):
    assert_same_rows(
        holdouts.compute_cross_campaign_lift(*trial), [("c1", 2, 2, 2.0, 1.0, 1.0, 2.0)]
    )


def test_validity_check_reports_conflicts_contamination_and_group_imbalance(trial):
    assert_same_rows(
        holdouts.check_holdout_validity(*trial), [("c1", 2, 2, 1, 1, 1, 0.5, 0.0)]
    )
