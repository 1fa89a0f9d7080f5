"""Tests for audience operators against reference solutions on the dense user-campaign matrix."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dripmeter.operators import audiences
from dripmeter.operators.cooccurrence import (
    build_baskets,
    propagate_scores,
    compute_cooccurrence_weights,
)
from dripmeter.queries.audiences_sql import OPENER_LINKS, PAIR_OPEN_RATES
from dripmeter.sources.inputs import Inputs
from tests.support.compare import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql_to_pandas,
)
from tests.support.rows import events, opened


@pytest.fixture(params=["awkward_dir", "small_dir"])
def tables(spark, request) -> Inputs:
    return Inputs(spark, request.getfixturevalue(request.param))


def build_opens_matrix(tables: Inputs) -> pd.DataFrame:
    edges = run_sql_to_pandas(tables.folder, OPENER_LINKS)
    return pd.crosstab(edges.userId, edges.campaign).clip(upper=1)


def test_adjusted_rates_match_ridge_regression(tables):
    rates = run_sql_to_pandas(tables.folder, PAIR_OPEN_RATES)
    campaigns = pd.get_dummies(rates.campaign)
    design_matrix = np.hstack([campaigns, pd.get_dummies(rates.userId)]).astype(float)
    normal_matrix = design_matrix.T @ design_matrix + 5 * np.eye(design_matrix.shape[1])
    effects = np.linalg.solve(
        normal_matrix, design_matrix.T @ (rates.y - rates.y.mean())
    )
    expected = [
        (
            name,
            int(campaigns[name].sum()),
            rates.y[campaigns[name]].mean(),
            rates.y.mean() + effect,
        )
        for name, effect in zip(campaigns, effects)
    ]
    assert_same_rows(audiences.adjusted_open_rates(tables.events), expected)


def test_lookalike_scores_match_random_walk_with_restart(tables):
    opens = build_opens_matrix(tables)
    seeds = opens[opens.sum().idxmax()]
    scores = seeds.astype(float)
    for _ in range(10):
        campaign_scores = opens.T @ (scores / opens.sum(axis=1))
        scores = 0.85 * (opens @ (campaign_scores / opens.sum())) + 0.15 * seeds
    expected = [
        (user, opens.loc[user].sum(), scores[user]) for user in opens.index[seeds == 0]
    ]
    assert expected
    assert_same_rows(audiences.lookalike_scores(tables.events), expected)


def test_maximize_reach_matches_greedy_max_coverage(tables):
    opens = build_opens_matrix(tables)
    uncovered, expected = opens, []
    while len(uncovered) and len(expected) < 10:
        best_campaign = uncovered.sum().idxmax()
        gain = uncovered[best_campaign].sum()
        uncovered = uncovered[uncovered[best_campaign] == 0]
        num_covered = len(opens) - len(uncovered)
        expected.append(
            (
                len(expected) + 1,
                best_campaign,
                gain,
                num_covered,
                num_covered / len(opens),
            )
        )
    assert_same_rows(audiences.maximize_reach(tables.events), expected)


def test_user_with_no_path_to_target_scores_zero(spark):
    events_df = events(
        opened("ann", "a"), opened("ann", "b"), opened("bob", "b"), opened("cy", "c")
    )
    scores = dict(
        collect_sorted_rows(
            audiences.lookalike_scores(events_df, target="a"), "userId", "score"
        )
    )
    assert scores.keys() == {"bob", "cy"}
    assert scores["bob"] > scores["cy"] == 0


def test_cooccurrence_weights_are_independent_of_block_width(awkward):
    baskets_df = build_baskets(audiences.opener_edges(awkward.events))
    opens = build_opens_matrix(awkward)
    cooccurrences = (opens.T @ opens).stack()
    expected = [
        (a, b, float(num_users))
        for (a, b), num_users in cooccurrences.items()
        if num_users
    ]
    for block_width in (2, 1000):
        assert_same_rows(
            compute_cooccurrence_weights(baskets_df, F.lit(1), block_width), expected
        )


def test_dense_and_join_based_propagation_match(awkward):
    edges_df = audiences.opener_edges(awkward.events)
    terms_df = edges_df.groupBy("campaign").agg(
        F.lit(1.0).alias("value"),
        F.avg(F.length("userId")).alias("base"),
        (0.5 / F.count("*")).alias("gain"),
    )
    dense_df, join_based_df = (
        propagate_scores(
            build_baskets(edges_df),
            1 / F.size("campaigns"),
            terms_df,
            steps=3,
            dense_limit=limit,
        )
        for limit in (1000, 2)
    )
    assert_same_rows(join_based_df, dense_df)
    for limit in (1000, 2):
        with pytest.raises(ArithmeticError, match="did not settle"):
            propagate_scores(
                build_baskets(edges_df),
                F.lit(1.0),
                terms_df,
                1,
                tolerance=1e-9,
                dense_limit=limit,
            )
