"""Tests for model accuracy on held-out days, data leakage and recovery of simulated effects."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dripmeter.functions.times import HOUR
from dripmeter.models import outlook
from dripmeter.models.forecast import forecast_opens
from dripmeter.models.open_propensity import score_deliveries
from dripmeter.models.recommendations import recommend_campaigns
from dripmeter.models.segments import FEATURE_COLUMNS, segment_users
from dripmeter.models.send_time import best_send_hours
from dripmeter.models.uplift import estimate_step_uplift
from dripmeter.operators.progress import find_step_additions
from dripmeter.queries import predictions, predictions_sql
from dripmeter.run_dates import collect_max_file_date
from dripmeter.sources.inputs import Inputs
from tests.support.compare import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    run_sql_to_pandas,
)
from tests.support.rows import day, delivered, events, make_listing, listings, opened

CUTOFF = day(32)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@pytest.mark.parametrize(
    ("query", "facts", "highest"),
    [
        (predictions.open_propensity_model, predictions_sql.HELD_OUT_DELIVERIES, 1),
        (predictions.completion_prediction, predictions_sql.HELD_OUT_COMPLETIONS, 1),
        (predictions.user_lapse_prediction, predictions_sql.HELD_OUT_LAPSES, 1),
        (predictions.daily_opens_forecast, predictions_sql.HELD_OUT_OPENS, 1000),
        (predictions.user_segments, predictions_sql.USER_FEATURES, 4),
    ],
    ids=["opens", "completions", "lapses", "forecast", "segments"],
)
def test_predictions_cover_expected_rows_and_are_in_range(
    spark, awkward_dir, query, facts, highest
):
    rows = collect_sorted_rows(query(spark, awkward_dir))
    assert rows and all(0 <= row[-1] <= highest for row in rows)
    assert_same_rows([row[:-1] for row in rows], run_sql(awkward_dir, facts)[1])


@pytest.mark.parametrize(
    ("query", "outcome", "least_area"),
    [
        (predictions.open_propensity_model, "opened", 0.70),
        (predictions.completion_prediction, "completed", 0.80),
        (predictions.user_lapse_prediction, "lapsed", 0.65),
    ],
)
def test_classifiers_meet_auc_and_calibration_thresholds_on_held_out_data(
    spark, medium_dir, query, outcome, least_area
):
    scored_pdf = query(spark, medium_dir).toPandas()
    assert len(scored_pdf) >= 1000
    assert compute_roc_auc(scored_pdf[outcome], scored_pdf.probability) >= least_area
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf[outcome].mean(), abs=0.05
    )


@pytest.mark.parametrize(
    "predict",
    [
        lambda events_df, listings_df: outlook.predict_completions(
            events_df, listings_df, CUTOFF
        ).drop("completed"),
        lambda events_df, _: outlook.predict_lapses(events_df, CUTOFF).drop("lapsed"),
        lambda events_df, listings_df: forecast_opens(
            events_df, listings_df, CUTOFF
        ).drop("actual_opens"),
        lambda events_df, _: recommend_campaigns(events_df, CUTOFF),
    ],
    ids=["completions", "lapses", "forecast", "recommendations"],
)
def test_predictions_use_only_data_before_cutoff(awkward, predict):
    past_events_df = awkward.events.where(F.col("eventTimestamp") < CUTOFF.isoformat())
    past_listings_df = awkward.listings.where(F.col("file_date") < CUTOFF)
    assert_same_rows(
        predict(past_events_df, past_listings_df),
        predict(awkward.events, awkward.listings),
    )


def test_future_opens_do_not_leak_into_delivery_scores(awkward):
    is_past = F.col("eventTimestamp") < CUTOFF.isoformat()
    no_future_opens_df = awkward.events.where(
        is_past | (F.col("action") == "MESSAGE_DELIVERED")
    )
    actual_df, expected_df = (
        score_deliveries(df, CUTOFF, days=1)
        for df in (no_future_opens_df, awkward.events)
    )
    assert_same_rows(actual_df.drop("opened"), expected_df.drop("opened"))


def test_segments_are_compact_and_assign_users_to_nearest_centroid(spark, medium_dir):
    users_pdf = predictions.user_segments(spark, medium_dir).toPandas()
    scaled_features = (
        users_pdf[FEATURE_COLUMNS] - users_pdf[FEATURE_COLUMNS].mean()
    ) / users_pdf[FEATURE_COLUMNS].std(ddof=0)
    centroids = scaled_features.groupby(users_pdf.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.mean(squared_distances.argmin(axis=1) == users_pdf.segment) >= 0.95
    assert (
        squared_distances[users_pdf.index, users_pdf.segment].sum()
        <= 0.4 * (scaled_features**2).to_numpy().sum()
    )


@pytest.mark.parametrize("kinds", [1, 2, 5])
def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark, kinds):
    event_rows = [
        delivered(f"u{user}", second=i)
        for user in range(6)
        for i in range(user % kinds + 1)
    ]
    assert (
        segment_users(events(*event_rows)).select("segment").distinct().count() == kinds
    )


def test_recommendations_are_eligible_and_independent_of_dense_limit(awkward):
    candidates_pdf = run_sql_to_pandas(
        awkward.folder, predictions_sql.RECOMMENDATION_CANDIDATES
    )
    eligible_by_user = candidates_pdf.groupby("userId").campaign.agg(set).to_dict()
    recommendations_df = recommend_campaigns(awkward.events, CUTOFF)
    recs_by_user = recommendations_df.toPandas().groupby("userId")

    assert recs_by_user.groups.keys() == eligible_by_user.keys()
    for user, user_recs in recs_by_user:
        assert sorted(user_recs.place) == list(
            range(1, min(5, len(eligible_by_user[user])) + 1)
        )
        assert (
            user_recs.campaign.is_unique
            and set(user_recs.campaign) <= eligible_by_user[user]
        )
    assert_same_rows(
        recommend_campaigns(awkward.events, CUTOFF, dense_limit=2), recommendations_df
    )


def test_recommendations_outperform_popularity_baseline(spark, medium_dir):
    opened_pdf = run_sql_to_pandas(
        medium_dir, predictions_sql.RECOMMENDATION_CANDIDATES
    ).query("opened_later")
    recommendations_pdf = predictions.campaign_recommendations(
        spark, medium_dir
    ).toPandas()
    assert (
        opened_pdf.merge(recommendations_pdf).userId.nunique()
        > opened_pdf.query("by_popularity <= 5").userId.nunique()
    )


def test_forecast_outperforms_four_week_mean_baseline(spark, medium_dir):
    forecast_pdf = predictions.daily_opens_forecast(spark, medium_dir).toPandas()
    merged_pdf = forecast_pdf.merge(
        run_sql_to_pandas(medium_dir, predictions_sql.FOUR_WEEK_MEAN_OPENS)
    )
    abs_errors = (
        merged_pdf[["forecast_opens", "mean_opens"]]
        .sub(merged_pdf.actual_opens, axis=0)
        .abs()
        .sum()
    )
    assert abs_errors.forecast_opens < abs_errors.mean_opens


def test_best_send_hour_precedes_simulated_open_hour(spark):
    rng = Random(3)
    event_rows = []
    for user, open_hour in {"early": 7, "late": 0}.items():
        for day_num in range(1, 60, 2):
            event_rows.append(
                delivered(user, on=day_num, second=rng.randrange(8, 20) * HOUR)
            )
            event_rows.append(
                opened(user, on=day_num + 1, second=open_hour * HOUR + 1800)
            )
    send_hours_df = best_send_hours(
        events(*event_rows, delivered("silent"), opened("unsent"))
    )
    best_hour_by_user = dict(collect_sorted_rows(send_hours_df, "userId", "best_hour"))
    assert (best_hour_by_user.pop("early"), best_hour_by_user.pop("late")) == (6, 23)
    assert best_hour_by_user.keys() == {"silent"}


def test_messages_sent_at_best_hour_are_opened_sooner_on_held_out_days(
    spark, medium_dir
):
    events_df = Inputs(spark, medium_dir).events
    cutoff: date = collect_max_file_date(events_df) - timedelta(days=13)
    send_hours_pdf = best_send_hours(
        events_df.where(F.col("eventTimestamp") < cutoff.isoformat())
    ).toPandas()
    held_out_pdf = run_sql_to_pandas(
        medium_dir, predictions_sql.HELD_OUT_SEND_HOURS
    ).merge(send_hours_pdf)
    best_hour_pdf = held_out_pdf[held_out_pdf.hour == held_out_pdf.best_hour]
    assert best_hour_pdf.soon.mean() > 1.2 * held_out_pdf.soon.mean()
    assert best_hour_pdf.probability.mean() == pytest.approx(
        best_hour_pdf.soon.mean(), abs=0.05
    )


def test_uplift_recovers_simulated_effect_despite_higher_baseline_and_common_trend(
    spark,
):
    event_rows, listing_rows = [], []
    for campaign in ("extended", "placebo", "control"):
        listing_rows += [
            make_listing(campaign, 3, on=1),
            make_listing(campaign, 3 + (campaign != "control"), on=20),
        ]
        for user_index in range(40):
            user = f"{campaign}{user_index}"
            for day_num in range(1, 28):
                has_baseline_open = campaign == "extended" and day_num % 7 == 0
                has_incremental_open = (
                    campaign == "extended" and day_num == 22 and user_index < 30
                )
                open_count = (
                    (day_num == 1)
                    + has_baseline_open
                    + (day_num == 24)
                    + has_incremental_open
                )
                event_rows.append(delivered(user, campaign, day_num))
                event_rows += [
                    opened(user, campaign, day_num, second)
                    for second in range(open_count)
                ]
    listing_rows.append(make_listing("unfinished", 1, on=1))
    listing_rows.append(make_listing("unfinished", 2, on=25))

    effects_df = estimate_step_uplift(events(*event_rows), listings(*listing_rows))
    assert_same_rows(
        effects_df.select("campaign_id", "users", "extra_opens"),
        [("extended", 40, 30.0), ("placebo", 40, 0.0), ("unfinished", None, None)],
    )


def test_uplift_recovers_simulated_lapses_and_counts_users_without_matched_control(
    spark,
):
    rng = Random(0)
    event_rows = []
    listing_rows = [make_listing("c0", 4, on=20)]
    for campaign in (f"c{i}" for i in range(12)):
        listing_rows += [make_listing(campaign, 3, day_num) for day_num in range(1, 20)]
        for user_index in range(60):
            user = f"{campaign}-{user_index}"
            will_lapse = campaign == "c0" and user_index < 30
            for day_num in range(1, 29, 3):
                is_opened = rng.random() < 0.8 and not (will_lapse and day_num >= 20)
                event_rows += [
                    delivered(user, campaign, day_num),
                    *[opened(user, campaign, day_num)] * is_opened,
                ]
    event_rows.append(delivered("long idle", "c0", on=1))

    (effect,) = estimate_step_uplift(
        events(*event_rows), listings(*listing_rows)
    ).collect()
    assert effect.users == 61
    assert effect.extra_lapses == pytest.approx(30, abs=5)
    assert effect.extra_lapses > 4 * effect.extra_lapses_error > 0


def test_placebo_step_additions_rarely_show_significant_uplift(spark, data_root):
    inputs = Inputs(spark, str(data_root / "sf0.1"))
    rng = Random(0)
    unchanged_df = inputs.listings.join(
        find_step_additions(inputs.listings),
        F.col("id") == F.col("campaign_id"),
        "anti",
    )
    file_dates_df = (
        unchanged_df.dropna(subset="id").groupBy("id").agg(F.collect_set("file_date"))
    )
    placebo_dates = {
        campaign: rng.choice(sorted(file_dates))
        for campaign, file_dates in collect_sorted_rows(file_dates_df)
    }
    placebo_dates_df = spark.createDataFrame(placebo_dates.items(), ["id", "on"])
    placebo_listings_df = inputs.listings.join(placebo_dates_df, "id", "left")
    extended_steps = F.when(
        F.col("file_date") >= F.col("on"), F.concat("steps", F.slice("steps", 1, 1))
    )
    placebo_listings_df = placebo_listings_df.withColumn(
        "steps", extended_steps.otherwise(F.col("steps"))
    ).drop("on")

    effects_pdf = (
        estimate_step_uplift(inputs.events, placebo_listings_df)
        .where("users IS NOT NULL")
        .toPandas()
    )
    placebos_pdf = effects_pdf[effects_pdf.campaign_id.isin(placebo_dates)]
    assert len(placebos_pdf) >= 30
    for outcome in ("opens", "lapses"):
        assert (effects_pdf[f"extra_{outcome}"] <= effects_pdf[outcome]).all()
        is_within_margin = (
            placebos_pdf[f"extra_{outcome}"].abs()
            <= 2 * placebos_pdf[f"extra_{outcome}_error"]
        )
        assert is_within_margin.mean() >= 0.9
