"""Tests that skewed user keys change the query plan but never the result."""

from random import Random

import pytest
from pyspark.sql import functions as F

from dripmeter.functions.actions import DELIVERED, OPENED
from dripmeter.functions.times import HOUR
from dripmeter.operators import inboxes, messages, quality, state
from dripmeter.operators.frequency_cap import compute_cap_impact
from dripmeter.queries.catalog import all_queries
from tests.support.compare import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    get_reference_sql,
)
from tests.support.rows import delivered, events
from tests.support.settings import override_conf

PER_USER_QUERIES = [
    "campaign_delivery_rollup",
    "completion_curve",
    "completion_without_reopens",
    "event_arrival_profile",
    "failed_delivery_recovery",
    "frequency_cap_impact",
    "message_fatigue",
    "open_attribution",
    "send_time_open_rates",
    "stream_completion_alerts",
    "stream_unopened_deliveries",
    "template_performance",
    "time_to_complete",
    "user_engagement_profile",
    "user_state_versions",
]
PER_USER_MODELS = [
    "audience_adjusted_scores",
    "completion_prediction",
    "open_propensity_model",
    "personal_send_time",
    "step_addition_uplift",
    "user_lapse_prediction",
]
SAMPLE_USERS = ["", "flooded", "u0", "u1", "u2"]


@pytest.fixture
def flooded_log(spark):
    """Return 60,000 events ten seconds apart, skewed so that every third belongs to one user."""
    row_id = F.col("id")
    event_time = F.expr("TIMESTAMP_NTZ '2025-03-01 00:00:00'") + (row_id * 10).cast(
        "interval second"
    )
    return spark.range(60_000).select(
        F.when(row_id % 3 == 0, "flood")
        .otherwise((row_id % 997).cast("string"))
        .alias("userId"),
        F.lit("c1").alias("campaign"),
        F.replace(event_time.cast("string"), F.lit(" "), F.lit("T")).alias(
            "eventTimestamp"
        ),
        F.when(row_id % 2 == 0, DELIVERED).otherwise(OPENED).alias("action"),
    )


@pytest.mark.parametrize("name", PER_USER_QUERIES)
def test_skew_handling_preserves_query_results(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(inboxes, "flooded_users", lambda _: SAMPLE_USERS)
    expected = run_sql(awkward_dir, get_reference_sql(name))[1]
    assert_same_rows(all_queries()[name](spark, awkward_dir), expected)


@pytest.mark.parametrize("name", PER_USER_MODELS)
def test_skew_handling_preserves_model_estimates(spark, awkward_dir, monkeypatch, name):
    expected = collect_sorted_rows(all_queries()[name](spark, awkward_dir))
    monkeypatch.setattr(inboxes, "flooded_users", lambda _: SAMPLE_USERS)
    assert_same_rows(all_queries()[name](spark, awkward_dir), expected)


def test_skew_detection_flags_only_skewed_users(flooded_log):
    assert inboxes.flooded_users(flooded_log) == ["flood"]
    assert inboxes.flooded_users(flooded_log.where("userId <> 'flood'")) == []


def test_skewed_user_is_distributed_across_partitions(spark, flooded_log):
    with override_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        skewed_user_df = inboxes.per_user(
            flooded_log, messages.build_message_timeline
        ).where("userId = 'flood'")
        partition_counts = (
            skewed_user_df.groupBy(F.spark_partition_id())
            .agg(F.count("delivery_second"))
            .collect()
        )
    assert sum(row_count for _, row_count in partition_counts) == 20_000
    assert max(row_count for _, row_count in partition_counts) < 5_000


@pytest.mark.parametrize(
    "operator", [messages.attribute_opens, state.build_state_history]
)
def test_non_skewed_users_are_shuffled_once(awkward, capsys, operator):
    operator(awkward.events).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_deduplication_and_open_attribution_share_one_sort(awkward, capsys):
    messages.attribute_opens(awkward.events).explain()
    assert capsys.readouterr().out.count("Sort ") == 1


def test_heavily_duplicated_events_are_validated_per_row_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "COPIES_PER_TASK", 10)
    validated_df = quality.validate_events(
        events(*[delivered()] * 76, delivered("bob"))
    )
    assert collect_sorted_rows(validated_df.groupBy("verdict").count()) == [
        ("accepted", 2),
        ("duplicate", 75),
    ]
    assert (
        validated_df.groupBy(F.spark_partition_id())
        .count()
        .where("count > 10")
        .isEmpty()
    )


@pytest.mark.parametrize("floods", [[], ["ann", "cy"]], ids=["ordinary", "flooded"])
@pytest.mark.parametrize("pause", [1, HOUR, 30 * HOUR])
def test_frequency_cap_carries_user_state_across_batches(
    spark, monkeypatch, floods, pause
):
    rng = Random(pause)
    users = ["ann", "bob", "cy"]
    campaigns = ["c1", "c2"]
    deliveries = {
        (rng.choice(users), rng.randrange(200) * 1800, rng.choice(campaigns))
        for _ in range(400)
    }
    next_allowed_second = dict.fromkeys(users, 0)
    suppressed_counts = dict.fromkeys(campaigns, 0)
    for user, second, campaign in sorted(deliveries):
        if second < next_allowed_second[user]:
            suppressed_counts[campaign] += 1
        else:
            next_allowed_second[user] = second + pause

    events_df = events(
        *[
            delivered(user, campaign, second=second)
            for user, second, campaign in deliveries
        ]
    )
    monkeypatch.setattr(inboxes, "flooded_users", lambda _: floods)
    with override_conf(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        assert (
            dict(
                collect_sorted_rows(
                    compute_cap_impact(events_df, pause), "campaign", "held_back"
                )
            )
            == suppressed_counts
        )
