"""Tests that the partition count scales with input size without changing results."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dripmeter import partitions
from dripmeter.functions.actions import DELIVERED, OPENED
from dripmeter.models import open_propensity
from dripmeter.operators import delivery, inboxes, messages, state
from dripmeter.operators.events import deduplicate_events, unique_events
from dripmeter.plans import ledger
from dripmeter.sources.tables import save
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.rows import day, events, opened

NUM_ROWS = 3000


@pytest.fixture
def log(spark, folder):
    """Save and return a three-week event log with one event every ten minutes."""
    row_id = F.col("id")
    event_time = F.expr("TIMESTAMP_NTZ '2025-03-01 00:00:00'") + (row_id * 600).cast(
        "interval second"
    )
    events_df = spark.range(NUM_ROWS, numPartitions=1).select(
        F.floor(row_id / 3).cast("string").alias("userId"),
        F.lit("c1").alias("campaign"),
        F.replace(event_time.cast("string"), F.lit(" "), F.lit("T")).alias(
            "eventTimestamp"
        ),
        F.when(row_id % 4 == 0, OPENED).otherwise(DELIVERED).alias("action"),
        event_time.cast("date").alias("file_date"),
    )
    return save(events_df, folder / "log")


@pytest.fixture
def flooded_log(log, folder):
    """Save and return a skewed copy of the log in which all events belong to one user."""
    return save(log.withColumn("userId", F.lit("flood")), folder / "flooded")


@pytest.fixture
def shrink_portions(monkeypatch, log):
    """Return a function that lowers the per-task size limits so the log needs 30 tasks."""

    def lower_task_limits() -> None:
        monkeypatch.setattr(
            partitions, "BYTES_PER_TASK", partitions.estimate_source_bytes(log) // 30
        )
        monkeypatch.setattr(partitions, "ROWS_PER_TASK", NUM_ROWS // 30)
        monkeypatch.setattr(partitions, "SAMPLED_SHARE", 0.5)

    return lower_task_limits


def get_max_partition_size(df: DataFrame) -> int:
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


def capture_results(monkeypatch, target, func_name: str) -> list[DataFrame]:
    """Spy on ``func_name`` in ``target`` and return a list that records each call's result."""
    results, original = [], getattr(target, func_name)
    monkeypatch.setattr(
        target, func_name, lambda *args: results.append(original(*args)) or results[-1]
    )
    return results


def test_daily_activity_bounds_partition_size(log, shrink_portions):
    expected = collect_sorted_rows(
        state.aggregate_entries(
            state.build_activity_entries(log, recount_copies=True), "file_date"
        )
    )
    shrink_portions()
    activity_df = state.daily_activity(log.union(log))
    assert collect_sorted_rows(activity_df) == expected
    assert get_max_partition_size(activity_df) < len(expected) / 12


def test_open_rates_by_volume_bounds_partition_size(log, shrink_portions):
    expected = collect_sorted_rows(messages.compute_open_rates_by_volume(log))
    shrink_portions()
    assert_same_rows(messages.compute_open_rates_by_volume(log), expected)
    assert (
        get_max_partition_size(inboxes.per_user(log, messages.delivered_messages))
        < NUM_ROWS / 15
    )


def test_feature_extraction_bounds_partition_size(log, shrink_portions, monkeypatch):
    expected = collect_sorted_rows(
        open_propensity.score_deliveries(log, day(15)).drop("probability")
    )
    shrink_portions()
    feature_dfs = capture_results(monkeypatch, open_propensity, "per_user")
    assert (
        collect_sorted_rows(
            open_propensity.score_deliveries(log, day(15)).drop("probability")
        )
        == expected
    )
    assert get_max_partition_size(feature_dfs[0]) < NUM_ROWS / 15


def test_feature_extraction_bounds_partition_size_for_skewed_user(
    flooded_log, shrink_portions, monkeypatch
):
    feature_dfs = capture_results(monkeypatch, open_propensity, "per_user")
    message_dfs = capture_results(monkeypatch, open_propensity, "delivered_messages")
    expected = collect_sorted_rows(
        open_propensity.score_deliveries(flooded_log, day(15))
    )
    shrink_portions()
    monkeypatch.setattr(inboxes, "flooded_users", lambda _: ["flood"])
    assert_same_rows(open_propensity.score_deliveries(flooded_log, day(15)), expected)
    assert collect_sorted_rows(feature_dfs[1]) == collect_sorted_rows(feature_dfs[0])
    assert get_max_partition_size(message_dfs[-1]) < NUM_ROWS / 15
    assert get_max_partition_size(feature_dfs[1]) < NUM_ROWS / 15
    grouped_by_date = (
        feature_dfs[1].withColumn("task", F.spark_partition_id()).groupBy("event_date")
    )
    assert (
        min(
            num_tasks
            for _, num_tasks in grouped_by_date.agg(F.count_distinct("task")).collect()
        )
        > 5
    )


def test_deduplication_bounds_partition_size_for_heavily_duplicated_event(
    log, shrink_portions
):
    duplicates_df = events(*[opened(None)] * 500)
    expected = collect_sorted_rows(log.unionByName(duplicates_df).distinct())
    shrink_portions()
    deduplicated_df = deduplicate_events(log.unionByName(duplicates_df))
    assert collect_sorted_rows(deduplicated_df) == expected
    assert get_max_partition_size(deduplicated_df) < NUM_ROWS / 15
    assert get_max_partition_size(unique_events(log)) < NUM_ROWS / 15


def test_delivery_rollup_bounds_partition_size(log, shrink_portions, monkeypatch):
    expected = collect_sorted_rows(delivery.build_delivery_rollup(log))
    shrink_portions()
    user_day_dfs = capture_results(monkeypatch, delivery, "per_user")
    assert_same_rows(delivery.build_delivery_rollup(log), expected)
    assert get_max_partition_size(user_day_dfs[0]) < user_day_dfs[0].count() / 12


def test_delivery_rollup_bounds_partition_size_for_skewed_user(
    flooded_log, shrink_portions, monkeypatch
):
    duplicates_df = events(*[opened("flood")] * 500)
    resent_df = flooded_log.union(flooded_log).unionByName(duplicates_df)
    expected = collect_sorted_rows(delivery.build_delivery_rollup(resent_df))
    shrink_portions()
    monkeypatch.setattr(inboxes, "flooded_users", lambda _: ["flood"])
    deduplicated_dfs = capture_results(monkeypatch, inboxes.Inboxes, "unique_events")
    assert_same_rows(delivery.build_delivery_rollup(resent_df), expected)
    assert deduplicated_dfs[-1].count() == NUM_ROWS + 1
    assert get_max_partition_size(deduplicated_dfs[-1]) < NUM_ROWS / 15


def test_ledger_prunes_entries_before_comparing_late_events(log, folder, monkeypatch):
    event_ledger = ledger.EventLedger(folder / "ledger")
    event_ledger.admit(log)
    compared_dfs, original = [], ledger.in_portions
    monkeypatch.setattr(
        ledger,
        "in_portions",
        lambda df, *args: compared_dfs.append(df) or original(df, *args),
    )
    duplicates_df = log.where("userId IN ('1', '500', '900')").withColumn(
        "file_date", F.lit(day(40))
    )
    event_ledger.admit(duplicates_df.unionByName(events(opened(filed=40))))
    assert compared_dfs[0].count() < 30
    assert event_ledger.read().count() == NUM_ROWS + 1
    assert collect_sorted_rows(
        event_ledger.read().where(F.col("first_file_date") == day(40)), "userId"
    ) == [("ann",)]
