"""Tests that approximate queries stay within their error bounds of the exact results."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dripmeter.functions.actions import DELIVERED
from dripmeter.operators import sketches
from dripmeter.queries import estimates, estimates_sql
from dripmeter.queries.delivery_sql import OPEN_ATTRIBUTION
from tests.support.compare import collect_sorted_rows, run_sql, run_sql_to_pandas


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_reach_is_within_error_bounds(spark, data_dir):
    _, exact_rows = run_sql(data_dir, estimates_sql.EXACT_REACH)
    grains = {
        (1, 1): "campaign_week",
        (1, 0): "campaign",
        (0, 1): "week",
        (0, 0): "all",
    }
    expected = {
        (grains[campaign is not None, week is not None], campaign, week): users
        for campaign, week, users in exact_rows
    }
    rows = collect_sorted_rows(estimates.approx_campaign_reach(spark, data_dir))
    estimated = {row[:3]: row[3] for row in rows}
    assert estimated == pytest.approx(expected, rel=0.05, abs=2)


def test_approx_overlap_is_within_error_bounds(spark, data_dir):
    members_pdf = run_sql_to_pandas(data_dir, estimates_sql.AUDIENCE_MEMBERS)
    audiences = members_pdf.groupby("campaign").userId.agg(set).to_dict()
    rows = collect_sorted_rows(estimates.approx_audience_overlap(spark, data_dir))
    assert [row[:2] for row in rows] == list(combinations(sorted(audiences), 2))
    for a, b, intersection_size, union_size in rows:
        exact_union_size = len(audiences[a] | audiences[b])
        assert (
            abs(intersection_size - len(audiences[a] & audiences[b]))
            <= 0.02 * exact_union_size + 2
        )
        assert abs(union_size - exact_union_size) <= 0.05 * exact_union_size + 2


def test_sketches_stay_small_and_accurate_for_large_audiences(spark):
    def make_deliveries(campaign: str, start: int, end: int):
        return spark.range(start, end).select(
            F.col("id").cast("string").alias("userId"),
            F.lit(campaign).alias("campaign"),
            F.lit("2025-03-03T10:00:00").alias("eventTimestamp"),
            F.lit(DELIVERED).alias("action"),
        )

    events_df = make_deliveries("a", 0, 400_000).union(
        make_deliveries("b", 100_000, 500_000)
    )
    sketches_df = sketches.audience_sketches(events_df)
    ((_, _, intersection_size, union_size),) = collect_sorted_rows(
        sketches.estimate_overlaps(sketches_df)
    )
    assert intersection_size == pytest.approx(300_000, abs=0.02 * 500_000)
    assert union_size == pytest.approx(500_000, rel=0.05)
    assert sketches_df.where(F.length("sketch") > 2**19).isEmpty()

    reach_df = sketches.estimate_reach(sketches.build_daily_reach_sketches(events_df))
    assert reach_df.where("grain = 'all'").first().reach_estimate == pytest.approx(
        500_000, rel=0.05
    )


def test_approx_delay_quantiles_are_within_rank_error_bounds(spark, data_dir):
    delays = (
        run_sql_to_pandas(data_dir, OPEN_ATTRIBUTION)
        .dropna()
        .groupby("campaign")
        .delay_seconds
    )
    rows = collect_sorted_rows(estimates.approx_open_delay_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in rows} == delays.size().to_dict()
    for campaign, open_count, *quantiles in rows:
        values = delays.get_group(campaign).to_numpy()
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in values
            assert np.sum(values < estimate) <= (probability + 0.005) * open_count + 1
            assert np.sum(values <= estimate) >= (probability - 0.005) * open_count - 1


@pytest.mark.parametrize("scale", ["awkward", "sf0.1"])
def test_approx_heavy_users_are_within_error_bounds(
    spark, awkward_dir, data_root, scale
):
    data_dir = awkward_dir if scale == "awkward" else str(data_root / scale)
    exact_counts = dict(run_sql(data_dir, estimates_sql.ROWS_PER_USER)[1])
    total_rows = sum(exact_counts.values())
    heavy_users = collect_sorted_rows(estimates.approx_heavy_users(spark, data_dir))

    assert len(dict(heavy_users)) == len(heavy_users)
    assert {
        user for user, count in exact_counts.items() if count > total_rows / 2000
    } <= dict(heavy_users).keys()
    for user, estimate in heavy_users:
        assert exact_counts[user] >= total_rows / 4000
        assert abs(estimate - exact_counts[user]) <= total_rows / 4000


def test_sketch_intersections_are_spread_across_partitions(spark, small_dir):
    overlaps_df = estimates.approx_audience_overlap(spark, small_dir)
    partition_sizes = [
        count
        for _, count in overlaps_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)
