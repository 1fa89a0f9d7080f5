"""Approximate metrics from fixed-size, mergeable sketches. The counts avoid per-user shuffles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dripmeter.functions.actions import DELIVERED, OPENED
from dripmeter.functions.times import week_start
from dripmeter.operators.events import filter_valid_events
from dripmeter.operators.messages import attribute_opens

# 2^14 registers use at most 16 KiB and have a standard error of 0.8%.
REACH_PRECISION = 14
# 2^15 hashes use 256 KiB and have a standard error of 0.55% of the union size.
AUDIENCE_PRECISION = 15
AUDIENCE_TILES = 4
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# A frequent-items sketch with m counters overestimates a count by at most 3.5/m of all rows.
FREQUENT_ITEMS_ERROR_FACTOR = 3.5
SKETCH_MERGE_TASKS = 64


def build_daily_reach_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the users reached per campaign and day.

    Duplicate events do not affect the result.
    """
    return (
        filter_valid_events(events, DELIVERED, OPENED)
        .groupBy("campaign", "event_date")
        .agg(F.hll_sketch_agg(_user_hash(), REACH_PRECISION).alias("sketch"))
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users reached per campaign and week, per campaign, per week and overall."""
    grains = F.lit(["campaign_week", "campaign", "week", "all"])
    return (
        sketches.withColumn("week_start", week_start(F.col("event_date")))
        .cube("campaign", "week_start")
        .agg(
            grains[F.grouping_id().cast("int")].alias("grain"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reach_estimate"),
        )
        .select("grain", "campaign", "week_start", "reach_estimate")
    )


def audience_sketches(events: DataFrame) -> DataFrame:
    """Build a theta ``sketch``, which supports intersection, of the users reached per campaign."""
    return (
        filter_valid_events(events, DELIVERED, OPENED)
        .groupBy("campaign")
        .agg(F.theta_sketch_agg(_user_hash(), AUDIENCE_PRECISION).alias("sketch"))
    )


def estimate_overlaps(sketches: DataFrame) -> DataFrame:
    """Estimate the audience intersection and union sizes for every pair of campaigns.

    The self-join is tiled, so a sketch is shuffled once per tile rather than once per pair.
    Sketches are small but slow to intersect, so the partition count is fixed regardless of size.
    """

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        tiled = sketches.select(
            F.col("campaign").alias(f"campaign_{suffix}"),
            F.col("sketch").alias(f"sketch_{suffix}"),
            F.theta_sketch_estimate("sketch").alias(f"users_{suffix}"),
            F.pmod(F.hash("campaign"), F.lit(AUDIENCE_TILES)).alias(f"tile_{suffix}"),
            F.explode(F.lit(list(range(AUDIENCE_TILES)))).alias(f"tile_{other_suffix}"),
        )
        return tiled.repartition(AUDIENCE_TILES**2, "tile_a", "tile_b")

    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    union_size = F.col("users_a") + F.col("users_b") - F.col("shared_estimate")
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), ["tile_a", "tile_b"])
        .where(F.col("campaign_a") < F.col("campaign_b"))
        .withColumn("shared_estimate", F.least(intersection_size, "users_a", "users_b"))
        .select(
            "campaign_a",
            "campaign_b",
            "shared_estimate",
            union_size.alias("union_estimate"),
        )
    )


def estimate_open_delays(
    events: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate per-campaign percentiles of the seconds from a delivery to each of its opens."""
    fractions = [p / 100 for p in percentiles]
    quantiles = F.percentile_approx("delay_seconds", fractions, QUANTILE_ACCURACY)
    return (
        attribute_opens(events)
        .where(F.col("delay_seconds").isNotNull())
        .groupBy("campaign")
        .agg(
            F.count("*").alias("opens"),
            *[quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)],
        )
    )


def estimate_heavy_users(events: DataFrame, k: int = 2000) -> DataFrame:
    """Find heavy hitters: all users with over ``1/k`` of raw rows, and none with under half that.

    Each task builds a frequent-items sketch. The sketches are merged in two stages, so that no
    single task has to read them all.
    """
    max_items = 2 * k
    num_counters = int(FREQUENT_ITEMS_ERROR_FACTOR * max_items)
    merged = (
        events.where(F.col("userId").isNotNull())
        .groupBy((F.spark_partition_id() % SKETCH_MERGE_TASKS).alias("merger"))
        .agg(
            F.expr(f"approx_top_k_accumulate(userId, {num_counters})").alias("sketch"),
            F.count("*").alias("rows"),
        )
        # Group by a constant so that empty input, which has no sketch to read, yields no rows.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("rows").alias("rows"),
        )
    )
    return (
        merged.select(
            "rows", F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_items})"))
        )
        .where(F.col("count") > F.col("rows") / k)
        .select(F.col("item").alias("userId"), F.col("count").alias("row_estimate"))
    )


def _user_hash() -> Column:
    """Hash the user ID, because sketches skip empty strings even though they are valid IDs."""
    return F.xxhash64("userId")
