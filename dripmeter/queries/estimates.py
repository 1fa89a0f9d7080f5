"""Approximate queries based on fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from dripmeter.operators import sketches
from dripmeter.sources.inputs import Inputs
from dripmeter.sources.scratch import materialize


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a sketch per campaign and day, then merge them to estimate reach rollups.

    Estimates are typically within 1% of the exact distinct user count.
    """
    sketches_df = sketches.build_daily_reach_sketches(Inputs(spark, data_dir).events)
    return sketches.estimate_reach(materialize(sketches_df, "reach-sketches"))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a sketch per campaign and estimate the audience overlap of each campaign pair.

    The error is relative to the union size, so small overlaps of large campaigns are imprecise.
    """
    sketches_df = sketches.audience_sketches(Inputs(spark, data_dir).events)
    return sketches.estimate_overlaps(materialize(sketches_df, "audience-sketches"))


def approx_open_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the delivery-to-open delay per campaign.

    Repeat opens of a message are included. The open count is exact.
    """
    return sketches.estimate_open_delays(Inputs(spark, data_dir).events)


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect heavy hitters in the raw feed, such as test inboxes and bots.

    Finds every user with more than 1 in 2,000 raw rows without keeping a count per user.
    """
    return sketches.estimate_heavy_users(Inputs(spark, data_dir).events)
