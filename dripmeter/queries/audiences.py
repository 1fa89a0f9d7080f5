"""User engagement and audience analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from dripmeter.operators import audiences, users
from dripmeter.sources.inputs import Inputs


def user_engagement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one engagement profile per user across all campaigns.

    Used for targeting. Includes message counts, open rate, days since the last open and the
    most-opened campaign.
    """
    return users.build_user_profiles(Inputs(spark, data_dir).events)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention for each campaign, based on opens.

    Users are assigned to a cohort by the week of their first delivery. Returns one row per
    campaign, cohort and week offset.
    """
    return users.compute_weekly_retention(Inputs(spark, data_dir).events)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct openers per campaign and day over rolling 1-, 7- and 28-day windows.

    Counts are exact and use the event date rather than the file date.
    """
    return users.count_rolling_openers(Inputs(spark, data_dir).events)


def top_users_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the most opens in each campaign.

    A high ``open_share`` indicates a test inbox or bot that inflates the campaign's average.
    """
    return users.get_top_openers(Inputs(spark, data_dir).events)


def campaign_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often and how quickly users transition from one campaign to the next.

    Each user's campaigns are ordered by first open. Returns one row per source and destination
    campaign.
    """
    return users.compute_campaign_transitions(Inputs(spark, data_dir).events)


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recipients and openers shared by each pair of campaigns.

    Used to find campaigns that compete for the same users. Counts are exact. Returns one row per
    pair with at least one shared user.
    """
    return audiences.shared_audiences(Inputs(spark, data_dir).events)


def audience_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's open rate, adjusted for its recipients' baseline engagement.

    A campaign sent to highly engaged users has a ``raw_rate`` above its ``adjusted_rate``.
    """
    return audiences.adjusted_open_rates(Inputs(spark, data_dir).events)


def lookalike_audience_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users by their similarity to the largest campaign's openers.

    Used to expand that campaign's audience. Returns one row per user with opens only in other
    campaigns.
    """
    return audiences.lookalike_scores(Inputs(spark, data_dir).events)


def greedy_reach_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten campaigns using greedy maximum coverage of distinct openers.

    Each iteration selects the campaign that adds the most new openers. The result is an
    approximation and is not guaranteed to be optimal.
    """
    return audiences.maximize_reach(Inputs(spark, data_dir).events)
