"""Model queries. Predictive models hold out the latest days and also return the actual outcome."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from dripmeter.models import outlook
from dripmeter.models.forecast import forecast_opens
from dripmeter.models.open_propensity import score_deliveries
from dripmeter.models.recommendations import recommend_campaigns
from dripmeter.models.segments import segment_users
from dripmeter.models.send_time import best_send_hours
from dripmeter.models.uplift import estimate_step_uplift
from dripmeter.run_dates import collect_max_file_date
from dripmeter.sources.inputs import Inputs


def open_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the 24-hour open probability for the last week of deliveries with a full 24 hours.

    Returns one row per delivery. That week is held out, so ``opened`` can be used for evaluation.
    """
    events_df = Inputs(spark, data_dir).events
    return score_deliveries(
        events_df, _get_holdout_start_date(events_df, days=8), days=7
    )


def completion_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that users who were mid-campaign two weeks ago have completed it.

    Returns one row per user and campaign. Uses only data available at the cutoff, and ``completed``
    is the actual outcome.
    """
    inputs = Inputs(spark, data_dir)
    cutoff = _get_holdout_start_date(inputs.events, outlook.HORIZON_DAYS)
    return outlook.predict_completions(inputs.events, inputs.listings, cutoff)


def user_lapse_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that users who were engaged two weeks ago have had no opens since.

    Helps target users before they churn. Uses only data available at the cutoff, and ``lapsed`` is
    the actual outcome.
    """
    events_df = Inputs(spark, data_dir).events
    return outlook.predict_lapses(
        events_df, _get_holdout_start_date(events_df, outlook.HORIZON_DAYS)
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by message volume, open rate and recency.

    Returns one row per user with at least one delivery. Segment numbers are arbitrary labels.
    """
    return segment_users(Inputs(spark, data_dir).events)


def campaign_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five active campaigns for each engaged user, as of two weeks ago.

    Returns one row per user and rank (``place``). Excludes campaigns the user was already sent.
    """
    events_df = Inputs(spark, data_dir).events
    return recommend_campaigns(events_df, _get_holdout_start_date(events_df, days=14))


def daily_opens_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each active campaign's daily opens for the last week using only earlier data.

    Returns one row per campaign and day, with the forecast and ``actual_opens``.
    """
    inputs = Inputs(spark, data_dir)
    return forecast_opens(
        inputs.events, inputs.listings, _get_holdout_start_date(inputs.events, days=7)
    )


def step_addition_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the incremental opens and lapses caused by each added campaign step.

    Returns one row per step addition, using similar users in unchanged campaigns as controls. The
    estimates are observational, so interpret them together with their errors.
    """
    inputs = Inputs(spark, data_dir)
    return estimate_step_uplift(inputs.events, inputs.listings)


def personal_send_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the send hour at which each user is most likely to open a message promptly.

    Users with no established pattern fall back to the best hour across all users.
    """
    return best_send_hours(Inputs(spark, data_dir).events)


def _get_holdout_start_date(events: DataFrame, days: int) -> date:
    """Return the first date of the ``days``-day window ending on the latest file date."""
    return collect_max_file_date(events) - timedelta(days=days - 1)
