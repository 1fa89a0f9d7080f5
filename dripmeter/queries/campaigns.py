"""Campaign snapshot and change history queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dripmeter.operators import campaigns
from dripmeter.plans.campaign_history import ChangeHistory, DailyHistory
from dripmeter.run_dates import collect_max_file_date
from dripmeter.sources.inputs import Inputs
from dripmeter.sources.scratch import create_scratch_folder


def load_all_snapshots(inputs: Inputs) -> DataFrame:
    """Combine carried-over snapshots and all listings into the history the daily runs produce."""
    return campaigns.daily_snapshots(inputs.listings, inputs.carried_snapshots)


def campaign_snapshot_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append daily listing snapshots to the carried-over history and return the stored table.

    Returns one row per campaign and date, even if the campaign is unchanged. User state is joined
    to these rows on exact date.
    """
    inputs = Inputs(spark, data_dir)
    history = DailyHistory(create_scratch_folder(spark, "campaign-history"))
    history.add(
        inputs.carried_snapshots.unionByName(
            campaigns.flatten_dated_listings(inputs.listings)
        )
    )
    return history.read()


def campaign_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 campaign history incrementally and return its versions.

    Loads snapshots before the latest listing date, then merges in the rest. Only changes are
    stored, since most snapshots repeat the previous day. Each version covers
    ``[valid_from, valid_to)``, including dates without a listing.
    """
    inputs = Inputs(spark, data_dir)
    history = ChangeHistory(create_scratch_folder(spark, "campaign-changes"))
    is_historical = F.col("snapshot_date") < collect_max_file_date(inputs.listings)
    for predicate in (is_historical, ~is_historical):
        history.extend(load_all_snapshots(inputs).where(predicate))
    return history.read()


def campaign_list_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes between consecutive daily campaign listings.

    Returns one row per campaign, date and change type: listed, delisted, renamed, rescheduled,
    steps added or steps removed.
    """
    return campaigns.diff_daily_listings(Inputs(spark, data_dir).listings)


def campaign_step_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every campaign step with its template and the number of campaigns using that template.

    A step whose template was replaced has one row per template. ``added_later`` flags entries that
    were not in the campaign's first listing.
    """
    return campaigns.step_catalog(Inputs(spark, data_dir).listings)
