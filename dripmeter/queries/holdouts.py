"""Lift estimates and validity checks for holdout experiments."""

from pyspark.sql import DataFrame, SparkSession

from dripmeter.operators import holdouts
from dripmeter.sources.inputs import Inputs


def holdout_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each campaign's effect on opens in other campaigns, relative to its holdout group.

    A negative ``lift`` means the campaign cannibalizes opens from other campaigns.
    """
    inputs = Inputs(spark, data_dir)
    return holdouts.compute_cross_campaign_lift(
        inputs.events, inputs.holdout_assignments
    )


def holdout_validity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each holdout experiment for assignment compliance and baseline balance between arms.

    Leaked and unreached users dilute the lift. Unequal prior shares suggest faulty randomization.
    """
    inputs = Inputs(spark, data_dir)
    return holdouts.check_holdout_validity(inputs.events, inputs.holdout_assignments)
