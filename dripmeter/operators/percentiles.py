"""Exact percentiles per group, without collecting a group's values in memory."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def build_histogram(
    df: DataFrame, keys: list[str], value: Column, *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct ``value``, for ``percentile`` to aggregate.

    ``frequency`` is 0 for the null value. Only distinct values are sorted, so the cost of a group
    depends on its value cardinality rather than its row count.
    """
    bins = (
        df.withColumn("value", value)
        .groupBy(*keys, "value")
        .agg(F.count("value").alias("frequency"), *extra_aggs)
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("value")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bins.withColumns(
        {
            "values_through": F.sum("frequency").over(cumulative_window),
            "values_in_all": F.sum("frequency").over(group_window),
        }
    )


def percentile(fraction: float) -> Column:
    """Aggregate ``build_histogram`` output into a linearly interpolated percentile.

    The result is null for a group with no non-null values.
    """

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("values_through") > position, F.col("value")))

    position = (F.col("values_in_all") - 1) * fraction
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))
