"""Looking back and ahead in time per key, when one key may hold a large share of all rows.

A plain window sends all rows of a key to one task. Apart from ``with_earlier``, the functions here
cut a key's rows into periods instead. *Marks* are rows aggregated to one per key and ``second``,
so a period of them is never longer than its number of seconds, whatever the volume.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dripmeter.functions.times import HOUR, WEEK, period_index
from dripmeter.partitions import repartition_by_keys

# An aggregate that can be applied to its own partial results, and the value to aggregate.
Measure = tuple[Callable[[str], Column], Column]


def with_earlier(
    rows: DataFrame, keys: list[str], *ties: str, **measures: Measure
) -> DataFrame:
    """Add each measure, taken over all earlier rows of the key; null if there are none.

    Rows are ordered by ``second`` and then by the ``ties``, nulls first. Without ``ties``, no row
    of the same second is earlier.
    """
    earlier = _preceding_rows_window(keys, "second", *ties)
    return rows.withColumns(_values(measures)).withColumns(
        _aggregate_over_window(earlier, measures)
    )


def with_preceding_aggs_by_hour(
    rows: DataFrame, keys: list[str], *ties: str, tasks: int = 1, **measures: Measure
) -> DataFrame:
    """``with_earlier`` for keys that are too large for one task, spread over ``tasks``.

    Each hour is a window of its own, led by a helper row with the totals of the hours before it.
    """
    hourly = rows.withColumns(
        {"hour": period_index(F.col("second"), HOUR), **_values(measures)}
    )
    carried = (
        hourly.groupBy(*keys, "hour")
        .agg(*[combine(name).alias(name) for name, (combine, _) in measures.items()])
        .withColumns(
            _aggregate_over_window(_preceding_rows_window(keys, "hour"), measures)
        )
    )
    return (
        repartition_by_keys(
            hourly.unionByName(carried, allowMissingColumns=True),
            *keys,
            "hour",
            tasks=tasks
        )
        .withColumns(
            _aggregate_over_window(
                _preceding_rows_window([*keys, "hour"], "second", *ties), measures
            )
        )
        .where(F.col("second").isNotNull())
        .drop("hour")
    )


def with_trailing_week_sum(
    marks: DataFrame, keys: list[str], amount: str, name: str
) -> DataFrame:
    """Add ``name``: the key's total ``amount`` from one week to one second before the mark.

    A sliding frame is summed afresh for every row. Here a mark also appears a week later, when it
    expires, and a running sum of arrivals less expiries takes linear time.
    """
    expires = F.col("expires")
    moments = (
        marks.withColumn("expires", F.explode(F.lit([False, True])))
        .withColumn("second", F.col("second") + F.when(expires, WEEK).otherwise(0))
        .withColumn("week", period_index(F.col("second"), WEEK))
    )
    week = Window.partitionBy(*keys, "week").orderBy("second", expires)
    whole = week.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = week.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inherited = F.sum(F.when(expires, F.col(amount)).otherwise(0)).over(whole)
    change = F.sum(F.when(expires, -F.col(amount)).otherwise(F.col(amount))).over(
        so_far
    )
    return (
        moments.withColumn(name, inherited + change - F.col(amount))
        .where(~expires)
        .drop("expires", "week")
    )


def _values(measures: dict[str, Measure]) -> dict[str, Column]:
    return {name: value for name, (_, value) in measures.items()}


def _preceding_rows_window(keys: list[str], time: str, *ties: str) -> WindowSpec:
    in_order = Window.partitionBy(*keys).orderBy(time, *ties)
    between = in_order.rowsBetween if ties else in_order.rangeBetween
    return between(Window.unboundedPreceding, -1)


def _aggregate_over_window(
    rows: WindowSpec, measures: dict[str, Measure]
) -> dict[str, Column]:
    return {name: combine(name).over(rows) for name, (combine, _) in measures.items()}
