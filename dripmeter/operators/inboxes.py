"""Skew-aware processing for transformations that need each user's rows co-located.

Regular users are shuffled once by id, so aggregates and windows whose keys include ``userId`` need
no further shuffle. A skewed (``flooded``) user would overload a single task that way, so those
users take a separate path that deduplicates in chunks and buckets windows by hour. Both paths
return the same rows; the choice affects only performance.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dripmeter.operators.events import filter_valid_events, with_event_time_columns
from dripmeter.operators.timelines import (
    Measure,
    with_earlier,
    with_preceding_aggs_by_hour,
)
from dripmeter.partitions import (
    SAMPLED_SHARE,
    in_portions,
    repartition_by_keys,
    estimate_tasks_by_count,
    estimate_tasks_by_size,
)
from dripmeter.schemas import EVENT_KEY, USER_CAMPAIGN_KEY
from dripmeter.session import get_shuffle_partitions

# Users with at most this many rows cannot overload a task, whatever their share of the input.
HARMLESS_ROWS = 5_000


@dataclass(frozen=True)
class Inboxes:
    """The ``rows`` of a group of users who are either all regular or all skewed (``flooded``)."""

    rows: DataFrame
    flooded: bool

    @cached_property
    def tasks(self) -> int:
        """Estimated number of tasks needed to process these rows."""
        return estimate_tasks_by_count(self.rows)

    def where(self, condition: Column) -> "Inboxes":
        return Inboxes(self.rows.where(condition), self.flooded)

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by user unless skewed. Callers should drop unused columns first."""
        return df if self.flooded else repartition_by_keys(df, "userId")

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df``, repartitioning regular users with ``gather``.

        Regular users' rows are sorted by the user-campaign key and then by the remaining columns,
        left to right, making duplicates adjacent. A window with that ordering needs no extra sort.
        """
        if self.flooded:
            return in_portions(df, df.columns, lambda chunk: chunk.distinct())
        dedup_window = Window.partitionBy(*USER_CAMPAIGN_KEY).orderBy(
            *df.drop(*USER_CAMPAIGN_KEY).columns
        )
        is_first = F.row_number().over(dedup_window) == F.rank().over(dedup_window)
        return (
            self.gather(df)
            .withColumn("is_first", is_first)
            .where("is_first")
            .drop("is_first")
        )

    def unique_events(self, *actions: str) -> DataFrame:
        """Return ``events.unique_events`` for these users, partitioned by user unless skewed."""
        return with_event_time_columns(
            self.distinct(filter_valid_events(self.rows, *actions).select(*EVENT_KEY))
        )

    def with_earlier(
        self, df: DataFrame, keys: list[str], *tiebreakers: str, **measures: Measure
    ) -> DataFrame:
        """Apply ``timelines.with_earlier``, or its hour-bucketed variant for skewed users."""
        if self.flooded:
            return with_preceding_aggs_by_hour(
                df, keys, *tiebreakers, tasks=self.tasks, **measures
            )
        return with_earlier(df, keys, *tiebreakers, **measures)


def per_user(df: DataFrame, transform: Callable[[Inboxes], DataFrame]) -> DataFrame:
    """Apply ``transform`` to regular and skewed users separately and union the results."""
    skewed_user_ids = flooded_users(df)
    if not skewed_user_ids:
        return transform(Inboxes(df, flooded=False))
    is_skewed = F.col("userId").isin(skewed_user_ids)
    regular_result = transform(Inboxes(df.where(~is_skewed), flooded=False))
    return regular_result.unionByName(
        transform(Inboxes(df.where(is_skewed), flooded=True))
    )


def flooded_users(df: DataFrame) -> list[str]:
    """Return the users estimated, from a sample of ids, to fill over half a shuffle partition.

    The threshold limits the result to two users per partition, regardless of input size.
    """
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession), estimate_tasks_by_size(df)
    )
    sample = df.select("userId").dropna().sample(SAMPLED_SHARE, seed=1)
    top_counts = (
        sample.rollup("userId")
        .count()
        .where(F.col("count") > HARMLESS_ROWS * SAMPLED_SHARE)
        .orderBy(F.desc("count"))
        .take(2 * num_partitions + 1)
    )
    counts_by_user = dict(top_counts)
    total = counts_by_user.pop(None, 0)
    return sorted(
        user_id
        for user_id, count in counts_by_user.items()
        if 2 * num_partitions * count > total
    )
