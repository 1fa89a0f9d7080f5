"""Streaming detection of when each user completes a campaign."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dripmeter.functions.actions import is_open
from dripmeter.functions.times import epoch_seconds_to_timestamp
from dripmeter.operators.campaigns import step_count_versions
from dripmeter.operators.progress import deduplicate_completions, find_first_completions
from dripmeter.schemas import INT, LONG, USER_CAMPAIGN_KEY, TEXT, build_schema
from dripmeter.sources.filesystem import Location
from dripmeter.sources.shelves import RollingBucketedTable
from dripmeter.streaming.event_job import EventJob
from dripmeter.streaming.horizon import is_finalized

_OPEN_TIME_SCHEMA = build_schema(userId=TEXT, campaign=TEXT, second=LONG)


class CompletionAlerts(EventJob):
    """Maintains a table of completions, using the step count effective on the date of each open.

    A late open can make a completion earlier, so recent opens are stored per second. Finalized
    opens are compacted into one row per user and campaign. Each batch rewrites only the affected
    buckets and re-evaluates only the user-campaign pairs with new opens.
    """

    def __init__(self, folder: Location, listings: DataFrame):
        super().__init__(folder)
        self._steps = step_count_versions(listings)
        self._opens = RollingBucketedTable(
            folder / "opens", build_schema(_OPEN_TIME_SCHEMA, opens=LONG)
        )
        self._completions = RollingBucketedTable(
            folder / "completions",
            build_schema(_OPEN_TIME_SCHEMA, open_count=LONG, number_of_steps=INT),
        )

    def counts_once(self) -> Column:
        return is_open()

    def fold(self, events: DataFrame, batch_id: int) -> None:
        second = F.col("second")
        new_opens = events.select(
            *USER_CAMPAIGN_KEY,
            second,
            F.lit(1).alias("opens"),
            second.alias("kept_second")
        )
        buckets = self._opens.table.shelves_of(events)

        def merge_opens(existing_df: DataFrame) -> DataFrame:
            is_final = is_finalized(second, existing_df.select(second))
            return (
                existing_df.withColumn("kept_second", F.when(~is_final, second))
                .unionByName(new_opens)
                .groupBy(*USER_CAMPAIGN_KEY, "kept_second")
                .agg(F.max(second).alias("second"), F.sum("opens").alias("opens"))
            )

        def merge_completions(existing_df: DataFrame) -> DataFrame:
            affected_opens = self._opens.read(buckets).join(
                events.select(*USER_CAMPAIGN_KEY).distinct(), USER_CAMPAIGN_KEY, "semi"
            )
            return deduplicate_completions(
                existing_df.unionByName(
                    find_first_completions(affected_opens, self._steps)
                )
            )

        self._opens.advance(batch_id, buckets, merge_opens)
        self._completions.advance(batch_id, buckets, merge_completions)

    def read(self) -> DataFrame:
        completed_at = epoch_seconds_to_timestamp(F.col("second")).alias("completed_at")
        return self._completions.read().select(
            *USER_CAMPAIGN_KEY, completed_at, "open_count", "number_of_steps"
        )
