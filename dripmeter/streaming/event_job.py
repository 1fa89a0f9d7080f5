"""Base class for event stream jobs, with deduplication and a quarantine for rejected rows."""

from abc import abstractmethod
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dripmeter.concurrency import run_concurrently
from dripmeter.operators.events import with_event_time_columns
from dripmeter.schemas import EVENTS_SCHEMA, TEXT, build_schema
from dripmeter.sources.filesystem import Location
from dripmeter.sources.scratch import temporary_folder
from dripmeter.sources.tables import BatchLog, save
from dripmeter.streaming.horizon import (
    deduplicate_event_stream,
    rejection_reason,
    late_rejection_reason,
)
from dripmeter.streaming.job import MicroBatchMergeJob


class EventJob(MicroBatchMergeJob):
    """Merges each batch's on-time events into tables and quarantines rejected rows with a reason.

    If a file arrives after newer ones, its events are accepted within the allowed lateness of the
    latest file. Older rows are ``out_of_order``, as their deduplication state may have expired.
    """

    def __init__(self, folder: Location):
        super().__init__(folder)
        self._refused = BatchLog(
            folder / "quarantine", build_schema(EVENTS_SCHEMA, reason=TEXT)
        )
        self._progress = folder / "progress"

    def counts_once(self) -> Column | None:
        """Return a predicate for events to deduplicate before ``fold``, using the state store."""
        return None

    def may_repeat(self) -> Column:
        """Return a predicate for events passed to ``fold`` with duplicates, using no state."""
        return F.lit(False)

    @abstractmethod
    def fold(self, events: DataFrame, batch_id: int) -> None:
        """Idempotently merge a batch of events, which include the event-time columns."""

    def quarantine(self) -> DataFrame:
        return self._refused.read()

    def prepare(self, stream: DataFrame) -> DataFrame:
        reason = rejection_reason().alias("reason")
        tagged_df = stream.select(
            *EVENTS_SCHEMA.names, reason, F.lit(False).alias("is_first")
        )
        if (needs_dedup := self.counts_once()) is None:
            return tagged_df
        deduplicated_df = deduplicate_event_stream(
            stream.where(needs_dedup)
        ).withColumn("is_first", F.lit(True))
        return tagged_df.unionByName(deduplicated_df, allowMissingColumns=True)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_max_date = self._date_reached_before(batch_id)
        is_first = F.col("is_first")
        is_accepted = F.col("reason").isNull()
        reason = F.coalesce("reason", late_rejection_reason(previous_max_date))
        should_keep = F.when(is_first, is_accepted).otherwise(
            ~is_accepted | self.may_repeat()
        )
        tagged_df = (
            batch_df.withColumn("reason", reason).where(should_keep).drop("is_first")
        )

        with temporary_folder(self.folder.spark, "batch") as folder:
            tagged_df = save(tagged_df, folder / "rows")
            events = with_event_time_columns(
                tagged_df.where(is_accepted).drop("reason")
            )

            def record_high_water_mark() -> None:
                batch_max_date = events.agg(F.max("file_date")).first()[0]
                if batch_max_date and batch_max_date > (previous_max_date or date.min):
                    (self._progress / f"{batch_id}.{batch_max_date}").touch()

            writes = [
                lambda: self.fold(events, batch_id),
                lambda: self._refused.write(
                    batch_id, tagged_df.where(~is_accepted).hint("rebalance")
                ),
                record_high_water_mark,
            ]
            run_concurrently(self.folder.spark, writes)

    def _date_reached_before(self, batch_id: int) -> date | None:
        markers = (name.split(".") for name in self._progress.names())
        return max(
            (
                date.fromisoformat(file_date)
                for marker_batch_id, file_date in markers
                if int(marker_batch_id) < batch_id
            ),
            default=None,
        )
