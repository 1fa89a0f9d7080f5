"""Reminder candidates: messages that were delivered but not opened."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dripmeter.functions.actions import DELIVERED, OPENED
from dripmeter.functions.times import (
    DAY,
    date_to_epoch_seconds,
    epoch_seconds_to_timestamp,
)
from dripmeter.operators.inboxes import per_user
from dripmeter.operators.messages import delivered_messages, is_opened_within
from dripmeter.schemas import EVENTS_SCHEMA, USER_CAMPAIGN_KEY, TEXT, TIME, build_schema
from dripmeter.sources.filesystem import Location, StorageError
from dripmeter.sources.tables import BatchLog, RollingTable, TwoStageTable, empty
from dripmeter.streaming.event_job import EventJob
from dripmeter.streaming.horizon import (
    watermark_second,
    is_on_time,
    filter_on_time_events,
)


class ReminderCandidates(EventJob):
    """Emits each delivery that was not opened within ``timeout_seconds``, exactly once.

    A delivery is finalized once no late open can change the outcome. Until then it stays in a
    table of pending deliveries and opens, whose size is bounded by the allowed lateness.
    """

    ROW = build_schema(userId=TEXT, campaign=TEXT, delivered_at=TIME, due_at=TIME)
    _CLOSING_BATCH = 2**62

    def __init__(self, folder: Location, timeout_seconds: int = DAY):
        super().__init__(folder)
        self.patience = timeout_seconds
        self._table = TwoStageTable(
            RollingTable(folder / "undecided", EVENTS_SCHEMA),
            BatchLog(folder / "candidates", self.ROW),
        )

    def may_repeat(self) -> Column:
        return F.col("action").isin(DELIVERED, OPENED)

    def fold(self, events: DataFrame, batch_id: int) -> None:
        if self._table.version() == self._CLOSING_BATCH:
            raise StorageError(
                f"{self.folder.path} was closed and takes no more events"
            )
        if max_file_date := events.agg(F.max("file_date")).first()[0]:
            self._decide(batch_id, events, watermark_second(F.lit(max_file_date)))

    def close(self, end_date: date) -> None:
        """Finalize deliveries due by the feed's ``end_date`` without waiting for late events."""
        empty_df = empty(self.folder, EVENTS_SCHEMA)
        self._decide(
            self._CLOSING_BATCH, empty_df, date_to_epoch_seconds(F.lit(end_date)) + DAY
        )

    def read(self) -> DataFrame:
        return self._table.settled()

    def _decide(self, batch_id: int, new_events: DataFrame, watermark: Column) -> None:
        second = F.col("second")
        due_second = second + self.patience

        def split_finalized(pending_df: DataFrame) -> tuple[DataFrame, DataFrame]:
            events = pending_df.unionByName(new_events.select(*EVENTS_SCHEMA.names))
            messages = per_user(
                events,
                lambda user_events: delivered_messages(user_events.where(is_on_time())),
            )
            candidates = messages.where(
                ~is_opened_within(self.patience) & (due_second < watermark)
            ).select(
                *USER_CAMPAIGN_KEY,
                epoch_seconds_to_timestamp(second).alias("delivered_at"),
                epoch_seconds_to_timestamp(due_second).alias("due_at"),
            )
            # On-time events are never dated after their file, so skip older files before parsing.
            file_end_second = date_to_epoch_seconds(F.col("file_date")) + DAY
            recent_events = events.where(file_end_second + self.patience > watermark)
            return candidates, filter_on_time_events(
                recent_events, DELIVERED, OPENED
            ).where(due_second >= watermark)

        self._table.advance(batch_id, split_finalized)
