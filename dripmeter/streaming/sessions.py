"""Gap-based sessionization of each user's opens across all campaigns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from dripmeter.functions.actions import is_open
from dripmeter.functions.times import MINUTE, period_index, epoch_seconds_to_timestamp
from dripmeter.schemas import LONG, TEXT, build_schema
from dripmeter.sources.filesystem import Location
from dripmeter.sources.tables import BatchLog, RollingTable, TwoStageTable
from dripmeter.streaming.event_job import EventJob
from dripmeter.streaming.horizon import is_finalized

SESSION_GAP = 30 * MINUTE
SPAN_SCHEMA = build_schema(
    userId=TEXT, first=LONG, last=LONG, opens=LONG, campaigns=ArrayType(TEXT)
)


def aggregate_open_spans(opens: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Pre-aggregate opens into tumbling windows of ``gap_seconds``, which cannot span two sessions.

    This reduces even a heavily skewed user to a few dozen rows per day.
    """
    return (
        opens.groupBy("userId", period_index(F.col("second"), gap_seconds))
        .agg(
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            F.count("*").alias("opens"),
            F.collect_set("campaign").alias("campaigns"),
        )
        .select(*SPAN_SCHEMA.names)
    )


def merge_spans(spans: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Merge each user's spans that overlap or are at most ``gap_seconds`` apart."""
    user_window = Window.partitionBy("userId").orderBy("first")
    previous_max_end = F.max("last").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_pause", F.col("first") - previous_max_end > gap_seconds)
        .withColumn("session", F.count_if("after_pause").over(user_window))
        .groupBy("userId", "session")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("opens").alias("opens"),
            F.array_distinct(F.flatten(F.collect_list("campaigns"))).alias("campaigns"),
        )
        .drop("session")
    )


class OpenSessions(EventJob):
    """Sessionizes an event stream. A session stays pending while a late open can still update it.

    Spark's ``session_window`` would not emit a session until the watermark passes it, a week later.
    """

    def __init__(self, folder: Location, gap_seconds: int = SESSION_GAP):
        super().__init__(folder)
        self.gap = gap_seconds
        self._table = TwoStageTable(
            RollingTable(folder / "recent", SPAN_SCHEMA),
            BatchLog(folder / "final", SPAN_SCHEMA),
        )

    def counts_once(self) -> Column:
        return is_open()

    def fold(self, events: DataFrame, batch_id: int) -> None:
        def split_finalized(pending_df: DataFrame) -> tuple[DataFrame, DataFrame]:
            is_final = is_finalized(F.col("last") + self.gap, pending_df.select("last"))
            spans = pending_df.where(~is_final).unionByName(
                aggregate_open_spans(events, self.gap)
            )
            return pending_df.where(is_final), merge_spans(spans, self.gap)

        self._table.advance(batch_id, split_finalized)

    def read(self) -> DataFrame:
        sessions = self._table.settled().unionByName(self._table.pending())
        return sessions.select(
            "userId",
            epoch_seconds_to_timestamp(F.col("first")).alias("session_start"),
            epoch_seconds_to_timestamp(F.col("last")).alias("session_end"),
            "opens",
            F.size("campaigns").cast("long").alias("campaigns"),
        )
