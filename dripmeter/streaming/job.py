"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dripmeter.sources.filesystem import Location


class MicroBatchMergeJob(ABC):
    """Merges each micro-batch into persisted tables, versioned by batch ID.

    The tables and checkpoint share one folder, from which the job resumes.
    """

    def __init__(self, folder: Location):
        self.folder = folder
        self.checkpoint = folder / "checkpoints/merge"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``merge``."""
        return stream

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch. Must be idempotent, as a batch may be replayed after a crash."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start processing ``stream``, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.merge)
        )
        writer = writer.trigger(**trigger) if trigger else writer
        return writer.start(checkpointLocation=self.checkpoint.path)

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        query = self.start(stream, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
