"""Streaming ingestion of files and events into tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dripmeter import schemas
from dripmeter.functions.actions import is_failure
from dripmeter.functions.file_names import name_date, file_name_error
from dripmeter.functions.times import epoch_seconds_to_timestamp
from dripmeter.operators.files import build_file_log, explode_file_records
from dripmeter.schemas import DATE, EVENT_KEY, TEXT, TIME, Feed, build_schema
from dripmeter.session import with_defaults
from dripmeter.sources import landing
from dripmeter.sources.filesystem import Location
from dripmeter.sources.tables import BatchLog
from dripmeter.sources.watch import get_batch_files
from dripmeter.streaming.event_job import EventJob
from dripmeter.streaming.job import MicroBatchMergeJob


class _FileLoadStore:
    """Stores ingested files by batch: their parsed contents and a log with one row per file."""

    def __init__(self, folder: Location, feed: Feed):
        self.feed = feed
        content_schema = build_schema(
            schemas.RECORD_LINEAGE, feed.record, file_date=DATE
        )
        self.contents = BatchLog(folder / "contents", content_schema)
        self.log = BatchLog(folder / "file_log", schemas.FILE_LOG)

    def add(self, batch_id: int, file_names: DataFrame, file_bodies: DataFrame) -> None:
        file_name = F.col("file_name")
        name_error = file_name_error(file_name, self.feed.name)
        files = file_bodies.withColumns(
            {
                "file_date": name_date(file_name),
                "body": F.when(name_error.isNull(), F.col("body")),
            }
        )
        contents = self.contents.write(
            batch_id, explode_file_records(files, self.feed.record)
        )
        file_log = build_file_log(contents, file_names)
        self.log.write(
            batch_id, file_log.withColumn("reason", F.coalesce(name_error, "reason"))
        )


class FileIngestionJob(MicroBatchMergeJob):
    """Ingests each file of a feed exactly once from ``read_file_stream(landing_folder)``.

    Each batch processes only its own files. Files with unscannable names are loaded afterwards.
    """

    def __init__(
        self,
        folder: Location,
        landing_folder: Location,
        feed: Feed = schemas.ENGAGEMENT_FEED,
    ):
        super().__init__(folder)
        self.landing = landing_folder
        self.feed = feed
        self._streamed = _FileLoadStore(folder, feed)
        self._swept = _FileLoadStore(folder / "swept", feed)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        file_names = get_batch_files(self.checkpoint, batch_id)
        is_unscannable = F.col("file_name").rlike(landing.UNSCANNABLE_NAME_REGEX)
        if not file_names.where(is_unscannable).isEmpty():
            # A name that looks like a glob makes the file source duplicate the batch's other files.
            batch_df = batch_df.dropDuplicates(["file_name"])
        self._streamed.add(batch_id, file_names.where(~is_unscannable), batch_df)
        self._sweep()

    def catch_up(self, stream: DataFrame) -> None:
        super().catch_up(stream)
        self._sweep()

    def read(self) -> DataFrame:
        """Return the raw records with their ``file_name`` and ``file_date``."""
        contents = self._streamed.contents.read().union(self._swept.contents.read())
        records = contents.where(F.col("position").isNotNull())
        return records.select("file_name", "file_date", *self.feed.record.names)

    def unusable_files(self) -> DataFrame:
        file_log = self._streamed.log.read().union(self._swept.log.read())
        return file_log.where(F.col("reason").isNotNull()).select("file_name", "reason")

    def _sweep(self) -> None:
        if not (unscannable_files := landing.list_unscannable_files(self.landing)):
            return
        spark = with_defaults(
            self.folder.spark, landing.get_read_conf(self.folder.spark)
        )
        batch_id = self._swept.log.next_batch()
        loaded_files = self._swept.log.read(through=batch_id - 1)
        new_files = landing.create_file_names_df(spark, unscannable_files).join(
            loaded_files, "file_name", "left_anti"
        )
        if not new_files.isEmpty():
            self._swept.add(
                batch_id, new_files, landing.fetch_files(new_files, self.landing)
            )


class EventIngestionJob(EventJob):
    """Appends deduplicated, on-time events to a table, excluding delivery failures."""

    ROW = build_schema(**dict.fromkeys(EVENT_KEY, TEXT), event_time=TIME)

    def __init__(self, folder: Location):
        super().__init__(folder)
        self._events = BatchLog(folder / "events", self.ROW)

    def counts_once(self) -> Column:
        return ~is_failure()

    def fold(self, events: DataFrame, batch_id: int) -> None:
        self._events.write(
            batch_id,
            events.withColumn(
                "event_time", epoch_seconds_to_timestamp(F.col("second"))
            ),
        )

    def read(self) -> DataFrame:
        return self._events.read()
