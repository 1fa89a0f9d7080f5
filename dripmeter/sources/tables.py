"""Parquet tables with idempotent writes.

No write targets a folder that its own input reads from, so a failed write never destroys the data
needed to retry it.
"""

import math
from collections.abc import Callable
from datetime import date
from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dripmeter.concurrency import run_concurrently
from dripmeter.functions.names import columns
from dripmeter.schemas import DATE, build_schema
from dripmeter.session import with_defaults
from dripmeter.sources.filesystem import Location, StorageError

SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    # Row groups are the unit of read parallelism. A default-sized one would hold ten million rows.
    "parquet.block.row.count.limit": str(2**17),
    # These columns have high cardinality, so dictionary encoding only adds overhead.
    "parquet.enable.dictionary#userId": "false",
    "parquet.enable.dictionary#eventTimestamp": "false",
}
# Each task writes one file per partition folder. Up to this many, that is cheaper than a shuffle.
FOLDER_COUNT_THRESHOLD = 16
# Tasks sort by partition column before writing. Default-sized input splits would spill to disk.
SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "1m",
}


def write(rows: DataFrame, folder: Location) -> None:
    """Overwrite ``folder``, which holds a single date, batch or version, with ``rows``."""
    rows.write.mode("overwrite").options(
        **SUCCESS_MARKER_OPTIONS, **PARQUET_WRITE_OPTIONS
    ).parquet(folder.path)


def read(folder: Location, schema: StructType) -> DataFrame:
    """Read the Parquet data under ``folder``, or return an empty DataFrame if it does not exist."""
    if not folder.exists():
        return empty(folder, schema)
    return _select_schema_columns(
        folder.spark.read.schema(schema).parquet(folder.path), schema
    )


def _select_schema_columns(rows: DataFrame, schema: StructType) -> DataFrame:
    return (
        rows if rows.columns == schema.names else rows.select(*columns(*schema.names))
    )


def save(rows: DataFrame, folder: Location, *partition_by: str) -> DataFrame:
    """Write ``rows`` to a folder that does not exist yet, and read them back."""
    writer = rows.write.options(**PARQUET_WRITE_OPTIONS)
    writer.parquet(folder.path, partitionBy=list(partition_by) or None)
    return read(folder, rows.schema)


def repartition_for_write(
    rows: DataFrame, partition_column: str, num_folders: float = math.inf
) -> DataFrame:
    """Rebalance ``rows`` by ``partition_column`` if ``num_folders`` exceeds the threshold.

    Large partitions are split across several tasks.
    """
    return (
        rows
        if num_folders <= FOLDER_COUNT_THRESHOLD
        else rows.hint("rebalance", partition_column)
    )


def empty(folder: Location, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return _create_empty_df(folder.spark, schema).toDF(*schema.names)


@lru_cache(maxsize=64)
def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = [F.lit(None).cast(field.dataType) for field in schema]
    return spark.range(0).select(*null_columns).limit(0)


def require_committed(folder: Location) -> Location:
    if not (folder / SUCCESS_MARKER).exists():
        raise StorageError(f"{folder.path} is missing or was not written to its end")
    return folder


class DatedTable:
    """A date-partitioned table. Writing a date overwrites only that partition."""

    def __init__(self, folder: Location, date_column: str, row_schema: StructType):
        self.folder = folder
        self.date_column = date_column
        self.row = row_schema

    def replace(self, partition_date: date, rows: DataFrame) -> None:
        """Overwrite the partition for ``partition_date`` with ``rows``, which may be empty."""
        write(_select_schema_columns(rows, self.row), self.folder_of(partition_date))

    def replace_days(self, rows: DataFrame, num_dates: float = math.inf) -> None:
        """Overwrite every date in ``rows`` in one job. Pass ``num_dates`` if the count is known."""
        dated_df = rows.select(*self.row.names, self.date_column)
        self._write_days(repartition_for_write(dated_df, self.date_column, num_dates))

    def fill(self, rows: DataFrame, dates: list[date]) -> None:
        """Initialize the table with ``dates`` in one job, committing each as ``replace`` would."""
        self.replace_days(rows, len(dates))
        self._mark_finished(dates)

    def fill_from(
        self, source: "DatedTable", transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Like ``fill``, using ``transform`` on ``source``, whose partitioning avoids a shuffle."""
        folder = Location(
            with_defaults(source.folder.spark, SMALL_SPLIT_CONF), source.folder.path
        )
        rows = transform(DatedTable(folder, source.date_column, source.row).read())
        self._write_days(rows.select(*self.row.names, self.date_column))
        self._mark_finished(source.days())

    def read(self) -> DataFrame:
        """Read all partitions, including the date column. Filtering on it prunes partitions."""
        return read(self.folder, build_schema(self.row, **{self.date_column: DATE}))

    def read_day(self, partition_date: date, *other_dates: date) -> DataFrame:
        """Read the given date partitions. Raise ``StorageError`` if any is not committed."""
        paths = [
            require_committed(self.folder_of(day)).path
            for day in (partition_date, *other_dates)
        ]
        return self.folder.spark.read.schema(self.row).parquet(*paths)

    def days(self) -> list[date]:
        partition_values = (
            name.removeprefix(f"{self.date_column}=") for name in self.folder.names()
        )
        return [
            date.fromisoformat(value)
            for value in partition_values
            if value[:1].isdigit()
        ]

    def folder_of(self, partition_date: date) -> Location:
        return self.folder / f"{self.date_column}={partition_date.isoformat()}"

    def _write_days(self, rows: DataFrame) -> None:
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.options(**PARQUET_WRITE_OPTIONS).parquet(
            self.folder.path, partitionBy=self.date_column
        )

    def _mark_finished(self, dates: list[date]) -> None:
        for partition_date in dates:
            (self.folder_of(partition_date) / SUCCESS_MARKER).touch()


class BatchLog:
    """An append-only table with one partition per batch, so a retried batch overwrites itself."""

    def __init__(self, folder: Location, row_schema: StructType):
        self.folder = folder
        self.row = row_schema

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch and read it back."""
        write(rows.select(*self.row.names), self._folder_of(batch_id))
        return read(self._folder_of(batch_id), self.row)

    def read(self, after: float = -math.inf, through: float = math.inf) -> DataFrame:
        """Read the batches with ``after < batch_id <= through``, or all batches by default."""
        paths = [
            self._folder_of(batch_id).path for batch_id in self.batches(after, through)
        ]
        if not paths:
            return empty(self.folder, self.row)
        return self.folder.spark.read.schema(self.row).parquet(*paths)

    def batches(self, after: float = -math.inf, through: float = math.inf) -> list[int]:
        batch_ids = (
            int(name.removeprefix("batch=")) for name in self.folder.names("batch=*")
        )
        return sorted(batch_id for batch_id in batch_ids if after < batch_id <= through)

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 if there is none."""
        descending_ids = reversed(self.batches())
        committed_ids = (
            n for n in descending_ids if (self._folder_of(n) / SUCCESS_MARKER).exists()
        )
        return next(committed_ids, -1) + 1

    def _folder_of(self, batch_id: int) -> Location:
        return self.folder / f"batch={batch_id}"


class RollingTable:
    """A versioned table that is rewritten in full and retains its latest three versions.

    A new version overwrites the oldest slot and is committed with a marker file. Until then,
    readers see the previous version.
    """

    NO_VERSION = -1
    _SLOTS = ("a", "b", "c")
    _LABEL = "_VERSION_"

    def __init__(self, folder: Location, row_schema: StructType):
        self.folder = folder
        self.row = row_schema

    def version(self) -> int:
        return self._slots()[-1][0]

    def read(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        version, slot = self._slots()[-1]
        if version == self.NO_VERSION:
            return empty(self.folder, self.row)
        return read(self.folder / slot, self.row)

    def advance(
        self,
        version: int,
        update: Callable[[DataFrame], DataFrame],
        *concurrent_actions: Callable[[], object],
    ) -> bool:
        """Commit ``update(current rows)`` as ``version``, unless that version was already reached.

        ``concurrent_actions`` run alongside the write and must also succeed for it to commit.
        """
        slots = self._slots()
        if version <= slots[-1][0]:
            return False
        target = self.folder / slots[0][1]
        updated_df = update(self.read()).select(*self.row.names)
        run_concurrently(
            self.folder.spark, [partial(write, updated_df, target), *concurrent_actions]
        )
        (target / f"{self._LABEL}{version}").touch()
        return True

    def _slots(self) -> list[tuple[int, str]]:
        """Return ``(version, slot)`` pairs, oldest first."""
        return sorted((self._version_in(slot), slot) for slot in self._SLOTS)

    def _version_in(self, slot: str) -> int:
        markers = (self.folder / slot).names(f"{self._LABEL}*")
        return int(markers[0].removeprefix(self._LABEL)) if markers else self.NO_VERSION


class TwoStageTable:
    """Holds pending rows until they are finalized and moved, exactly once, to an append-only table.

    Each update appends the finalized rows and writes a new version of the pending rows. Finalized
    rows become visible only when that version commits, so every row is in exactly one table.
    """

    def __init__(self, pending_table: RollingTable, finalized_table: BatchLog):
        self._pending = pending_table
        self._settled = finalized_table

    def version(self) -> int:
        return self._pending.version()

    def advance(
        self, version: int, split: Callable[[DataFrame], tuple[DataFrame, DataFrame]]
    ) -> bool:
        """Idempotently commit the ``(finalized, pending)`` result of ``split(pending rows)``."""
        if version <= self.version():
            return False
        finalized_df, pending_df = split(self.pending())
        write_finalized = partial(self._settled.write, version, finalized_df)
        return self._pending.advance(version, lambda _: pending_df, write_finalized)

    def pending(self) -> DataFrame:
        return self._pending.read()

    def settled(self) -> DataFrame:
        return self._settled.read(through=self.version())
