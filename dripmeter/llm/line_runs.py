"""Store all line hashes seen so far as levelled runs of sorted, bucketed Parquet files.

All runs use the same bucketing, so sort-merge joins with a new batch shuffle only the batch. Runs
are immutable, and partially written runs are ignored.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dripmeter.sources.filesystem import Location, StorageError
from dripmeter.sources.tables import SUCCESS_MARKER_OPTIONS, SUCCESS_MARKER

_RUN_SCHEMA = "hash binary, documents long, owner long"
_RUN_NAME = re.compile(r"batches-(\d+)-(\d+)-level-(\d+)-buckets-(\d+)-\w+")


@dataclass(frozen=True)
class Run:
    """A sorted run covering batches ``first`` to ``last``, compacted ``level`` times."""

    name: str
    first: int
    last: int
    level: int
    buckets: int


class LineRuns:
    """Tracks each hash's ``documents`` count and the ``owner`` from the first batch containing it.

    Every ``fan_in`` runs at one level are compacted into one run at the next, so both the runs read
    per batch and the rewrites per entry grow logarithmically with the history.
    """

    def __init__(self, folder: Location, buckets: int, fan_in: int = 3):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self.folder = folder
        self.buckets = buckets
        self.fan_in = fan_in

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first. Any other run in the folder may be deleted."""
        matches = filter(None, map(_RUN_NAME.fullmatch, self.folder.names()))
        all_runs = [Run(match[0], *map(int, match.groups())) for match in matches]
        active_runs: list[Run] = []
        for run in sorted(all_runs, key=lambda run: (run.first, -run.last)):
            if run.buckets != self.buckets:
                raise StorageError(
                    f"{self.folder.path} was written with {run.buckets} buckets"
                )
            if (
                not active_runs or run.first > active_runs[-1].last
            ) and self._is_finished(run):
                active_runs.append(run)
        return active_runs

    def add(self, batch_id: int, batch: DataFrame) -> None:
        """Add a batch, skipping it if its zero-based ``batch_id`` has already been added.

        ``batch`` must have one row per hash. Only previously unseen hashes keep the batch's owner.
        """
        runs = self.runs()
        next_batch_id = runs[-1].last + 1 if runs else 0
        if batch_id > next_batch_id:
            raise StorageError(
                f"batch {next_batch_id} must be added before batch {batch_id}"
            )
        if batch_id == next_batch_id:
            batch = unseen = batch.repartition(self.buckets, "hash")
            for run in runs:
                unseen = unseen.join(
                    self._read(run).select("hash").hint("merge"), "hash", "anti"
                )
            owners = unseen.select("hash", "owner").hint("merge")
            entries = (
                batch.drop("owner").join(owners, "hash", "left") if runs else batch
            )
            self._write(entries, batch_id, batch_id, level=0)
        self._compact()

    def entries(self) -> DataFrame:
        return self._merge(self.runs())

    def _compact(self) -> None:
        while len(latest := self.runs()[-self.fan_in :]) == self.fan_in:
            if latest[0].level != latest[-1].level:
                return
            self._write(
                self._merge(latest),
                latest[0].first,
                latest[-1].last,
                latest[0].level + 1,
            )

    def _merge(self, runs: list[Run]) -> DataFrame:
        if not runs:
            return self.folder.spark.createDataFrame([], _RUN_SCHEMA)
        return reduce(_merge_two_runs, map(self._read, reversed(runs)))

    def _is_finished(self, run: Run) -> bool:
        return (self.folder / run.name / SUCCESS_MARKER).exists()

    def _write(
        self, entries: DataFrame, first_batch: int, last_batch: int, level: int
    ) -> None:
        name = f"batches-{first_batch}-{last_batch}-level-{level}-buckets-{self.buckets}-{uuid.uuid4().hex}"
        writer = entries.select("hash", "documents", "owner").write.format("parquet")
        writer = (
            writer.bucketBy(self.buckets, "hash")
            .sortBy("hash")
            .options(**SUCCESS_MARKER_OPTIONS)
        )
        with _temp_external_table(self.folder.spark) as table:
            writer.saveAsTable(table, path=(self.folder / name).path)

    def _read(self, run: Run) -> DataFrame:
        spark = self.folder.spark
        path = (self.folder / run.name).path.replace("\\", "\\\\").replace("'", "\\'")
        with _temp_external_table(spark) as table:
            spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (hash) "
                f"SORTED BY (hash) INTO {run.buckets} BUCKETS LOCATION '{path}'"
            )
            return spark.table(table)


def _merge_two_runs(newer: DataFrame, older: DataFrame) -> DataFrame:
    # Join instead of union + aggregate, which leaves groups unmerged on bucketed scans in Spark 4.1.
    newer = newer.toDF("hash", "more_documents", "new_owner")
    doc_count = F.zeroifnull("documents") + F.zeroifnull("more_documents")
    return older.join(newer.hint("merge"), "hash", "full").select(
        "hash",
        doc_count.alias("documents"),
        F.coalesce("owner", "new_owner").alias("owner"),
    )


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing on catalog tables. Dropping an external table preserves its files.
    """
    name = f"line_run_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
