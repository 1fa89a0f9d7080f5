"""Readers for the input tables in a data folder, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dripmeter import schemas


@dataclass(frozen=True)
class Inputs:
    spark: SparkSession
    folder: str

    @property
    def events(self) -> DataFrame:
        """Raw records from the daily engagement files, with their ``file_date``."""
        return self._read("engagement_events", schemas.EVENTS_SCHEMA)

    @property
    def listings(self) -> DataFrame:
        """Raw records from the daily campaign lists, with their ``file_date``."""
        return self._read("campaign_lists", schemas.CAMPAIGN_LISTINGS)

    @property
    def carried_state(self) -> DataFrame:
        """Initial user state, from before the earliest event."""
        return self._read("carried_user_state", schemas.USER_STATE)

    @property
    def carried_snapshots(self) -> DataFrame:
        """Historical campaign snapshots, from before the earliest campaign list."""
        return self._read("carried_snapshots", schemas.SNAPSHOTS)

    @property
    def erasure_requests(self) -> DataFrame:
        """User requests for data erasure."""
        return self._read("erasure_requests", schemas.ERASURE_REQUESTS)

    @property
    def holdout_assignments(self) -> DataFrame:
        """User assignments to each campaign's treatment or holdout group."""
        return self._read("holdout_assignments", schemas.HOLDOUT_ASSIGNMENTS)

    def files(self, feed: schemas.Feed) -> DataFrame:
        """Read a feed's archived files, one row per file."""
        return self._read(f"{feed.name}_files", schemas.ARCHIVED_FILES)

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )
