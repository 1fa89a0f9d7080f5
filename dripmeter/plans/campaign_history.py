"""Campaign history tables, stored as daily snapshots or as SCD Type 2 versions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dripmeter.concurrency import run_concurrently
from dripmeter.functions.times import is_valid_on
from dripmeter.operators.campaigns import (
    CAMPAIGN_VALUE_COLUMNS,
    extend_versions,
    deduplicate_snapshots,
)
from dripmeter.operators.quality import rejected_snapshots
from dripmeter.schemas import DATE, OVERVIEW, TEXT, build_schema
from dripmeter.sources.filesystem import Location, StorageError
from dripmeter.sources.tables import DatedTable, RollingTable

CAMPAIGN_VERSIONS_SCHEMA = build_schema(
    campaign_id=TEXT,
    valid_from=DATE,
    valid_to=DATE,
    **{name: OVERVIEW[name].dataType for name in CAMPAIGN_VALUE_COLUMNS},
)


class DailyHistory:
    """Snapshot history with one row per campaign and date, partitioned by date."""

    def __init__(self, folder: Location):
        self.snapshots = DatedTable(folder / "snapshots", "snapshot_date", OVERVIEW)
        self.rejected = DatedTable(
            folder / "rejected", "snapshot_date", build_schema(OVERVIEW, reason=TEXT)
        )

    def add(self, snapshots: DataFrame) -> None:
        """Write any number of dates in one job, overwriting only those dates' partitions."""
        run_concurrently(
            snapshots.sparkSession,
            [
                lambda: self.snapshots.replace_days(deduplicate_snapshots(snapshots)),
                lambda: self.rejected.replace_days(rejected_snapshots(snapshots)),
            ],
        )

    def read(self) -> DataFrame:
        return self.snapshots.read()


class ChangeHistory:
    """SCD Type 2 history with one row per campaign version and its validity range."""

    def __init__(self, folder: Location):
        self._versions = RollingTable(folder, CAMPAIGN_VERSIONS_SCHEMA)

    def extend(self, snapshots: DataFrame) -> None:
        """Merge snapshots dated after the last merged date.

        Snapshots on or before that date must match the stored history. A mismatch raises
        ``StorageError``, because a late change's validity range is unknown without the daily rows.
        """
        snapshot_date, snapshots = F.col("snapshot_date"), deduplicate_snapshots(
            snapshots
        )
        high_water_mark = self._versions.version()
        if high_water_mark != RollingTable.NO_VERSION:
            is_new = snapshot_date > F.lit(date.fromordinal(high_water_mark))
            self._require_known(snapshots.where(~is_new))
            snapshots = snapshots.where(is_new)
        if latest_date := snapshots.agg(F.max(snapshot_date)).first()[0]:
            self._versions.advance(
                latest_date.toordinal(),
                lambda history: extend_versions(history, snapshots),
            )

    def read(self) -> DataFrame:
        return self._versions.read()

    def _require_known(self, snapshots: DataFrame) -> None:
        history = self.read()
        join_conditions = [
            snapshots[name].eqNullSafe(history[name]) for name in OVERVIEW.names
        ]
        if unmatched := snapshots.join(
            history, [*join_conditions, is_valid_on(F.col("snapshot_date"))], "anti"
        ).first():
            raise StorageError(
                f"a list of {unmatched.snapshot_date} came late; rebuild the history"
            )
