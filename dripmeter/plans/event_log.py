"""Raw event log with a retention period. Expired events are compacted into a baseline state."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dripmeter.operators.state import build_activity_entries, merge_state
from dripmeter.run_dates import collect_distinct_dates
from dripmeter.schemas import EVENT_RECORD_SCHEMA, USER_STATE
from dripmeter.sources.filesystem import Location, StorageError
from dripmeter.sources.tables import DatedTable, RollingTable

RETENTION_DAYS = 30


class EventLog:
    """Stored events plus a baseline state, versioned by the last date it covers.

    Events up to that date are ignored, so state is correct whether or not they have been deleted.
    """

    def __init__(self, folder: Location):
        self.events = DatedTable(folder / "events", "file_date", EVENT_RECORD_SCHEMA)
        self._baseline = RollingTable(folder / "baseline", USER_STATE)

    def start_with(self, state: DataFrame) -> None:
        """Initialize the baseline from ``state``, which must predate all events."""
        if not self._baseline.advance(
            0, lambda empty_state: merge_state(state, empty_state)
        ):
            raise StorageError(f"{self._baseline.folder.path} already holds a baseline")

    def store(self, events: DataFrame) -> None:
        """Write or overwrite the date partitions in ``events``. Expired dates cannot be rerun."""
        days = collect_distinct_dates(events.select("file_date"))
        if days and self._has_expired(days[0]):
            raise StorageError(f"{days[0]} has expired and is counted in the baseline")
        self.events.replace_days(events, len(days))

    def expire(self, retention_days: int = RETENTION_DAYS) -> list[Location]:
        """Compact dates more than ``retention_days`` before the latest date into the baseline.

        Returns the folders of all compacted partitions that still exist, for the caller to delete.
        """
        days = self.events.days()
        if expired_days := [
            day for day in days if days[-1] - day > timedelta(days=retention_days)
        ]:
            expiring_events = self._unfolded().where(
                F.col("file_date") <= expired_days[-1]
            )
            entries = build_activity_entries(expiring_events, recount_copies=True)
            cutoff_ordinal = days[-1].toordinal() - retention_days - 1
            self._baseline.advance(
                cutoff_ordinal, lambda state: merge_state(state, entries)
            )
        return [self.events.folder_of(day) for day in days if self._has_expired(day)]

    def baseline(self) -> DataFrame:
        return self._baseline.read()

    def state(self) -> DataFrame:
        """Return the current user state by merging the baseline with later events."""
        return merge_state(
            self.baseline(),
            build_activity_entries(self._unfolded(), recount_copies=True),
        )

    def _has_expired(self, day: date) -> bool:
        return day.toordinal() <= self._baseline.version()

    def _unfolded(self) -> DataFrame:
        retained_days = [
            day for day in self.events.days() if not self._has_expired(day)
        ]
        return self.events.read().where(F.col("file_date").isin(retained_days))
