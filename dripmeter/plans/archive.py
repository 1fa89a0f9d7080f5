"""Archive user state for long-inactive campaigns to keep the active table small."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dripmeter.schemas import USER_STATE
from dripmeter.sources.filesystem import Location, StorageError
from dripmeter.sources.tables import BatchLog, RollingTable, TwoStageTable

RETIRE_AFTER_DAYS = 30


class StateArchive:
    """User state split into ``active`` and ``archive`` tables. Each row is in exactly one."""

    def __init__(self, folder: Location):
        self._active = RollingTable(folder / "active", USER_STATE)
        self._states = TwoStageTable(
            self._active, BatchLog(folder / "archive", USER_STATE)
        )

    def start_with(self, state: DataFrame) -> None:
        if not self._active.advance(0, lambda _: state):
            raise StorageError(f"{self._active.folder.path} already holds state")

    def retire(
        self, catalog: DataFrame, today: date, retention_days: int = RETIRE_AFTER_DAYS
    ) -> None:
        """Archive campaigns whose ``last_listed`` is over ``retention_days`` before ``today``."""
        retired = catalog.where(
            F.datediff(F.lit(today), "last_listed") > retention_days
        )
        join_condition = F.col("campaign") == F.col("campaign_id")

        def split_retired(state: DataFrame) -> tuple[DataFrame, DataFrame]:
            return state.join(retired, join_condition, "semi"), state.join(
                retired, join_condition, "anti"
            )

        self._states.advance(self._states.version() + 1, split_retired)

    def active(self) -> DataFrame:
        return self._states.pending()

    def archived(self) -> DataFrame:
        return self._states.settled()
