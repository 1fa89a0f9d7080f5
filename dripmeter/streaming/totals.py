"""Running totals. The state store holds only recent events; totals are persisted in tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dripmeter import schemas
from dripmeter.functions import actions
from dripmeter.functions.times import HOUR, period_index, epoch_seconds_to_timestamp
from dripmeter.operators.campaigns import build_campaign_catalog, flatten_dated_listings
from dripmeter.operators.completion import REPORT_ORDER, build_report_from_summary
from dripmeter.operators.state import to_state_entries, merge_state, summarize_state
from dripmeter.schemas import DATE, DOUBLE, INT, LONG, TEXT, TIME, build_schema
from dripmeter.sources.csv_reports import read_csv, write_csv
from dripmeter.sources.filesystem import Location
from dripmeter.sources.shelves import RollingBucketedTable, in_buckets
from dripmeter.sources.tables import RollingTable, empty
from dripmeter.streaming.event_job import EventJob
from dripmeter.streaming.job import MicroBatchMergeJob


class LiveUserState(EventJob):
    """Maintains cumulative user state from an event stream, seeded with ``initial_state`` if given.

    Each batch is merged into the table, rewriting only the affected buckets.
    """

    def __init__(self, folder: Location, initial_state: DataFrame | None = None):
        super().__init__(folder)
        self._opening_state = initial_state
        self.state = RollingBucketedTable(folder / "user_state", schemas.USER_STATE)

    def counts_once(self) -> Column:
        return actions.is_open()

    def may_repeat(self) -> Column:
        """Match the actions that only update a date, for which duplicates have no effect."""
        return ~actions.is_open() & ~actions.is_failure()

    def fold(self, events: DataFrame, batch_id: int) -> None:
        entries = to_state_entries(events)
        if batch_id == 0 and self._opening_state is not None:
            entries = entries.unionByName(self._opening_state)
        buckets = self.state.table.shelves_of(entries)
        self.state.advance(batch_id, buckets, lambda state: merge_state(state, entries))

    def read(self) -> DataFrame:
        return self.state.read()


class LiveEngagementReport(LiveUserState):
    """Publishes the engagement report as CSV after every batch of events.

    The report is built from totals per bucket and date. A batch recomputes only affected buckets.
    """

    ROW = build_schema(
        campaign_id=TEXT,
        campaign_name=TEXT,
        users=LONG,
        average_percent_completion=DOUBLE,
        rank=INT,
    )

    def __init__(self, folder: Location, snapshots: DataFrame):
        super().__init__(folder)
        self.report_folder = folder / "report"
        self._snapshots = snapshots
        self._totals = RollingTable(
            folder / "totals", build_schema(schemas.STATE_SUMMARY, shelf=INT)
        )

    def fold(self, events: DataFrame, batch_id: int) -> None:
        super().fold(events, batch_id)
        changed_buckets = self.state.last_written()
        new_totals = summarize_state(
            self.state.read(changed_buckets), self.state.table.shelf()
        )
        self._totals.advance(
            batch_id,
            lambda existing_df: existing_df.where(
                ~in_buckets(changed_buckets)
            ).unionByName(new_totals),
        )
        report = build_report_from_summary(self._totals.read(), self._snapshots)
        write_csv(report.select(*self.ROW.names), self.report_folder, REPORT_ORDER)

    def read(self) -> DataFrame:
        if not self.report_folder.exists():
            return empty(self.folder, self.ROW)
        return read_csv(self.ROW, self.report_folder)


class HourlyCounts(EventJob):
    """Counts deliveries, opens and failures per campaign and event-time hour, even if late."""

    ROW = build_schema(
        campaign=TEXT, hour_start=TIME, delivered=LONG, opened=LONG, failed=LONG
    )

    def __init__(self, folder: Location):
        super().__init__(folder)
        self._counts = RollingTable(folder / "counts", self.ROW)

    def counts_once(self) -> Column:
        return F.col("action").isin(actions.DELIVERED, actions.OPENED, actions.FAILED)

    def fold(self, events: DataFrame, batch_id: int) -> None:
        hour_start = epoch_seconds_to_timestamp(
            period_index(F.col("second"), HOUR) * HOUR
        ).alias("hour_start")
        new_counts = events.groupBy("campaign", hour_start).agg(
            *actions.action_counts()
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in ("delivered", "opened", "failed")
        ]
        self._counts.advance(
            batch_id,
            lambda existing_df: existing_df.unionByName(new_counts)
            .groupBy("campaign", "hour_start")
            .agg(*sum_exprs),
        )

    def read(self) -> DataFrame:
        return self._counts.read()


class CampaignCatalog(MicroBatchMergeJob):
    """Maintains the latest version of each campaign from listings that may arrive out of order."""

    ROW = build_schema(schemas.OVERVIEW, first_listed=DATE, last_listed=DATE)

    def __init__(self, folder: Location):
        super().__init__(folder)
        self._catalog = RollingTable(folder / "catalog", self.ROW)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self._catalog.advance(
            batch_id,
            lambda existing_df: build_campaign_catalog(
                flatten_dated_listings(batch_df), existing_df
            ),
        )

    def read(self) -> DataFrame:
        return self._catalog.read()
