"""Storage layout for the daily job's inputs, tables and reports under one root."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dripmeter import schemas
from dripmeter.operators.campaigns import deduplicate_snapshots
from dripmeter.operators.completion import REPORT_ORDER
from dripmeter.operators.state import add_activity, merge_state, summarize_state
from dripmeter.partitions import estimate_source_bytes
from dripmeter.schemas import TEXT, Feed, build_schema
from dripmeter.sources.csv_reports import DatedReport
from dripmeter.sources.filesystem import Location, StorageError
from dripmeter.sources.journal import RunJournal
from dripmeter.sources.shelves import BucketedTable, in_buckets
from dripmeter.sources.tables import DatedTable, empty, read

# About a million digests. Broadcasting them is cheaper than shuffling all records.
BROADCAST_DIGEST_BYTES = 32 << 20


class ReceivedFeed:
    """Parquet copy of a feed's raw files, so downstream steps do not have to parse JSON again."""

    def __init__(self, folder: Location, feed: Feed):
        self.feed = feed
        contents_schema = build_schema(schemas.RECORD_LINEAGE, feed.record)
        self.contents = DatedTable(folder / "contents", "file_date", contents_schema)
        self.file_log = DatedTable(folder / "file_log", "file_date", schemas.FILE_LOG)

    def records(self, day: date | None = None) -> DataFrame:
        """Return the raw records for one date or all, with ``file_name`` and ``file_date``."""
        if day is None:
            contents = self.contents.read()
        else:
            contents = self.contents.read_day(day).withColumn("file_date", F.lit(day))
        records = contents.where("position IS NOT NULL")
        return records.selectExpr("file_name", "file_date", *self.feed.record.names)

    @staticmethod
    def as_contents(records: DataFrame) -> DataFrame:
        """Add placeholder lineage columns so records from a table match those read from files."""
        return records.withColumns(
            {
                "file_name": F.lit(None).cast(TEXT),
                "layout": F.lit("array"),
                "position": F.lit(0),
            }
        )


def user_digest() -> Column:
    """Return the SHA-256 of ``userId``, retained to filter erased users out of future loads."""
    return F.sha2("userId", 256)


class Store:
    """The tables and reports under a storage root."""

    def __init__(self, root: Location):
        self.spark = root.spark
        self.root = root

        # Vendor uploads and report consumers depend on these folder names.
        self.landing = root / "input/daily_files"
        internal = root / "internal"
        reports = root / "output/reports"
        self.overview = DatedReport(
            reports, "campaign_overview", schemas.OVERVIEW, ["campaign_id"]
        )
        self.engagement_report = DatedReport(
            reports,
            "current_campaign_engagement_report",
            schemas.ENGAGEMENT_REPORT,
            REPORT_ORDER,
        )

        self.journal = RunJournal(internal / "runs")
        self.activity = DatedTable(
            internal / "daily_activity", "file_date", schemas.USER_STATE
        )
        self.open_ledger = DatedTable(
            internal / "open_ledger", "file_date", schemas.FIRST_OPEN
        )
        self.erased_users = internal / "erased_users"
        self.states = BucketedTable(
            internal / "user_state", "as_of_date", schemas.USER_STATE
        )
        self.summaries = DatedTable(
            internal / "state_summary", "as_of_date", schemas.STATE_SUMMARY
        )
        self.snapshots = DatedTable(
            internal / "campaign_snapshot", "snapshot_date", schemas.OVERVIEW
        )
        self.opening_snapshots = DatedTable(
            internal / "opening_snapshots", "as_of_date", schemas.SNAPSHOTS
        )
        self.rejected_events = self._quarantine("events", schemas.EVENTS_SCHEMA)
        self.rejected_listings = self._quarantine("listings", schemas.CAMPAIGN_LISTINGS)
        self.rejected_states = self._quarantine("user_state", schemas.USER_STATE)
        self.rejected_snapshots = self._quarantine("snapshots", schemas.SNAPSHOTS)

    def received(self, feed: Feed) -> ReceivedFeed:
        return ReceivedFeed(self.root / "internal/received" / feed.name, feed)

    def dated_tables(self) -> list[DatedTable]:
        """Return the source tables for state, summaries and reports, plus the quarantine tables."""
        feeds = [self.received(feed) for feed in schemas.FEEDS]
        return [
            *(table for feed in feeds for table in (feed.contents, feed.file_log)),
            *(self.activity, self.open_ledger, self.snapshots, self.opening_snapshots),
            *(self.rejected_events, self.rejected_listings),
            *(self.rejected_states, self.rejected_snapshots),
        ]

    def current_state(self) -> DataFrame:
        """Return user state as of the latest date not affected by an unfinished run."""
        day = self.journal.last_settled_day()
        return self.state_on(day) if day else empty(self.root, schemas.USER_STATE)

    def state_on(self, day: date) -> DataFrame:
        """Return user state after the run for ``day``.

        Old versions can safely expire: a missing version is rebuilt from an earlier one plus the
        subsequent activity. Only the imported version must be retained.
        """
        base_day, replay_days = self._basis(day)
        state = self.states.read(base_day)
        return (
            self._add(state, self.activity.read_day(*replay_days))
            if replay_days
            else state
        )

    def carry_state_forward(self, buckets_by_day: dict[date, set[int]]) -> None:
        """Write state for each outdated date, rewriting only the buckets its activity affects."""
        base_day, replay_days = self._basis(min(buckets_by_day) - timedelta(days=1))
        for day, buckets in buckets_by_day.items():
            activity = self.activity.read_day(*replay_days, day)
            buckets = self.states.shelves_of(activity) if replay_days else buckets
            updated_state = self._add(self.states.read(base_day, buckets), activity)
            self.states.replace(day, updated_state, base_day, buckets)
            base_day, replay_days = day, []

    def summary_on(self, day: date) -> DataFrame:
        """Summarize the stored state for ``day``, reusing committed totals of unchanged buckets."""
        committed_day = self.journal.last_settled_day()
        if (
            committed_day is None
            or not self.summaries.folder_of(committed_day).exists()
        ):
            return summarize_state(self.states.read(day))
        layers = self.states.layers(day)
        changed_buckets = {
            bucket
            for layer in layers
            if layer.version > str(committed_day)
            for bucket in layer.current
        }
        reused_summary = self.summaries.read_day(committed_day).withColumn(
            "shelf", self.states.shelf()
        )
        reused_summary = reused_summary.where(~in_buckets(changed_buckets)).drop(
            "shelf"
        )
        return summarize_state(self.states.read(day, changed_buckets)).unionByName(
            reused_summary
        )

    def without_erased(self, df: DataFrame) -> DataFrame:
        """Filter out the rows of users who were erased from this root."""
        if "userId" not in df.columns or not self.erased_users.exists():
            return df
        digests = self.erased_digests()
        if estimate_source_bytes(digests) <= BROADCAST_DIGEST_BYTES:
            digests = F.broadcast(digests)
        return df.join(digests, user_digest() == F.col("digest"), "left_anti")

    def blank_erased(self, contents: DataFrame) -> DataFrame:
        """Null out erased users' records instead of dropping them, as each file must keep a row."""
        if "userId" not in contents.columns or not self.erased_users.exists():
            return contents
        joined_df = contents.join(
            self.erased_digests(), user_digest() == F.col("digest"), "left"
        )
        fields = ["position", *schemas.EVENT_RECORD_SCHEMA.names]
        is_retained = F.col("digest").isNull()
        return joined_df.withColumns(
            {name: F.when(is_retained, F.col(name)) for name in fields}
        )

    def erased_digests(self) -> DataFrame:
        return read(self.erased_users, build_schema(digest=TEXT))

    def campaign_history(self, end_date: date = date.max) -> DataFrame:
        """Return the imported snapshots and the daily snapshots up to ``end_date``, inclusive."""
        missing_days = {day for day in self.journal.days() if day <= end_date} - set(
            self.snapshots.days()
        )
        if missing_days:
            raise StorageError(
                f"{self.snapshots.folder_of(min(missing_days)).path} is missing"
            )
        daily_snapshots = self.snapshots.read().where(
            F.col("snapshot_date") <= F.lit(end_date)
        )
        import_date = self.journal.opened_on()
        if import_date is None:
            return daily_snapshots
        return deduplicate_snapshots(
            self.opening_snapshots.read_day(import_date).unionByName(daily_snapshots)
        )

    def require_new(self) -> None:
        if self.journal.folder.exists():
            raise StorageError(f"{self.root.path} is in use; this job fills a new root")

    def begin_opening(self, day: date, skip_resends: bool | None = None) -> None:
        """Record the start of a history import up to ``day``. A retry must use the same date."""
        self._refuse_unknown_tables()
        if self.journal.days() or self.journal.opened_on() not in (None, day):
            raise StorageError(
                f"{self.root.path} is in use; import history into a new root"
            )
        self._settle_resends(skip_resends)
        self.journal.open_on(day)

    def begin_run(
        self, days: Collection[date], skip_resends: bool | None = None
    ) -> None:
        """Record the start of a run for ``days``, after checking it cannot corrupt the totals."""
        self._refuse_unknown_tables()
        import_date = self.journal.opened_on()
        if import_date and any(day <= import_date for day in days):
            raise StorageError(
                f"the imported state already counts all dates up to {import_date}"
            )
        skipped_days = set(self.journal.unfinished_days()) - set(days)
        if skipped_days:
            raise StorageError(
                f"the run of {min(skipped_days)} did not finish; start it again first"
            )
        self._settle_resends(skip_resends)
        self.journal.start(*days)

    def _settle_resends(self, skip_resends: bool | None) -> None:
        """Lock the deduplication mode on first use, as totals from both modes cannot be summed."""
        if skip_resends is None or skip_resends == self.journal.skips_resends():
            return
        if not skip_resends or self.journal.days() or self.journal.opened_on():
            current_mode = (
                "counts resent opens again" if skip_resends else "skips resent opens"
            )
            raise StorageError(
                f"{self.root.path} {current_mode}; to count otherwise, use a new root"
            )
        self.journal.skip_resends()

    def _basis(self, day: date) -> tuple[date | None, list[date]]:
        """Return the latest stored version up to ``day`` and the run dates to replay on top."""
        run_dates = [run_date for run_date in self.journal.days() if run_date <= day]
        base_day = (
            next(filter(self.states.has, reversed(run_dates)), None)
            or self.journal.opened_on()
        )
        if base_day and base_day > day:
            raise StorageError(
                f"state was imported as of {base_day} and is unknown before that"
            )
        return base_day, [
            run_date for run_date in run_dates if run_date > (base_day or date.min)
        ]

    def _add(self, state: DataFrame, activity: DataFrame) -> DataFrame:
        """Merge ``activity`` into ``state``. Only imported state can contain null dates."""
        return (merge_state if self.journal.opened_on() else add_activity)(
            state, activity
        )

    def _refuse_unknown_tables(self) -> None:
        """Raise if tables exist without a run journal, so the root is not mistaken for new."""
        if self.journal.folder.exists():
            return
        for table in (self.states, self.snapshots):
            if table.folder.exists():
                raise StorageError(
                    f"{table.folder.path} was not written by a recorded run"
                )

    def _quarantine(self, name: str, schema: StructType) -> DatedTable:
        folder = self.root / "internal/quarantine" / name
        return DatedTable(folder, "run_date", build_schema(schema, reason=TEXT))
