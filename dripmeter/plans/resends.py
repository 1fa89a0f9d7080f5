"""Deduplicate resent opens across dates, counting each only on the first date it was received."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dripmeter.concurrency import run_concurrently
from dripmeter.functions.actions import OPENED
from dripmeter.operators.events import drop_failures, filter_valid_events
from dripmeter.operators.state import aggregate_entries, to_state_entries
from dripmeter.plans.store import Store
from dripmeter.run_dates import collect_distinct_dates
from dripmeter.schemas import ENGAGEMENT_FEED, FIRST_OPEN
from dripmeter.sources.scratch import temporary_folder
from dripmeter.sources.tables import save


def first_opens(events: DataFrame) -> DataFrame:
    """Return each distinct open in the raw events with its earliest ``file_date``."""
    grouped_opens = filter_valid_events(events, OPENED).groupBy(*FIRST_OPEN.names)
    return grouped_opens.agg(F.min("file_date").alias("file_date"))


def store_deduplicated_activity(store: Store, days: list[date]) -> None:
    """Rebuild the open-event ledger and activity for ``days``, the latest dates, from raw records.

    Duplicates share the original's timestamp, and ledger files are sorted by it. Reads of earlier
    partitions can therefore skip data outside the event dates of the incoming opens.
    """
    received = store.received(ENGAGEMENT_FEED)
    events = received.records().where(F.col("file_date") >= days[0])
    opens = first_opens(events)
    if earlier_days := [day for day in store.open_ledger.days() if day < days[0]]:
        event_dates = collect_distinct_dates(
            filter_valid_events(events, OPENED).select("event_date")
        )
        existing_opens = store.open_ledger.read_day(*earlier_days).where(
            F.col("event_date").isin(event_dates)
        )
        opens = opens.join(existing_opens, FIRST_OPEN.names, "left_anti")

    with temporary_folder(store.spark, "first-opens") as temp_folder:
        opens = save(
            opens.sortWithinPartitions("file_date", "event_date"), temp_folder / "opens"
        )
        writes = []
        for day in days:
            new_opens = opens.where(F.col("file_date") == day)
            date_entries = to_state_entries(
                filter_valid_events(drop_failures(received.records(day)))
            )
            open_entries = to_state_entries(
                new_opens.withColumn("action", F.lit(OPENED))
            )
            activity = aggregate_entries(
                date_entries.withColumn("open_count", F.lit(0)).unionByName(
                    open_entries
                )
            )
            writes.append(partial(store.activity.replace, day, activity))
            writes.append(partial(store.open_ledger.replace, day, new_opens))
        run_concurrently(store.spark, writes)
