"""Append-only ledger that deduplicates events, no matter how late duplicates arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dripmeter.functions.times import parse_leading_date
from dripmeter.partitions import in_portions
from dripmeter.run_dates import collect_distinct_dates
from dripmeter.schemas import DATE, EVENT_KEY, INT, TEXT, build_schema
from dripmeter.sources import tables
from dripmeter.sources.filesystem import Location

ENTRY = build_schema(**dict.fromkeys(EVENT_KEY, TEXT), first_file_date=DATE)


class EventLedger:
    """Table of distinct events with the date each was first received.

    Duplicates share a timestamp, so the ledger is bucketed by event week (the ``shelf`` partition
    column) and incoming events are compared only with their own buckets. Weeks are taken modulo the
    bucket count, which bounds the number of partitions even if bad clocks produce arbitrary dates.
    Within those buckets, only entries that share a hash slot (a hash of the timestamp truncated to
    the second) with an incoming event are shuffled.
    """

    SHELVES = 256
    # Cap the number of hash slots, because those in use are broadcast.
    SLOTS = 2**21
    _NO_DATE = -1

    def __init__(self, folder: Location):
        self.folder = folder

    def admit(self, events: DataFrame) -> None:
        """Append events that are not yet in the ledger. Dates must be loaded in order.

        Idempotent: a rerun adds nothing, and a retry after a failed write adds only missing events.
        """
        bucket = self._shelf_of(parse_leading_date(F.col("eventTimestamp")))
        candidates = events.select(
            *EVENT_KEY, "file_date", F.lit(False).alias("is_known")
        )
        if self.folder.exists():
            incoming_buckets = events.agg(F.collect_set(bucket)).first()[0]
            hash_slot = F.pmod(
                F.hash(F.substring("eventTimestamp", 1, 19)), F.lit(self.SLOTS)
            )
            incoming_slots = F.broadcast(
                events.select(hash_slot.alias("slot")).distinct()
            )
            existing_events = (
                self._shelved()
                .where(F.col("shelf").isin(incoming_buckets))
                .join(incoming_slots, hash_slot == F.col("slot"), "semi")
                .select(*EVENT_KEY, F.lit(True).alias("is_known"))
            )
            candidates = candidates.unionByName(
                existing_events, allowMissingColumns=True
            )
        new_events = in_portions(candidates, EVENT_KEY, _filter_new_events)
        num_weeks = len(collect_distinct_dates(events.select("file_date"))) / 7
        bucketed_events = tables.repartition_for_write(
            new_events.withColumn("shelf", bucket), "shelf", num_weeks
        )
        writer = bucketed_events.write.mode("append").options(
            **tables.PARQUET_WRITE_OPTIONS
        )
        writer.parquet(self.folder.path, partitionBy="shelf")

    def read(self) -> DataFrame:
        return self._shelved().drop("shelf")

    def _shelved(self) -> DataFrame:
        return tables.read(self.folder, build_schema(ENTRY, shelf=INT))

    def _shelf_of(self, event_date: Column) -> Column:
        week = F.floor(F.unix_date(event_date) / 7)
        return F.coalesce(F.pmod(week, F.lit(self.SHELVES)), F.lit(self._NO_DATE)).cast(
            "int"
        )


def _filter_new_events(seen: DataFrame) -> DataFrame:
    return (
        seen.groupBy(*EVENT_KEY)
        .agg(
            F.min("file_date").alias("first_file_date"),
            F.bool_or("is_known").alias("is_known"),
        )
        .where(~F.col("is_known"))
        .drop("is_known")
    )
