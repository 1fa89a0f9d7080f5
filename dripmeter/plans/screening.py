"""Split raw input into a validated table and a quarantine table under a new folder."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dripmeter.operators.files import recover_json_lines
from dripmeter.operators.quality import (
    ACCEPTED_VERDICTS,
    validate_events,
    validate_listings,
)
from dripmeter.schemas import EVENT_RECORD_SCHEMA
from dripmeter.sources.filesystem import Location
from dripmeter.sources.tables import save


class QualitySplit(NamedTuple):
    """The stored ``outcome=accepted/`` and ``outcome=rejected/`` partitions."""

    accepted: DataFrame
    rejected: DataFrame

    def together(self) -> DataFrame:
        return self.accepted.unionByName(self.rejected)


def split_events_by_quality(events: DataFrame, folder: Location) -> QualitySplit:
    """Write valid events, deduplicated per day, and quarantine the rest with their ``verdict``."""
    return _write_split(
        validate_events(events), F.col("verdict").isin(*ACCEPTED_VERDICTS), folder
    )


def split_listings_by_quality(listings: DataFrame, folder: Location) -> QualitySplit:
    """Write one listing per campaign and date, and quarantine the rest with their ``reason``."""
    return _write_split(validate_listings(listings), F.col("reason").isNull(), folder)


def split_json_lines_by_quality(files: DataFrame, folder: Location) -> QualitySplit:
    """Write the events parsed from JSON Lines files, and quarantine corrupt lines as raw text."""
    return _write_split(
        recover_json_lines(files, EVENT_RECORD_SCHEMA), ~F.col("is_corrupt"), folder
    )


def _write_split(df: DataFrame, is_accepted: Column, folder: Location) -> QualitySplit:
    """Write both partitions in a single pass so they are committed together."""
    outcome = F.when(is_accepted, "accepted").otherwise("rejected")
    saved_df = save(df.withColumn("outcome", outcome), folder, "outcome")
    return QualitySplit(
        *[
            saved_df.where(F.col("outcome") == name).drop("outcome")
            for name in QualitySplit._fields
        ]
    )
