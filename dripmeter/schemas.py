"""Explicit schemas for the vendor feeds, stored tables and reports.

Schemas are never inferred: inference needs a second pass and fails on a day with no data.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


USER_CAMPAIGN_KEY = ["userId", "campaign"]
EVENT_KEY = ["userId", "campaign", "action", "eventTimestamp"]

EVENT_RECORD_SCHEMA = build_schema(
    userId=TEXT, campaign=TEXT, eventTimestamp=TEXT, action=TEXT
)
LISTING_RECORD_SCHEMA = build_schema(
    id=TEXT,
    details=build_schema(name=TEXT, schedule=ArrayType(TEXT)),
    steps=ArrayType(build_schema(templateId=TEXT)),
)
EVENTS_SCHEMA = build_schema(EVENT_RECORD_SCHEMA, file_date=DATE)
CAMPAIGN_LISTINGS = build_schema(LISTING_RECORD_SCHEMA, file_date=DATE)
ARCHIVED_FILES = build_schema(file_name=TEXT, landed_at=TIME, body=TEXT)
RECORD_LINEAGE = build_schema(file_name=TEXT, layout=TEXT, position=INT)
FILE_LOG = build_schema(file_name=TEXT, records=LONG, reason=TEXT)
ERASURE_REQUESTS = build_schema(userId=TEXT, requested_on=DATE)
HOLDOUT_ASSIGNMENTS = build_schema(
    userId=TEXT, campaign=TEXT, is_held_out=BOOLEAN, assigned_on=DATE
)

OVERVIEW = build_schema(
    campaign_id=TEXT,
    campaign_name=TEXT,
    number_of_steps=INT,
    start_date=DATE,
    end_date=DATE,
)
SNAPSHOTS = build_schema(OVERVIEW, snapshot_date=DATE)
USER_STATE = build_schema(
    userId=TEXT, campaign=TEXT, open_count=LONG, last_event_date=DATE
)
FIRST_OPEN = build_schema(
    userId=TEXT, campaign=TEXT, eventTimestamp=TEXT, event_date=DATE
)
STATE_SUMMARY = build_schema(
    campaign=TEXT, last_event_date=DATE, users=LONG, opens=LONG
)
ENGAGEMENT_REPORT = build_schema(
    campaign_name=TEXT, average_percent_completion=DOUBLE, rank=INT
)


@dataclass(frozen=True)
class Feed:
    """A vendor feed: the name used in its file names, its record schema and its ID field."""

    name: str
    record: StructType
    id_field: str


CAMPAIGN_FEED = Feed("campaign", LISTING_RECORD_SCHEMA, "id")
ENGAGEMENT_FEED = Feed("engagement", EVENT_RECORD_SCHEMA, "userId")
FEEDS = (CAMPAIGN_FEED, ENGAGEMENT_FEED)
