"""Builders for small test inputs. Day 1 is 1 March 2025."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dripmeter import schemas
from dripmeter.functions.actions import DELIVERED, FAILED, OPENED

TABLE_SCHEMAS = {
    "engagement_events": schemas.EVENTS_SCHEMA,
    "campaign_lists": schemas.CAMPAIGN_LISTINGS,
    "carried_user_state": schemas.USER_STATE,
    "carried_snapshots": schemas.SNAPSHOTS,
    "engagement_files": schemas.ARCHIVED_FILES,
    "campaign_files": schemas.ARCHIVED_FILES,
    "erasure_requests": schemas.ERASURE_REQUESTS,
    "holdout_assignments": schemas.HOLDOUT_ASSIGNMENTS,
}


def day(day_num: int) -> date:
    return date(2025, 3, 1) + timedelta(days=day_num - 1)


def make_timestamp(on: int, second: int = 0) -> datetime:
    return datetime(2025, 3, 1) + timedelta(days=on - 1, seconds=second)


def make_event(
    action, user="ann", campaign="c1", on=1, second=0, filed=None, **fields
) -> dict:
    return {
        "userId": user,
        "campaign": campaign,
        "eventTimestamp": f"{make_timestamp(on, second).isoformat()}.0000",
        "action": action,
        "file_date": day(on if filed is None else filed),
        **fields,
    }


def delivered(*arguments, **fields) -> dict:
    return make_event(DELIVERED, *arguments, **fields)


def opened(*arguments, **fields) -> dict:
    return make_event(OPENED, *arguments, **fields)


def failed(*arguments, **fields) -> dict:
    return make_event(FAILED, *arguments, **fields)


def make_listing(
    campaign="c1", steps=4, on=1, name="welcome", schedule=("2025-03-01", "2025-03-31")
):
    return {
        "id": campaign,
        "details": {
            "name": name,
            "schedule": None if schedule is None else list(schedule),
        },
        "steps": (
            None
            if steps is None
            else [{"templateId": f"t{i % 3}"} for i in range(steps)]
        ),
        "file_date": day(on),
    }


def make_snapshot(campaign="c1", steps=4, on=1, name="welcome") -> tuple:
    return (campaign, name, steps, day(1), day(31), day(on))


def to_json_array(*records: dict, **json_kwargs) -> str:
    """Serialize events or listings as a vendor JSON file body, omitting `file_date`."""
    payload = [
        {key: value for key, value in record.items() if key != "file_date"}
        for record in records
    ]
    return json.dumps(payload, **json_kwargs)


def create_df(schema: StructType, rows) -> DataFrame:
    return SparkSession.active().createDataFrame(_to_arrow_table(schema, rows), schema)


def events(*rows: dict) -> DataFrame:
    return create_df(schemas.EVENTS_SCHEMA, rows)


def listings(*rows: dict) -> DataFrame:
    return create_df(schemas.CAMPAIGN_LISTINGS, rows)


def states(*rows: tuple) -> DataFrame:
    return create_df(schemas.USER_STATE, rows)


def snapshots(*rows: tuple) -> DataFrame:
    return create_df(schemas.SNAPSHOTS, rows)


def write_tables(folder: Path, **rows_by_table) -> str:
    """Write each input table to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _to_arrow_table(schema: StructType, rows) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
