"""Export all data stored about the requested users."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dripmeter.plans.store import user_digest
from dripmeter.schemas import BOOLEAN, DATE, LONG, TEXT, build_schema
from dripmeter.sources.filesystem import Location
from dripmeter.sources.tables import empty

EXPORT_ROW_SCHEMA = build_schema(
    userId=TEXT,
    source=TEXT,
    record_date=DATE,
    campaign=TEXT,
    eventTimestamp=TEXT,
    action=TEXT,
    open_count=LONG,
    is_held_out=BOOLEAN,
)


def export_users(
    users: DataFrame, tables: dict[str, DataFrame], folder: Location
) -> None:
    """Write each user's rows from ``tables``, unchanged, as one JSON array under a new ``folder``.

    ``tables`` maps names to DataFrames with a ``record_date``. Output is partitioned by
    ``user=<SHA-256 of the id>`` and written line by line, so no task buffers all of a user's rows.
    """
    source_dfs = [
        table.withColumn("source", F.lit(name)) for name, table in tables.items()
    ]
    export_df = reduce(
        _union_by_name, source_dfs, empty(folder, EXPORT_ROW_SCHEMA)
    ).select(*EXPORT_ROW_SCHEMA.names)
    export_df = export_df.join(users.select("userId").distinct(), "userId", "left_semi")
    records = export_df.select(
        user_digest().alias("user"), F.to_json(F.struct("*")).alias("record")
    )

    user_window = Window.partitionBy("user").orderBy("record")
    records = records.withColumns(
        {
            "line": F.row_number().over(user_window),
            "next": F.lead("user").over(user_window),
        }
    )
    line = F.concat(
        F.when(F.col("line") == 1, "[\n").otherwise(""),
        "record",
        F.when(F.col("next").isNull(), "\n]").otherwise(","),
    )
    lines = records.sortWithinPartitions("user", "line").select(
        "user", line.alias("value")
    )
    lines.write.partitionBy("user").text(folder.path)


def read_export(folder: Location) -> DataFrame:
    """Read all exported rows. Each row is on its own line, so large files are read in parallel."""
    lines = folder.spark.read.text(folder.path, recursiveFileLookup=True)
    records = lines.where(F.col("value").startswith("{"))
    parsed_row = F.from_json(
        F.rtrim("value", F.lit(",")), EXPORT_ROW_SCHEMA, {"mode": "FAILFAST"}
    )
    return records.select(F.inline(F.array(parsed_row)))


def _union_by_name(these: DataFrame, those: DataFrame) -> DataFrame:
    return these.unionByName(those, allowMissingColumns=True)
