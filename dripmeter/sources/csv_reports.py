"""Read and write CSV reports with lossless round trips."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dripmeter.functions.names import columns
from dripmeter.run_dates import format_run_date
from dripmeter.schemas import DATE, build_schema
from dripmeter.sources.filesystem import Location
from dripmeter.sources.tables import (
    SUCCESS_MARKER_OPTIONS,
    SUCCESS_MARKER,
    empty,
    require_committed,
)

# Quotes are doubled, as spreadsheets expect. A null is an empty field and an empty string is "".
_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}
_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With the default nullValue (an empty string), the reader would also parse "" as null.
_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "nullValue": "\0null\0",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, folder: Location, order_by: list[str]) -> None:
    """Write a small report (about one row per campaign) as a single sorted CSV file."""
    sorted_df = df.coalesce(1).sortWithinPartitions(*columns(*order_by))
    sorted_df.write.mode("overwrite").options(
        **_WRITE_OPTIONS, **SUCCESS_MARKER_OPTIONS
    ).csv(folder.path)


def write_csv_by_date(
    df: DataFrame, folder: Location, date_column: str, order_by: list[str]
) -> None:
    """Write reports in a single job, with one file per ``<date_column>=<date>/`` partition."""
    sorted_df = df.repartition(date_column).sortWithinPartitions(date_column, *order_by)
    writer = sorted_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.options(**_WRITE_OPTIONS).partitionBy(date_column).csv(folder.path)


def read_csv(schema: StructType, *folders: Location) -> DataFrame:
    reader = folders[0].spark.read.schema(schema).options(**_READ_OPTIONS)
    return reader.csv([folder.path for folder in folders]).select(*schema.names)


class DatedReport:
    """A report that is published per date, under ``<name>/<name>_<yyyyMMdd>/``."""

    def __init__(
        self, reports_root: Location, name: str, schema: StructType, order_by: list[str]
    ):
        self.folder = reports_root / name
        self.name = name
        self.row = schema
        self.order_by = order_by

    def publish(self, day: date, df: DataFrame) -> None:
        write_csv(
            df.select(*columns(*self.row.names)), self.folder_of(day), self.order_by
        )

    def fill(self, df: DataFrame, date_column: str, days: list[date]) -> None:
        """Backfill reports for previously unpublished ``days`` in a single job."""
        df = df.select(date_column, *self.row.names)
        write_csv_by_date(df, self.folder, date_column, self.order_by)
        written_partitions = self.folder.names(f"{date_column}=*")
        for day in days:
            if (partition := f"{date_column}={day}") in written_partitions:
                (self.folder / partition / SUCCESS_MARKER).touch()
                (self.folder / partition).move_to(self.folder_of(day))
            else:
                self.publish(day, empty(self.folder, self.row))

    def read_day(self, day: date) -> DataFrame:
        return read_csv(self.row, require_committed(self.folder_of(day)))

    def read(self) -> DataFrame:
        """Read all published reports, with ``report_date`` as the first column."""
        names = self.folder.names(f"{self.name}_*")
        if not names:
            return empty(
                self.folder, build_schema(build_schema(report_date=DATE), self.row)
            )
        df = read_csv(
            self.row, *[require_committed(self.folder / name) for name in names]
        )
        date_str = F.regexp_extract("_metadata.file_path", r"_(\d{8})/[^/]*\z", 1)
        return df.select(
            F.to_date(date_str, "yyyyMMdd").alias("report_date"), *self.row.names
        )

    def folder_of(self, day: date) -> Location:
        return self.folder / f"{self.name}_{format_run_date(day)}"
