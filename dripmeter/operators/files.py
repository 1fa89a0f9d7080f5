"""Parsing and profiling of vendor files. Input DataFrames have ``file_name`` and ``body``."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from dripmeter.functions import json_text
from dripmeter.functions.encodings import decoded
from dripmeter.functions.file_names import (
    name_date,
    extract_date_digits,
    matches_word_then_date,
)
from dripmeter.functions.names import columns
from dripmeter.schemas import FEEDS, TEXT, build_schema
from dripmeter.session import get_shuffle_partitions

_DECLARED_TYPES = {StringType: "string", StructType: "object", ArrayType: "array"}


def explode_file_records(files: DataFrame, record: StructType) -> DataFrame:
    """Explode valid files into one row per record, with its ``position`` and the file's ``layout``.

    A file with no records still produces one row, with a null ``position``.
    """
    records, layout, exploded_records, fields = _parse_body(record)
    metadata_cols = [name for name in files.columns if name != "body"]
    return (
        files.withColumn("records", records)
        .withColumn("layout", layout)
        .select(*columns(*metadata_cols, "layout"), exploded_records)
        .select(*columns(*metadata_cols, "layout", "position"), *fields)
    )


def build_file_log(
    file_records: DataFrame, file_names: DataFrame | None = None
) -> DataFrame:
    """Return each file's number of ``records`` and, if it is invalid, the rejection ``reason``.

    ``file_records`` is the output of ``explode_file_records``. Entries in ``file_names`` that are
    missing from it are treated as zero-byte files.
    """
    rows = file_records.select(*columns("file_name", "layout", "position"))
    if file_names is not None:
        rows = rows.unionByName(file_names, allowMissingColumns=True)
    return rows.groupBy("file_name").agg(*_file_log_aggs())


def compute_control_totals(files: DataFrame, id_field: str) -> DataFrame:
    """Replace ``body`` with ``distinct_ids`` and ``greatest_id``, both null if it is invalid.

    Only ids sent as JSON strings are counted.
    """
    tagged_field = f"s{id_field}"
    objects = json_text.parse_object_array(
        json_text.tag_strings(F.col("body")), build_schema(**{tagged_field: TEXT})
    )
    string_ids = F.filter(
        F.col("objects")[tagged_field], lambda value: value.startswith("s")
    )
    totals = {
        "distinct_ids": F.array_size(F.array_distinct(string_ids)).cast("long"),
        "greatest_id": F.substr(F.array_max(string_ids), F.lit(2)),
    }
    return (
        files.withColumn("objects", objects).withColumns(totals).drop("body", "objects")
    )


def extract_file_metadata(files: DataFrame) -> DataFrame:
    """Replace ``body`` with its layout, size and ``fingerprint``, and match file names to feeds."""
    file_name = F.col("file_name")
    body = F.col("body")
    feed_matches = {
        f"matches_{feed.name}": name_date(file_name).isNotNull()
        & matches_word_then_date(file_name, feed.name, extract_date_digits(file_name))
        for feed in FEEDS
    }
    return (
        files.withColumn(
            "objects",
            json_text.parse_object_array(
                _body_without_bom(), build_schema(any_field=TEXT)
            ),
        )
        .withColumns(
            {
                "name_date": name_date(file_name),
                **feed_matches,
                "layout": json_text.detect_layout(
                    _body_without_bom(), F.col("objects")
                ),
                "records": F.array_size("objects").cast("long"),
                "size_bytes": F.octet_length(body).cast("long"),
                "fingerprint": F.sha2(body, 256),
            }
        )
        .drop("body", "objects")
    )


def flag_duplicate_files(file_metadata: DataFrame) -> DataFrame:
    """Add ``copy_of``: for duplicates, the earliest file in that ``feed`` with the same content."""
    originals = file_metadata.groupBy("feed", "fingerprint").agg(
        F.min(F.struct("landed_at", "file_name"))["file_name"].alias("original")
    )
    return file_metadata.join(originals, ["feed", "fingerprint"]).select(
        *file_metadata.columns, F.nullif("original", "file_name").alias("copy_of")
    )


def recover_json_lines(files: DataFrame, record: StructType) -> DataFrame:
    """Parse the files in JSON Lines format, preserving corrupt lines in ``corrupt_text``."""
    lines = (
        files.where(json_text.is_json_lines(F.col("body")))
        .select("file_name", F.posexplode(F.split("body", "\n")).alias("index", "line"))
        .where(~json_text.is_blank(F.col("line")))
        .hint("rebalance")
    )
    is_corrupt = F.col("record").isNull()
    return lines.withColumn(
        "record", json_text.parse_single_object(F.col("line"), record)
    ).select(
        "file_name",
        (F.col("index") + 1).alias("line_number"),
        is_corrupt.alias("is_corrupt"),
        *json_text.extract_fields(F.col("record"), record),
        F.when(is_corrupt, F.col("line")).alias("corrupt_text"),
    )


def profile_field_types(files: DataFrame, record: StructType) -> DataFrame:
    """Count the JSON types observed for each top-level field per landing date.

    Archived files compress into very few input splits, so they are repartitioned before parsing.
    Objects are pre-aggregated by shape, so fields are inspected only once per file and shape.
    """
    declared = {
        field.name: _DECLARED_TYPES[type(field.dataType)] for field in record.fields
    }
    tagged_body = json_text.tag_strings(_body_without_bom())
    objects = F.explode(json_text.parse_object_array(tagged_body, MapType(TEXT, TEXT)))
    shape_counts = (
        files.repartition(get_shuffle_partitions(files.sparkSession), "file_name")
        .select("landed_at", "file_name", objects.alias("fields"))
        .groupBy(
            F.to_date("landed_at").alias("landed_date"),
            "file_name",
            F.map_keys("fields").alias("tagged_names"),
            F.transform(F.map_values("fields"), lambda value: value.substr(1, 1)).alias(
                "initials"
            ),
        )
        .count()
        .withColumn(
            "names", F.transform("tagged_names", lambda name: F.substr(name, F.lit(2)))
        )
    )
    field_name = F.col("field_name")
    # Search from the end so that the last occurrence of a duplicate key takes precedence.
    position = F.array_position(F.reverse("names"), field_name)
    json_type = F.when(position == 0, "missing").otherwise(
        _json_type(F.get(F.reverse("initials"), position.cast("int") - 1))
    )
    declared_type = F.map_from_arrays(
        F.lit(list(declared)), F.lit(list(declared.values()))
    )[field_name]
    return (
        shape_counts.withColumn(
            "field_name", F.explode(F.array_union("names", F.lit(list(declared))))
        )
        .groupBy("landed_date", field_name, json_type.alias("json_type"))
        .agg(
            F.sum("count").alias("records"),
            F.count_distinct("file_name").alias("files"),
        )
        .withColumn("as_declared", F.col("json_type").eqNullSafe(declared_type))
    )


@cache
def _file_log_aggs() -> tuple[Column, Column]:
    def has_layout(layout: str) -> Column:
        return F.bool_or(F.col("layout") == layout)

    reason = (
        F.when(has_layout("array"), None)
        .when(has_layout("lines"), "lines")
        .when(has_layout("broken"), "broken")
        .otherwise("blank")
    )
    return F.count("position").alias("records"), reason.alias("reason")


@cache
def _parse_body(record: StructType) -> tuple[Column, Column, Column, list[Column]]:
    """Return expressions to parse a body, detect its layout, explode records and extract fields."""
    body = F.col("body")
    return (
        json_text.parse_records(body, record),
        json_text.detect_layout(body, F.col("records")),
        F.posexplode_outer("records").alias("position", "record"),
        json_text.extract_fields(F.col("record"), record),
    )


def _body_without_bom() -> Column:
    """Decode an archived body as a pipeline run would, stripping the byte-order mark."""
    return decoded(F.col("body").cast("binary"))


def _json_type(first_char: Column) -> Column:
    return (
        F.when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
