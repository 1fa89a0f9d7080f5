"""Redact users' records from the vendor's raw files, leaving all other content unchanged."""

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dripmeter.functions import json_text
from dripmeter.functions.encodings import encode_text
from dripmeter.schemas import TEXT, build_schema
from dripmeter.sources.filesystem import Location
from dripmeter.sources.landing import read_files, restore_files
from dripmeter.sources.scratch import materialize, temporary_folder
from dripmeter.sources.tables import save

# The two field names the vendor has used for the user ID, as prefixed by ``tag_strings``.
_TAGGED_USERS_SCHEMA = build_schema(suserId=TEXT, suser_id=TEXT)


def redact_files(landing: Location, users: DataFrame) -> DataFrame:
    """Remove the records of ``users`` from each file that has any, preserving its encoding.

    Returns each file's layout, removed and kept record counts, and a ``needs_review`` flag that is
    set if the file contains unparseable text, which could not be redacted.
    """
    files = read_files(landing)
    tagged_users = users.select(F.concat(F.lit("s"), "userId").alias("user")).distinct()
    with temporary_folder(landing.spark, "redaction") as temp_folder:
        items = save(_explode_items(files.bodies), temp_folder / "items")
        item_users = items.select(
            "file_name", "position", F.explode(F.array("record.*")).alias("user")
        )
        matches = item_users.join(tagged_users, "user", "left_semi").groupBy(
            "file_name"
        )
        matches = save(
            matches.agg(F.collect_set("position").alias("removed")),
            temp_folder / "hits",
        )
        summary = materialize(
            _summarize_redaction(files.names, items, matches), "redacted"
        )

        # Stage the output before overwriting, so a retried task does not redact a file twice.
        redacted_text = _remove_records(
            F.col("body").cast("binary"), F.col("removed")
        ).cast("string")
        redacted_files = files.bodies.join(matches, "file_name").withColumn(
            "text", redacted_text
        )
        body = encode_text(F.col("text"), F.col("encoding")).alias("body")
        restore_files(
            save(redacted_files.select("file_name", body), temp_folder / "bodies"),
            landing,
        )
    return summary


def _explode_items(files: DataFrame) -> DataFrame:
    """Return one row per array element or line, with its ``position`` and its user IDs."""
    text = F.col("text")

    def build_item(record: Column, is_blank: Column) -> Column:
        return F.struct(record.alias("record"), is_blank.alias("is_blank"))

    def parse_line(line: Column) -> Column:
        tagged = json_text.tag_strings(line)
        return build_item(
            json_text.parse_single_object(tagged, _TAGGED_USERS_SCHEMA),
            json_text.is_blank(line),
        )

    items = F.when(
        F.col("layout") == "lines", F.transform(F.split("body", "\n"), parse_line)
    ).otherwise(F.transform("objects", lambda record: build_item(record, F.lit(False))))
    return (
        files.withColumn("text", json_text.tag_strings(F.col("body")))
        .withColumn("objects", json_text.parse_object_array(text, _TAGGED_USERS_SCHEMA))
        .withColumn("layout", json_text.detect_layout(F.col("body"), F.col("objects")))
        .select(
            "file_name", "layout", F.posexplode_outer(items).alias("position", "item")
        )
        .select("file_name", "layout", "position", "item.*")
    )


def _summarize_redaction(
    file_names: DataFrame, items: DataFrame, matches: DataFrame
) -> DataFrame:
    is_unreadable = (F.col("layout") == "broken") | (
        F.col("record").isNull() & ~F.col("is_blank")
    )
    counts = items.groupBy("file_name", "layout").agg(
        F.count("record").alias("records"),
        F.count_if(is_unreadable).alias("unreadable"),
    )
    files = file_names.join(counts, "file_name", "left").join(
        matches, "file_name", "left"
    )
    removed_count = F.zeroifnull(F.array_size("removed")).cast("long")
    return files.select(
        "file_name",
        F.coalesce("layout", F.lit("blank")).alias("layout"),
        removed_count.alias("removed_records"),
        (F.zeroifnull("records") - removed_count).alias("kept_records"),
        (F.zeroifnull("unreadable") > 0).alias("needs_review"),
    )


def _remove_records(content: Column, positions: Column) -> Column:
    """Remove the array elements or lines at ``positions``, preserving the rest byte for byte."""

    def redact_body(body: bytes, removed_positions: list[int]) -> bytes:
        text = body.decode("latin-1")
        to_remove = set(removed_positions)
        array_prefix = re.match(r"[ \t\r\n]*\[[ \t\r\n]*", text)
        if not array_prefix:
            return b"\n".join(
                line for i, line in enumerate(body.split(b"\n")) if i not in to_remove
            )
        decoder = json.JSONDecoder(parse_int=str)
        separator_pattern = re.compile(r"[ \t\r\n,]*")
        elements, start = [], array_prefix.end()
        while text[start] == "{":
            end = decoder.raw_decode(text, start)[1]
            elements.append((text[start:end], separator_pattern.match(text, end)[0]))
            start = end + len(elements[-1][1])
        retained_parts = [
            part
            for i, element in enumerate(elements)
            if i not in to_remove
            for part in element
        ]
        return "".join(
            [array_prefix[0], *retained_parts[:-1], elements[-1][1], text[start:]]
        ).encode("latin-1")

    return F.udf(redact_body, "binary", useArrow=True)(content, positions)
