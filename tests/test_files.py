"""Tests for parsing vendor files. All file contents, including corrupt ones, are synthetic."""

from dripmeter.operators.campaigns import flatten_listings
from dripmeter.operators.files import (
    build_file_log,
    recover_json_lines,
    explode_file_records,
)
from dripmeter.schemas import (
    EVENT_RECORD_SCHEMA,
    LISTING_RECORD_SCHEMA,
    TEXT,
    build_schema,
)
from tests.support.compare import collect_sorted_rows
from tests.support.rows import create_df

FILES_SCHEMA = build_schema(file_name=TEXT, body=TEXT)


def test_file_parsing_is_all_or_nothing(spark):
    expected_by_body = {
        '[{"userId": "ann"}, {}]': (2, None),
        " [ ]\n": (0, None),
        " \r\n": (0, "blank"),
        "{}\n{}": (0, "lines"),
        '[{"userId": "ann"}, {"use': (0, "broken"),
        '[{"userId": "ann"}, 7]': (0, "broken"),
        "[{}] [{}]": (0, "broken"),
        "[{}], [{}]": (0, "broken"),
        "[{}],null]} junk": (0, "broken"),
        '[{"userId": 01.5}]': (0, "broken"),
        '[{1.5: "ann"}]': (0, "broken"),
    }
    file_log_df = build_file_log(
        explode_file_records(
            create_df(FILES_SCHEMA, [(body, body) for body in expected_by_body]),
            EVENT_RECORD_SCHEMA,
        )
    )
    assert {
        name: (record_count, reason)
        for name, record_count, reason in collect_sorted_rows(file_log_df)
    } == expected_by_body


def test_type_mismatch_does_not_affect_other_fields_or_listings(spark):
    body = """[
        {"id": "a", "steps": ["text", {"id": "inner"}], "details": {"name": "kept"}},
        {"id": "b", "details": {"schedule": {"start": 1}, "name": "kept"}, "steps": [null, {}]},
        {"id": "c", "details": [{"name": "lost"}], "steps": "[{}]"},
        {"id": "d", "details": {"name": "kept"}, "steps": [{"templateId": "t1"}]}
    ]"""
    listings_df = flatten_listings(
        explode_file_records(
            create_df(FILES_SCHEMA, [("list", body)]), LISTING_RECORD_SCHEMA
        )
    )
    assert collect_sorted_rows(
        listings_df, "campaign_id", "campaign_name", "number_of_steps"
    ) == [
        ("a", "kept", None),
        ("b", "kept", 2),
        ("c", None, None),
        ("d", "kept", 1),
    ]


def test_preserves_numeric_literals_and_numeric_strings_verbatim(spark):
    lines = [
        '{"userId": 1.50, "campaign": 1e3 , "eventTimestamp": 1745830800.123, "action": -0}',
        r'{"userId": "a\": 1.50,", "campaign": [2.0E+1,"3.10"], "eventTimestamp": -12}',
    ]
    expected = [
        ("1.50", "1e3", "1745830800.123", "-0"),
        ('a": 1.50,', '[2.0E+1,"3.10"]', "-12", None),
    ]
    long_array = "[" + '{"x": "y", "z": 1},' * 100_000 + ",".join(lines) + "]"
    exploded_df = explode_file_records(
        create_df(FILES_SCHEMA, [("array", long_array)]), EVENT_RECORD_SCHEMA
    )
    recovered_df = recover_json_lines(
        create_df(FILES_SCHEMA, [("lines", "\n".join(lines))]), EVENT_RECORD_SCHEMA
    )
    for records_df in (exploded_df.where("position >= 100000"), recovered_df):
        assert collect_sorted_rows(records_df, *EVENT_RECORD_SCHEMA.names) == expected
