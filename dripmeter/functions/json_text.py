"""Strict JSON parsing: a file or line either parses completely or is rejected."""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from dripmeter.schemas import TEXT, build_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"((?:[^"\\]++|\\.)*+)"'
# Randomly generated per process, so it cannot collide with file contents.
_NUMBER_MARKER = f"m{secrets.token_hex(16)}"

# ``from_json`` reformats negative zero, decimals and exponents when reading them as strings. The
# last pattern captures the text before the next such number outside a string, and the number.
_INTEGER = r"-?(?:0|[1-9]\d*+)"
_REFORMATTED_NUMBER = (
    rf"(?:{_INTEGER}(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?|-0)(?={_SPACE}[,\]}}])"
)
_NEXT_REFORMATTED_NUMBER = rf'\G((?:[^"\d-]++|{_STRING}|(?!{_REFORMATTED_NUMBER})[\d-]++)*+)({_REFORMATTED_NUMBER})'


def parse_object_array(text: Column, element_type: DataType) -> Column:
    """Parse ``text`` as exactly one complete JSON array of objects, or return null.

    By itself, ``from_json`` accepts a single object as an array and ignores anything after the
    first value. Wrapping the text in an envelope that input cannot forge makes both an error.
    """
    sentinel_field = (
        element_type.names[0] if isinstance(element_type, StructType) else "end"
    )
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{_NUMBER_MARKER}":['),
            text,
            F.lit(f',[{{"{sentinel_field}":"{_NUMBER_MARKER}"}}]]}}'),
        ),
        build_schema(
            **{_NUMBER_MARKER: ArrayType(ArrayType(element_type))}, malformed=TEXT
        ),
        _STRICT_JSON_OPTIONS,
    )

    def extract_objects(parsed: Column) -> Column:
        objects = F.get(parsed[_NUMBER_MARKER], 0)
        sentinel = F.get(F.get(parsed[_NUMBER_MARKER], 1), 0)
        is_complete = parsed["malformed"].isNull() & (
            sentinel[sentinel_field] == _NUMBER_MARKER
        )
        return F.when(
            is_complete & F.forall(objects, lambda item: item.isNotNull()), objects
        )

    return _evaluate_once(envelope, extract_objects)


def parse_records(text: Column, schema: StructType) -> Column:
    """Like ``parse_object_array``, but a mismatched nested field becomes null instead of an error.

    Use ``extract_fields`` to read values from the resulting records.
    """
    flat_schema = build_schema(**dict.fromkeys(schema.names, TEXT))
    text = F.regexp_replace(text, _NEXT_REFORMATTED_NUMBER, f'$1"{_NUMBER_MARKER}$3"')
    objects = parse_object_array(text, flat_schema)
    if flat_schema == schema:
        return objects
    return F.when(objects.isNotNull(), F.from_json(text, ArrayType(schema)))


def extract_fields(record: Column, schema: StructType) -> list[Column]:
    """Return the fields of a ``parse_records`` record, preserving original number formatting."""

    def strip_markers(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, StructType):
            return F.when(
                value.isNotNull(), F.struct(*extract_fields(value, data_type))
            )
        if isinstance(data_type, ArrayType):
            return F.transform(
                value, lambda item: strip_markers(item, data_type.elementType)
            )
        stripped = F.regexp_replace(
            value, f'"{_NUMBER_MARKER}([^"]*)"|{_NUMBER_MARKER}', "$1"
        )
        return F.when(value.contains(_NUMBER_MARKER), stripped).otherwise(value)

    return [
        strip_markers(record[field.name], field.dataType).alias(field.name)
        for field in schema
    ]


def parse_single_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` as exactly one complete JSON object via ``parse_records``, or return null."""
    objects = parse_records(F.concat(F.lit("["), text, F.lit("]")), schema)
    return _evaluate_once(
        objects, lambda records: F.when(F.size(records) == 1, records[0])
    )


def tag_strings(text: Column) -> Column:
    """Prefix every JSON string and key with ``s``, so "1" and 1 differ when read as strings."""
    return F.regexp_replace(text, _STRING, '"s$1"')


def is_blank(text: Column) -> Column:
    return text.rlike(rf"\A{_SPACE}\z")


def is_json_lines(text: Column) -> Column:
    """Check whether the first non-blank line is a complete JSON object."""
    first_line = F.regexp_extract(text, rf"\A{_SPACE}(\{{[^\n]*)", 1)
    return parse_single_object(first_line, build_schema(any_field=TEXT)).isNotNull()


def detect_layout(text: Column, records: Column) -> Column:
    """Return ``array``, ``blank``, ``lines`` or ``broken``, given the ``parse_records`` result."""
    return (
        F.when(records.isNotNull(), "array")
        .when(is_blank(text), "blank")
        .when(is_json_lines(text), "lines")
        .otherwise("broken")
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` with ``value`` bound to a lambda variable, so it is evaluated only once."""
    return F.transform(F.array(value), func)[0]
