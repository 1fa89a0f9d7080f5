"""Expressions that derive a file's feed and date from its name."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from dripmeter.functions.times import parse_strict_date

# Predicate on (file name, feed keyword, yyyyMMdd): whether the file belongs to that feed and date.
NameRule = Callable[[Column, str, Column], Column]


def extract_date_digits(name: Column) -> Column:
    """Return the first eight consecutive digits of ``name``, or an empty string if not found."""
    return F.regexp_extract(name, r"\d{8}", 0)


def name_date(name: Column) -> Column:
    """Parse the first eight consecutive digits as a ``yyyyMMdd`` date; null if invalid."""
    return parse_strict_date(
        F.regexp_replace(extract_date_digits(name), "(....)(..)(..)", "$1-$2-$3")
    )


def extract_all_date_digits(name: Column) -> Column:
    """Return all distinct eight-digit substrings of ``name``, including overlapping ones."""
    return F.array_distinct(F.regexp_extract_all(name, F.lit(r"(?=(\d{8}))")))


def is_feed_file(name: Column, word: str) -> Column:
    """Check whether ``name`` matches ``*<word>*.json``."""
    return name.like(f"%{word}%.json")


def matches_word_then_date(name: Column, word: str, digits: Column) -> Column:
    """Match ``*<word>*<yyyyMMdd>*.json``. This is the daily job's default rule."""
    return F.like(name, F.concat(F.lit(f"%{word}%"), digits, F.lit("%.json")))


def matches_first_date(name: Column, word: str, digits: Column) -> Column:
    """Match feed files on the first date anywhere in the name, so each has at most one date."""
    return is_feed_file(name, word) & (extract_date_digits(name) == digits)


def file_name_error(name: Column, word: str) -> Column:
    """Return the reason a file name is rejected for the feed, or null if it is valid."""
    return F.when(~is_feed_file(name, word), "unexpected_name").when(
        name_date(name).isNull(), "undated_name"
    )
