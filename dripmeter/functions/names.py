"""Cached column references for query plans that are rebuilt for every run date."""

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=256)
def columns(*names: str) -> tuple[Column, ...]:
    """Return cached columns, avoiding the four JVM calls PySpark makes each time it gets a name."""
    return tuple(map(F.col, names))
