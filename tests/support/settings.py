"""Temporarily override a config value on the shared SparkSession."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous)
