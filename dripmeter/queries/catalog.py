"""Catalog of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dripmeter.queries import (
    audiences,
    campaigns,
    completion,
    daily_runs,
    delivery,
    estimates,
    feeds,
    holdouts,
    predictions,
    privacy,
    state,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    daily_runs,
    feeds,
    state,
    campaigns,
    completion,
    delivery,
    audiences,
    estimates,
    streams,
    predictions,
    holdouts,
    privacy,
)


def all_queries() -> dict[str, Query]:
    """Return all query module functions with the signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
