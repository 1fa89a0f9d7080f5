"""Message action codes, with their predicates and aggregates."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The vendor's action codes. Any other code counts as activity, but never as an open.
DELIVERED = "MESSAGE_DELIVERED"
OPENED = "MESSAGE_OPENED"
FAILED = "DELIVERY_FAILED"


@cache
def is_delivery() -> Column:
    return F.col("action") == DELIVERED


@cache
def is_open() -> Column:
    return F.col("action") == OPENED


@cache
def is_failure() -> Column:
    return F.col("action") == FAILED


def action_counts() -> list[Column]:
    """Return ``delivered``, ``opened`` and ``failed`` counts. Events must be deduplicated first."""
    return [
        F.count_if(is_delivery()).alias("delivered"),
        F.count_if(is_open()).alias("opened"),
        F.count_if(is_failure()).alias("failed"),
    ]
