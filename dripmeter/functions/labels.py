"""Label rows with the conditions they satisfy."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def matching_labels(**conditions: Column) -> Column:
    """Return an array with the name of each condition that is true."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.array_compact(F.array(*labels))
