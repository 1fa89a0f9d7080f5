"""Helpers for the ``doc_id`` and ``text`` columns that every document operator reads."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID, TEXT = "doc_id", "text"


def doc_id() -> Column:
    return F.col(ID).cast("long").alias(ID)


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(TEXT).cast("string"), F.lit("")).alias(TEXT)


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with operator columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, new_columns: dict[str, Column]) -> DataFrame:
    """Expand ``row_struct`` and append ``new_columns``, replacing columns of the same name."""
    packed = df.select(
        "row",
        F.struct(*(new_columns[name].alias(name) for name in new_columns)).alias(
            "added"
        ),
    )
    passthrough_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    return packed.select(
        *(packed["row"][name].alias(name) for name in passthrough_names), "added.*"
    )


def descending_batches(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split rows with non-null ids into up to ``num_batches`` balanced id ranges, highest first."""
    id_col = F.col(ID)
    probabilities = [step / num_batches for step in range(1, num_batches)]
    quantiles = (
        df.agg(F.percentile_approx(id_col, probabilities, 100)).first()[0]
        if probabilities
        else None
    )
    if not quantiles:
        return [df.where(id_col.isNotNull())]
    bounds = sorted(set(quantiles), reverse=True)
    inner_ranges = [
        (id_col <= upper) & (id_col > lower) for upper, lower in pairwise(bounds)
    ]
    return [
        df.where(in_range)
        for in_range in (id_col > bounds[0], *inner_ranges, id_col <= bounds[-1])
    ]
