"""Helpers for comparing results regardless of row order."""

import importlib
import importlib.util

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from dripmeter.queries.catalog import all_queries
from tests.support.rows import TABLE_SCHEMAS


def collect_sorted_rows(result: DataFrame | list, *columns: str) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).collect()
    return sorted(map(tuple, result), key=_row_sort_key)


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that the rows match in any order, with a small tolerance for floats."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or row == tuple(
            map(_approx_if_float, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected)


def get_reference_sql(query_name: str) -> str | None:
    """Return the reference SQL for a catalog query, or None if it has none."""
    module_name = f"{all_queries()[query_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query_name.upper(), None)


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the tables in `data_dir` and return column names and rows."""
    # With multiple threads, DuckDB intermittently hits an internal error in full joins.
    with duckdb.connect(config={"threads": 1}) as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def run_sql_to_pandas(data_dir: str, statement: str) -> pd.DataFrame:
    columns, rows = run_sql(data_dir, statement)
    return pd.DataFrame(rows, columns=columns)


def _row_sort_key(row: tuple) -> list:
    return [
        (0,) if v is None else (1, round(v, 6) if isinstance(v, float) else v)
        for v in row
    ]


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-11) if isinstance(value, float) else value
    )
