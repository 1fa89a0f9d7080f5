"""Tests that each query with reference SQL returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from dripmeter.queries.catalog import all_queries
from tests.support.compare import assert_same_rows, run_sql, get_reference_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
CONCURRENT_QUERIES = 4


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected tests' queries concurrently and yield a (columns, rows) future per case."""

    def run_query(name: str, data_dir: str) -> tuple[list[str], list]:
        result_df = QUERIES[name](spark, data_dir)
        return result_df.columns, result_df.collect()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(CONCURRENT_QUERIES)
    yield {
        (name, fixture_name): pool.submit(
            run_query, name, request.getfixturevalue(fixture_name)
        )
        for name, fixture_name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
def test_query_matches_reference_sql(results, request, tables, name):
    expected_columns, expected_rows = run_sql(
        request.getfixturevalue(tables), get_reference_sql(name)
    )
    columns, rows = results[name, tables].result()

    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    assert (
        expected_rows or tables == "small_dir"
    ), "the awkward tables should exercise every query"


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_query_handles_empty_tables(results, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    expected_rows = (
        run_sql(data_dir, get_reference_sql(name))[1]
        if name in QUERIES_WITH_SQL
        else []
    )
    assert_same_rows(results[name, tables].result()[1], expected_rows)
