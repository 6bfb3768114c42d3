"""Check that Spark queries return the same rows as their reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from headroom.catalog import QUERIES
from headroom.crosscheck import duckdb_sql, has_sql
from tests.support import Rows, assert_same_rows, rows_of, run_sql

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]


@pytest.fixture(scope="module")
def result_of(spark, request):
    """Yield a query result lookup. The selected queries are small, so they run concurrently."""
    tests = (item for item in request.session.items if item.module is request.module)
    query_names = dict.fromkeys(item.callspec.params["name"] for item in tests)

    def run_query(name: str, data_dir: str) -> Rows:
        return rows_of(QUERIES[name](spark, data_dir))

    with ThreadPoolExecutor(4) as pool:
        submit_queries = cache(
            lambda data_dir: {
                n: pool.submit(run_query, n, data_dir) for n in query_names
            }
        )
        yield lambda name, data_dir: submit_queries(data_dir)[name].result()
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_query_matches_reference_sql(result_of, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(data_dir, duckdb_sql(name))
    assert expected, "the tables should give the query something to do"
    assert_same_rows(result_of(name, data_dir), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(result_of, empty_dir, name):
    expected = run_sql(empty_dir, duckdb_sql(name)) if has_sql(name) else []
    assert_same_rows(result_of(name, empty_dir), expected)
