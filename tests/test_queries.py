"""Test every named query against its reference SQL, if any, and on empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from barspark.plans.catalog import get_queries
from tests.compare import assert_same_rows, run_sql

QUERIES = get_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


def prefetch_query_results(request, spark, data_dir):
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""
    selected_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    pool = ThreadPoolExecutor(4)

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def query_runs(request, spark, data_dir):
    yield from prefetch_query_results(request, spark, data_dir)


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_dir):
    yield from prefetch_query_results(request, spark, empty_dir)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(query_runs, data_dir, name):
    expected = run_sql(SQL_STATEMENTS[name], data_dir)
    assert len(expected) > 0
    assert_same_rows(query_runs[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(empty_runs, name):
    assert len(empty_runs[name].result()) == 0
