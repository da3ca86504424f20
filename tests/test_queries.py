"""Test every built-in query on sample, edge-case and empty tables, using SQL or Python reference implementations."""

import inspect
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from meancross.jobs.queries import discover_queries
from tests.by_loop import REFERENCE_IMPLEMENTATIONS, Tables
from tests.compare import assert_rows_equal, assert_frames_equal, run_sql

QUERIES = discover_queries()
REFERENCE_SQL = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, default_spark, spark
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected tests' queries concurrently, since a single query on small tables leaves most cores idle."""

    def run_query(query: Callable, session: SparkSession, data_dir: str) -> pa.Table:
        return query(session, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    yield {
        (name, folder): pool.submit(
            run_query,
            QUERIES[name],
            spark if folder == "odd_dir" else default_spark,
            request.getfixturevalue(folder),
        )
        for name, folder in dict.fromkeys(
            (params["name"], params["folder"]) for params in selected_params
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_query_matches_reference_sql(request, results, folder, name):
    expected = run_sql(REFERENCE_SQL[name], request.getfixturevalue(folder))
    assert expected.num_rows > 0
    assert_frames_equal(results[name, folder].result(), expected)


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
@pytest.mark.parametrize("folder", ["odd_dir"])
def test_query_matches_reference_implementation(odd_dir, results, folder, name):
    assert_rows_equal(
        results[name, folder].result(), REFERENCE_IMPLEMENTATIONS[name](Tables(odd_dir))
    )


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", ["empty_dir"])
def test_query_returns_no_rows_for_empty_tables(results, folder, name):
    assert results[name, folder].result().num_rows == 0
