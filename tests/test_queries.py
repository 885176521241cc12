"""Test each named query against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from rainfare.catalog import get_named_queries
from tests.support import (
    archive_path,
    assert_matches_sql,
    physical_plan,
    get_reference_sql,
)

QUERIES = {
    name: query
    for name, query in get_named_queries().items()
    if get_reference_sql(query)
}
# Single-threaded query planning dominates runtime on small tables, so run queries concurrently.
MAX_CONCURRENCY = 6
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable(rows):
    plan = physical_plan(rows)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def checking_writer(writer, rows, create=DataFrameWriter.__init__):
    """Wrap ``DataFrameWriter.__init__`` to check intermediate writes for unscalable operators."""
    assert_scalable(rows)
    create(writer, rows)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def checks(request, spark, awkward_archive, empty_archive):
    """Yield futures for one archive's reference SQL comparisons, keyed by query name.

    The edge-case ("awkward") archive simulates a large input: many tasks and no auto-broadcast.
    """
    archives = {
        "sample": archive_path("sf0.001"),
        "awkward": awkward_archive,
        "empty": empty_archive,
    }
    data_dir = archives[request.param]
    simulate_large_input = request.param == "awkward"

    def check_query(query):
        session = spark.newSession()
        if simulate_large_input:
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        result_df = query(session, data_dir)
        assert_scalable(result_df)
        assert_matches_sql(result_df, get_reference_sql(query), data_dir)

    tests = request.session.items
    cases = [test.callspec.params for test in tests if test.module is request.module]
    selected_names = [case["name"] for case in cases if case["checks"] == request.param]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        MAX_CONCURRENCY
    ) as pool:
        patch.setattr(DataFrameWriter, "__init__", checking_writer)
        if simulate_large_input:
            patch.setattr("rainfare.sizing.SMALLEST_TASK_BYTES", 1)
        yield {name: pool.submit(check_query, QUERIES[name]) for name in selected_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql(checks, name):
    checks[name].result()
