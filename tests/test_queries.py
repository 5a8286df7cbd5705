"""Compare each query with its reference SQL on typical, edge-case and empty datasets."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import AnalysisException

from lexmill import storage
from lexmill.queries.catalog import QUERIES
from tests.support import assert_same_table, run_sql

REFERENCE_SQL = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
QUERIES_REQUIRING_FILES = {"corpus_glob_scan", "word_count_job"}
UNSCALABLE_PLAN_NODES = re.compile("CartesianProduct|NestedLoopJoin|BatchEvalPython")
SESSION_FIXTURE_BY_DATASET = {
    "small_dir": "spark",
    "awkward_dir": "scattered",
    "empty_dir": "spark",
}


@pytest.fixture(scope="module")
def results(request):
    """Yield futures for the selected queries, run concurrently since small queries mostly wait.

    The physical plan of each result and intermediate table is checked for unscalable operators.
    """

    def validate_plan(df):
        assert not UNSCALABLE_PLAN_NODES.search(
            df._jdf.queryExecution().sparkPlan().toString()
        )
        return df

    def run_query(name, session, data_dir):
        return validate_plan(QUERIES[name](session, data_dir)).toArrow()

    write_table = storage.write_table
    patch = pytest.MonkeyPatch()
    patch.setattr(
        storage,
        "write_table",
        lambda df, folder: write_table(validate_plan(df), folder),
    )
    selected = [item for item in request.session.items if item.module is request.module]
    pool, futures = ThreadPoolExecutor(6), {}
    for item in selected:
        name, dataset = item.callspec.params["name"], item.callspec.params["data"]
        session, data_dir = map(
            request.getfixturevalue, (SESSION_FIXTURE_BY_DATASET[dataset], dataset)
        )
        futures[name, dataset] = pool.submit(run_query, name, session, data_dir)
    yield futures
    pool.shutdown(cancel_futures=True)
    patch.undo()


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("data", SESSION_FIXTURE_BY_DATASET)
def test_query_matches_reference_sql(request, results, name, data):
    if data == "empty_dir" and name in QUERIES_REQUIRING_FILES:
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            results[name, data].result()
        return
    expected = run_sql(request.getfixturevalue(data), REFERENCE_SQL[name])
    assert_same_table(results[name, data].result(), expected)
    if data == "awkward_dir":
        assert expected.num_rows > 0


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - REFERENCE_SQL.keys()))
@pytest.mark.parametrize("data", ["empty_dir"])
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    results, name, data
):
    assert results[name, data].result().num_rows == 0
