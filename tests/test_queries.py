"""Compare each built-in query with its DuckDB counterpart and check all of its physical plans."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyweave.queries import (
    catalog,
    catalog_sql,
    prices,
    prices_sql,
    regression,
    regression_sql,
    reviews,
    reviews_sql,
    vectors,
    vectors_sql,
)
from tests.compare import assert_same_table, data_folder, run_sql
from tests.odd_tables import write_tables
from tests.plans import recorded_plans, watching_actions

MODULES = {
    prices: prices_sql,
    catalog: catalog_sql,
    reviews: reviews_sql,
    regression: regression_sql,
    vectors: vectors_sql,
}
QUERIES = [
    pytest.param(query, getattr(sql_module, name.upper(), None), id=name)
    for module, sql_module in MODULES.items()
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
]


@pytest.fixture(scope="module", params=["sf0.001", "odd", "empty"])
def folder(request, tmp_path_factory):
    if request.param.startswith("sf"):
        return data_folder(request.param)
    return write_tables(
        tmp_path_factory.mktemp(request.param), empty=request.param == "empty"
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, folder):
    """Map each selected query to a future of its result and physical plans.

    Queries run concurrently because they spend most of their time waiting when the tables are tiny.
    """

    def run_query(query):
        with recorded_plans() as plans:
            return query(spark, folder).toArrow(), "\n".join(plans)

    tests = (item for item in request.session.items if item.module is request.module)
    selected_queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    pool = ThreadPoolExecutor(max_workers=6)
    with watching_actions():
        yield {query: pool.submit(run_query, query) for query in selected_queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_query(outcomes, folder, query, sql):
    result_table, plan = outcomes[query].result()
    assert "FileScan" in plan
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    if sql is not None:
        assert_same_table(result_table, run_sql(sql, folder))
