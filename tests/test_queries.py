"""Run every query on realistic, messy and empty input, and compare it with its reference SQL where available."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.compare import assert_matches_reference_sql
from wardlake.catalog import QUERIES, get_query_description, get_query_summary
from wardlake.definitions import has_sql_definition

pytestmark = pytest.mark.filterwarnings("ignore:there are no rows to learn from")


def check_plan(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in plan
    return df


@pytest.fixture(scope="module")
def folders(small_dir, messy_dir, empty_dir):
    return {"realistic": small_dir, "hostile": messy_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def outcomes(request, spark, splitting_spark, folders):
    """Yield a future per selected case, run concurrently because one query on small input leaves cores idle."""

    def run_query(name, data):
        result_df = QUERIES[name](
            splitting_spark if data == "hostile" else spark, folders[data]
        )
        return check_plan(result_df).toArrow()

    def observe_with_plan_check(df, *metrics):
        return original_observe(
            check_plan(df) if df.sparkSession is splitting_spark else df, *metrics
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    original_observe = DataFrame.observe
    with pytest.MonkeyPatch.context() as patcher:
        # Materialized intermediates go through observe(), so their plans are checked even if the result is just a scan.
        patcher.setattr(DataFrame, "observe", observe_with_plan_check)
        yield {
            (case["name"], case["data"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["realistic", "hostile", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(outcomes, folders, name, data):
    result = outcomes[name, data].result()
    if has_sql_definition(name):
        assert_matches_reference_sql(result, folders[data], name)
    elif data != "hostile":
        assert (result.num_rows == 0) == (data == "empty")


def test_every_query_has_summary_and_description():
    assert all(
        get_query_summary(name).endswith(".")
        and get_query_description(name) != get_query_summary(name)
        for name in QUERIES
    )
