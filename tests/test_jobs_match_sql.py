"""Check that each job with a reference SQL query matches it exactly, including column types."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from fareledger.catalog import jobs, sql_statements
from tests.support import assert_same_rows, run_sql

JOBS, STATEMENTS = jobs(), sql_statements()
JOBS_WITH_SQL = sorted(set(JOBS) & set(STATEMENTS))

# Typical data in a default session, and edge-case data on the code paths for large groups.
SETUPS = {"ordinary": ("spark", "medium_data"), "awkward": ("crowded", "awkward_data")}
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def with_plan_check(action, get_df):
    """Wrap an action to first assert that its physical plan has no slow operators.

    Checking only the returned DataFrame is not enough: most jobs do their work in earlier
    actions and return a plain scan.
    """

    def wrapper(target, *args, **kwargs):
        plan = get_df(target)._jdf.queryExecution().sparkPlan().toString()
        assert [operator for operator in SLOW_OPERATORS if operator in plan] == []
        return action(target, *args, **kwargs)

    return wrapper


@pytest.fixture(scope="module")
def checked_plans(spark):
    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patcher:
        for action in ("checkpoint", "toArrow"):
            patcher.setattr(
                df_class,
                action,
                with_plan_check(getattr(df_class, action), lambda df: df),
            )
        checked_write = with_plan_check(
            DataFrameWriter.parquet, lambda writer: writer._df
        )
        patcher.setattr(DataFrameWriter, "parquet", checked_write)
        yield


@pytest.fixture(scope="module", params=SETUPS)
def runs(request, checked_plans):
    """Run the selected jobs concurrently, since a single job leaves most cores idle."""
    session, data_dir = map(request.getfixturevalue, SETUPS[request.param])
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["runs"] == request.param
    ]

    def run_job(name):
        return JOBS[name](session, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield data_dir, {name: pool.submit(run_job, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(runs, name):
    data_dir, futures = runs
    result = futures[name].result()
    assert result.num_rows > 0
    assert_same_rows(result, run_sql(data_dir, STATEMENTS[name]))
