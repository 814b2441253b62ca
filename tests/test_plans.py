"""Compare every deterministic predefined run with its SQL or brute-force reference implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, when

from shopgrade.plans import all_runs, sql
from tests.bruteforce.portfolio import BruteForce
from tests.helpers import assert_arrow_table_equals, query_duckdb

RUNS = all_runs()
RUNS_WITH_SQL = [name for name in RUNS if sql.exists(name)]
RUNS_WITH_BRUTE_FORCE = [name for name in RUNS if hasattr(BruteForce, name)]


def drop_load_times(name, df):
    """Drop or null out timestamps that depend on when the run executes."""
    if name == "refresh_restart":
        return df.withColumn(
            "last_updated", when(~col("advanced"), col("last_updated"))
        )
    return df.drop("updated_at") if name == "load_social_metrics" else df


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Map each selected run to a future. Query planning dominates on small tables, so runs execute concurrently."""

    def execute_run(name):
        return drop_load_times(name, RUNS[name](spark, data_dir)).toArrow()

    selected_runs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    batch_pool = ThreadPoolExecutor(3)
    stream_pool = ThreadPoolExecutor(1)
    pools = {
        name: stream_pool if name.startswith("stream_") else batch_pool
        for name in selected_runs
    }
    yield {name: pool.submit(execute_run, name) for name, pool in pools.items()}
    batch_pool.shutdown(cancel_futures=True)
    stream_pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", RUNS_WITH_SQL)
def test_run_matches_sql(results, data_dir, name):
    assert_arrow_table_equals(
        results[name].result(), query_duckdb(data_dir, sql.build_sql_statement(name))
    )


@pytest.mark.parametrize("name", RUNS_WITH_BRUTE_FORCE)
def test_run_matches_brute_force(results, brute_force, name):
    assert_arrow_table_equals(results[name].result(), getattr(brute_force, name)())
