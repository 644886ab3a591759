"""Check that each job with a reference SQL statement matches its output on the sample and edge-case datasets."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_tables_equal, session_settings, run_duckdb_query
from tradequay import plans, streaming
from tradequay.operators.skew import HOT_KEY_ROWS_SETTING
from tradequay.plans.statements import load_statement, list_statement_names

MAX_CONCURRENT_JOBS = 6

# The edge-case dataset runs with large-scale settings and a daylight saving time zone, which must not affect results.
CONF_BY_DATASET = {
    "sample_dir": {},
    "odd_dir": {
        HOT_KEY_ROWS_SETTING: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/New_York",
    },
}


def _find_jobs_with_sql() -> dict:
    module_infos = (
        info
        for package in (plans, streaming)
        for info in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    )
    modules = [importlib.import_module(info.name) for info in module_infos]
    return {
        name: getattr(module, name)
        for module in modules
        for name in list_statement_names()
        if hasattr(module, name)
    }


JOBS_WITH_SQL = _find_jobs_with_sql()


@pytest.fixture(scope="module", params=CONF_BY_DATASET)
def outcomes(request, spark):
    """Run the selected jobs on one dataset. Small jobs spend most of their time waiting, so they run concurrently."""
    source_dir = request.getfixturevalue(request.param)
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_job(name):
        return JOBS_WITH_SQL[name](spark, source_dir).toArrow()

    with session_settings(spark, CONF_BY_DATASET[request.param]), ThreadPoolExecutor(
        MAX_CONCURRENT_JOBS
    ) as pool:
        futures = {name: pool.submit(run_job, name) for name in sorted(selected_jobs)}
    return source_dir, futures


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_output_matches_reference_sql(name, outcomes):
    source_dir, futures = outcomes
    assert_tables_equal(
        futures[name].result(), run_duckdb_query(load_statement(name), source_dir)
    )
