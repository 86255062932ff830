"""Check that every job that requires only the raw tables handles empty input."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from railmill.jobs import all_jobs
from railmill.specification import load_specification_sql
from tests.support import assert_matches_sql, write_tables

_JOBS_NEEDING_SETUP = (
    "database_export",
    "database_import",
    "user_account_load",
    "report_suite_run",
)
JOBS = {
    name: job
    for name, job in all_jobs().items()
    if name not in _JOBS_NEEDING_SETUP
    and len(inspect.getfullargspec(job).kwonlyargs) == len(job.__kwdefaults__ or ())
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Check the selected jobs concurrently to save time and return futures keyed by job name."""
    folder = write_tables(tmp_path_factory.mktemp("empty"), {})
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]

    def check_job(job):
        if sql := load_specification_sql(job):
            assert_matches_sql(job(spark, folder), folder, sql)
        else:
            values = (value for row in job(spark, folder).collect() for value in row)
            assert not any(value for value in values if isinstance(value, int))

    with ThreadPoolExecutor(6) as pool:
        job_names = [item.callspec.params["name"] for item in selected_tests]
        return {name: pool.submit(check_job, JOBS[name]) for name in job_names}


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(outcomes, name):
    outcomes[name].result()
