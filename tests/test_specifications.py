"""Check that every job with a SQL specification returns exactly the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from railmill.jobs import all_jobs
from railmill.specification import load_specification_sql
from tests.support import assert_matches_sql, settings

JOBS_WITH_SQL = {
    name: job for name, job in all_jobs().items() if load_specification_sql(job)
}

# The edge-case ("awkward") dataset has timestamps in this time zone's spring DST gap.
TIME_ZONES = {"sample": "UTC", "awkward": "America/New_York"}


@pytest.fixture(scope="module", params=TIME_ZONES)
def comparisons(request, spark):
    """Compare each selected job with its SQL on one dataset, concurrently to save time."""
    folder = request.getfixturevalue(request.param)
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]

    def compare_with_sql(job):
        return assert_matches_sql(
            job(spark, folder), folder, load_specification_sql(job)
        )

    time_zone_conf = {"spark.sql.session.timeZone": TIME_ZONES[request.param]}
    with settings(spark, time_zone_conf), ThreadPoolExecutor(6) as pool:
        job_names = {item.callspec.params["name"] for item in selected_tests}
        return {
            name: pool.submit(compare_with_sql, JOBS_WITH_SQL[name])
            for name in sorted(job_names)
        }


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_its_specification(comparisons, name):
    rows_compared = comparisons[name].result()
    assert rows_compared > 0
