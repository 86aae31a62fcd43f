"""Test every job with an exact result against its reference SQL, on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sheetmill.jobs import JOBS
from sheetmill.specification import has_sql
from tests.support import assert_matches_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if has_sql(job)]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir):
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}

    def compare_with_sql(name: str, data: str) -> None:
        job = JOBS[name]
        assert_matches_sql(job(spark, data_dirs[data]).toArrow(), job, data_dirs[data])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["data"]): pool.submit(compare_with_sql, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
