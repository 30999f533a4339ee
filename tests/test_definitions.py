"""Tests that every job with a reference SQL query returns exactly the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spokecast.catalog import get_jobs
from spokecast.definitions import list_statement_names
from tests.compare import assert_matches_reference

JOBS = {name: job for name, job in get_jobs().items() if name in list_statement_names()}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since one small job cannot saturate the cores."""
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["comparisons"] == request.param
    )

    def compare(name):
        assert_matches_reference(JOBS[name](spark, data_dir), name, data_dir)

    pool = ThreadPoolExecutor(max_workers=6)
    yield {name: pool.submit(compare, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
