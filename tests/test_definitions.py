"""Test that each job with a SQL definition matches its output on the sample, messy and empty extracts."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pickpace.catalog import discover_jobs
from pickpace.definitions import definition_files
from tests.compare import assert_matches_definition

JOBS = discover_jobs()
EXTRACTS = ("sample", "messy", "empty")
JOBS_WITH_DEFINITIONS = [name for name in JOBS if name in definition_files()]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Submit the selected comparisons to a thread pool, since query planning dominates the runtime of small jobs."""
    folders = {
        extract_name: request.getfixturevalue(extract_name) for extract_name in EXTRACTS
    }

    def compare(name, extract):
        return assert_matches_definition(
            JOBS[name](spark.newSession(), folders[extract]), name, folders[extract]
        )

    selected = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["extract"]): pool.submit(compare, **case)
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("extract", EXTRACTS)
@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_definition(comparisons, name, extract):
    rows_compared = comparisons[name, extract].result()
    assert rows_compared > 0 or extract == "empty"
