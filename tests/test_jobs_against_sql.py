"""Check that each job with an equivalent DuckDB query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shiftproof.jobs import discover_jobs, get_equivalent_sql
from tests.support import assert_rows_equal, run_sql

JOBS = {name: job for name, job in discover_jobs().items() if get_equivalent_sql(job)}


def compare(spark, job, folder):
    expected_columns, expected_rows = run_sql(folder, get_equivalent_sql(job))
    result_df = job(spark, folder)
    assert result_df.columns == expected_columns
    assert_rows_equal(result_df, expected_rows)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""
    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_items]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare, spark, JOBS[case["name"]], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_equivalent_sql(comparisons, name, tables):
    comparisons[name, tables].result()
