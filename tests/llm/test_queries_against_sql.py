import pytest

from shiftproof.jobs import get_equivalent_sql
from shiftproof.llm.queries import quality_verdicts, url_verdicts
from tests.support import assert_rows_equal, run_sql


@pytest.mark.parametrize("job", [quality_verdicts, url_verdicts])
def test_job_matches_equivalent_sql(spark, sample_tables, job):
    columns, expected = run_sql(sample_tables, get_equivalent_sql(job))
    result_df = job(spark, sample_tables)
    assert result_df.columns == columns
    assert_rows_equal(result_df, expected)
