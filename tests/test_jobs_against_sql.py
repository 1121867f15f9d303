"""Check that each job with reference SQL returns the same rows, column names and types."""

import pytest

from boletim.plans import all_jobs, get_job_sql
from tests.support.rows import assert_same_rows, run_sql

JOBS = {name: job for name, job in all_jobs().items() if get_job_sql(job)}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, data_dir, name):
    result = JOBS[name](spark, data_dir).toArrow()
    expected = run_sql(get_job_sql(JOBS[name]), data_dir)

    def get_column_types(table):
        return [
            (column.name, str(column.type).split("[")[0]) for column in table.schema
        ]

    assert get_column_types(result) == get_column_types(expected)
    assert_same_rows(result, expected)
