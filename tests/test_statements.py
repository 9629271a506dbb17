"""Test that every job with a reference SQL query matches DuckDB's result for that query."""

import pytest

from siltworks.jobs import discover_jobs
from siltworks.plans.statements import build_job_sql
from tests.support.comparison import assert_matches_sql

JOBS_WITH_STATEMENTS = {
    name: job for name, job in discover_jobs().items() if build_job_sql(job)
}


@pytest.mark.parametrize("job", JOBS_WITH_STATEMENTS.values(), ids=JOBS_WITH_STATEMENTS)
def test_job_matches_reference_sql(spark, archive, job):
    assert assert_matches_sql(job(spark, archive), job, archive) > 0
