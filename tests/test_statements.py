"""Test each job against its reference SQL statement and on empty input."""

import pytest

from feedtally import statements
from feedtally.catalog import ARCHIVE_JOBS
from tests.compare import assert_matches_sql

STATEMENTS = statements.load_all()
JOBS_WITH_SQL = [job for job in ARCHIVE_JOBS if job.__name__ in STATEMENTS]


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), sample_dir, STATEMENTS[job.__name__])


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_hot_keys(spark, odd_dir, crowded, job):
    assert_matches_sql(job(spark, odd_dir), odd_dir, STATEMENTS[job.__name__])


@pytest.mark.parametrize("job", ARCHIVE_JOBS)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
