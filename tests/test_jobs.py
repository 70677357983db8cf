"""Tests that compare each exact (non-approximate) job with its reference SQL."""

import pytest

from cardwatch.plans.catalog import JOBS
from tests.support.sql import JOB_SQL, assert_matches_sql, query

NIGHTLY_JOBS = [
    "seed_holder_tables",
    "stage_transaction_files",
    "load_transaction_facts",
    "load_passport_blacklist",
    "load_terminal_history",
    "fraud_report",
    "daily_run",
]


@pytest.mark.parametrize("name", JOB_SQL)
def test_job_on_edge_case_data(spark, odd_dir, name):
    assert query(
        odd_dir, JOB_SQL[name]
    ), "the odd rows must give the job something to find"
    assert_matches_sql(JOBS[name](spark, odd_dir), odd_dir, JOB_SQL[name])


@pytest.mark.parametrize("name", NIGHTLY_JOBS)
def test_job_on_realistic_data(spark, sample_dir, generated_code, name):
    assert_matches_sql(JOBS[name](spark, sample_dir), sample_dir, JOB_SQL[name])


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(spark, empty_dir, name):
    result_df = JOBS[name](spark, empty_dir)
    if name in JOB_SQL:
        assert_matches_sql(result_df, empty_dir, JOB_SQL[name])
    else:
        assert result_df.isEmpty()


@pytest.mark.parametrize(
    ("name", "naively_read"),
    [
        ("stage_blacklist_workbooks", "FROM staged_blacklist"),
        ("stage_terminal_workbooks", "FROM staged_terminals"),
    ],
)
def test_staged_workbooks_match_reference_reader(spark, any_dir, name, naively_read):
    assert query(any_dir, naively_read)
    assert_matches_sql(JOBS[name](spark, any_dir), any_dir, naively_read)
