"""Check that each job with a reference SQL statement matches DuckDB's result for that statement."""

import pytest

from blotter.cli import discover_table_jobs
from blotter.statements import load_statement, list_statement_names
from tests.support.tables import assert_same_rows, get_physical_plan

JOBS = discover_table_jobs()
STATEMENT_BY_JOB = {
    **{name: name for name in JOBS if name in list_statement_names()},
    "clustered_range_report": "range_report",
    "parquet_scan": "stored_incidents",
    "parquet_sink": "stored_incidents",
}


def check_job_against_sql(spark, dataset, job):
    result_df = JOBS[job](spark, dataset.path)
    expected = dataset.db.sql(load_statement(STATEMENT_BY_JOB[job]))
    rows = result_df.collect()
    assert result_df.columns == expected.columns
    assert_same_rows(rows, expected.fetchall())
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
    return rows


@pytest.mark.parametrize("job", STATEMENT_BY_JOB)
def test_job_matches_sql_on_sample_data(spark, medium, job):
    assert check_job_against_sql(spark, medium, job)


@pytest.mark.parametrize("job", STATEMENT_BY_JOB)
def test_job_matches_sql_on_edge_cases_and_skew_with_large_table_plans(
    spark, awkward, as_if_huge, job
):
    assert check_job_against_sql(spark, awkward, job)
