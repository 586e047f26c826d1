"""Compare each job that has a reference SQL query against it on typical, edge-case and empty data."""

from starcast.plans import all_jobs, sql
from tests.support import assert_same_rows, parametrize_job_runs, fetch_sql_result

JOBS = [job for name, job in all_jobs().items() if name in sql.names()]


@parametrize_job_runs(JOBS, ["sf0.001", "odd", "empty"])
def test_job_matches_sql(run, name):
    expected_columns, expected_rows = fetch_sql_result(name, run.data_dir)
    assert run.columns == expected_columns
    assert_same_rows(run.rows, expected_rows)
