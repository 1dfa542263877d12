"""Tests that each job matches its reference SQL on sample, edge-case and empty data, and with a
mid-month report date."""

from datetime import date
from functools import partial

import pytest

from runrate.catalog import JOBS, get_job_parameters
from runrate.plans import REPORT_DATE
from runrate.session import run_concurrently
from tests.support import (
    assert_same_table,
    get_physical_operators,
    recorded_writes,
    run_sql,
    get_reference_sql,
)

JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]

# Physical operators that compare all pairs of rows or call Python for each row.
UNSCALABLE_OPERATORS = {
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_and_has_scalable_plan(
    spark, sample_dir, awkward_dir, empty_dir, name
):
    def check_job(data_dir, **params):
        report_date = params.get("report_date", REPORT_DATE)
        query = get_reference_sql(name).replace(str(REPORT_DATE), str(report_date))
        result = JOBS[name](spark, data_dir, **params)
        expected = run_sql(data_dir, query)
        assert expected.num_rows > 0 or data_dir == empty_dir
        assert_same_table(result.toArrow(), expected)
        return result

    checks = [
        partial(check_job, data_dir)
        for data_dir in (sample_dir, awkward_dir, empty_dir)
    ]
    if "report_date" in get_job_parameters(JOBS[name]):
        checks.append(partial(check_job, awkward_dir, report_date=date(2025, 6, 17)))
    with recorded_writes() as written_dfs:
        sample_result, *_ = run_concurrently(spark, *checks)
    # Runs differ only in their input, so check one staged or published plan per column list.
    for df in (sample_result, *{tuple(df.columns): df for df in written_dfs}.values()):
        assert not UNSCALABLE_OPERATORS & set(get_physical_operators(df))


def test_every_exact_job_has_reference_sql():
    approximate_modules = ("runrate.plans.estimates", "runrate.plans.predictions")
    exact_jobs = [
        name for name, job in JOBS.items() if job.__module__ not in approximate_modules
    ]
    assert set(exact_jobs) <= set(JOBS_WITH_SQL)
