"""Tests that data quality checks pass on clean synthetic tables and detect injected faults."""

from datetime import date

import pytest

from runrate.catalog import JOBS
from runrate.operators import metric_checks
from runrate.plans.quality import qa_bridge_guardrails
from runrate.plans.revenue import arr_bridge
from tests.support import (
    event,
    make_df,
    collect_sorted_rows,
    subscription,
    write_tables,
)

DAY = "2025-07-01"


@pytest.fixture(scope="module")
def clean_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("clean"),
        calendar_day=[(DAY,)],
        dim_plan=[("team", "Team", "seat", 0.1, None)],
        dim_account=[("A", "mid", "eu", DAY)],
        dim_user=[("U", "A", "admin", DAY)],
        subscriptions=[
            subscription("A", DAY, "2025-08-31", mrr=3 * 0.1, seats=3),
            subscription("A", "2025-08-31", mrr=6 * 0.1, seats=6),
        ],
        usage_daily=[("A", "team", DAY, 1, 1, False)],
        product_events=[event(DAY, "signup")],
        opportunities=[("O", "A", "inbound", "won", 1.0, DAY, DAY)],
        tickets=[("T", "A", "bug", DAY, DAY, 5)],
    )


@pytest.mark.parametrize(
    ("check", "finding"),
    [
        ("calendar_gaps", "true"),
        ("mrr_assertions_run", "violations > 0"),
        ("qa_activation_guardrails", "violations > 0"),
        ("qa_allowed_values", "true"),
        ("qa_bridge_guardrails", "NOT passed"),
        ("qa_conditional_nulls", "violations > 0"),
        ("qa_natural_keys", "repeated_keys > 0"),
        ("qa_nrr_guardrails", "NOT (formulas_agree AND within_bounds)"),
        ("qa_price_formula", "true"),
        ("qa_ref_integrity", "orphan_rows > 0"),
        ("qa_required_values", "null_rows > 0"),
        ("qa_slice_totals", "NOT passed"),
        ("qa_unique_account_month", "true"),
    ],
)
def test_check_reports_no_violations_on_clean_tables(spark, clean_dir, check, finding):
    assert collect_sorted_rows(JOBS[check](spark, clean_dir).filter(finding)) == []


def test_month_without_accounts_is_reported_missing(spark, tmp_path):
    subscriptions = [
        subscription("A", "2025-06-01", "2025-07-01"),
        subscription("A", "2025-09-01"),
    ]
    data_dir = write_tables(tmp_path, subscriptions=subscriptions)
    assert arr_bridge(spark, data_dir).count() == 3
    failed = qa_bridge_guardrails(spark, data_dir).filter("NOT passed")
    assert collect_sorted_rows(failed, "month_end_date", "month_missing") == [
        ("2025-08-31", True)
    ]


def test_detects_duplicate_and_null_activation_flags(spark):
    # Build invalid flags by hand, since a correct job never produces them.
    rows = [
        ("A", date(2025, 7, 1), True),
        ("A", date(2025, 7, 1), None),
        ("B", None, False),
    ]
    flags = spark.createDataFrame(
        rows, "account_id string, signup_date date, activated boolean"
    )
    accounts = make_df(spark, "dim_account", [("A", None, None, "2025-07-02")])
    result = metric_checks.activation_guardrails(flags, accounts)
    assert dict(collect_sorted_rows(result, "check_name", "violations")) == {
        "no_signup_date": 1,
        "null_flag": 1,
        "repeated_pair": 1,
        "several_signup_dates": 2,
        "signup_before_first_seen": 2,
    }


def test_one_cent_difference_fails_plan_reconciliation(spark):
    columns = ["checked", "negative_mrr", "active_rule", "difference_mrr"]
    findings = spark.createDataFrame([(1, 0, 0, 0.0), (1, 0, 0, 0.01)], columns)
    result = metric_checks.snapshot_assertions(findings)
    assert collect_sorted_rows(result.filter("violations > 0")) == [
        ("plan_vs_company", 2, 1)
    ]
