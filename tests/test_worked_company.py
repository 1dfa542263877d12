"""Test job outputs against hand-calculated results for a small synthetic company.

Month-end MRR in 2024:           January   February   March
A upgrades from team to pro          100        100     250
B churns and reactivates              60          0      40
C subscribes to the usage plan         0         10      10
"""

from collections import Counter
from datetime import date

import pytest

from runrate.catalog import JOBS, get_job_parameters
from tests.support import event, collect_sorted_rows, subscription, write_tables

JAN = "2024-01-31"
FEB = "2024-02-29"
MAR = "2024-03-31"
JAN_1 = "2024-01-01"
FEB_1 = "2024-02-01"
MAR_1 = "2024-03-01"
MAR_9, MAR_10 = "2024-03-09", "2024-03-10"

TABLES = {
    "calendar_day": [(MAR_9,), (MAR_10,), (MAR,)],
    "dim_plan": [
        ("team", "Team", "seat", 20.0, None),
        ("pro", "Pro", "seat", 50.0, None),
        ("usage", "Usage", "usage", 0.0, 0.02),
    ],
    "dim_account": [
        ("A", "small", "us", JAN_1),
        ("B", "mid", "eu", "2024-01-10"),
        ("C", "small", None, FEB_1),
    ],
    "dim_user": [("U1", "A", "admin", JAN_1), ("U2", "A", "member", MAR_10)],
    "subscriptions": [
        subscription("A", JAN_1, MAR_10, 100, seats=5),
        subscription("A", MAR_10, None, 250, "pro", seats=6),
        subscription("B", "2024-01-15", "2024-02-10", 60, seats=3),
        subscription("B", MAR_1, None, 40, seats=2),
        subscription("C", FEB_1, None, 10, "usage", units=500),
    ],
    "subscription_changes": [
        (1, "2024-04-02", "upsert", *subscription("A", JAN_1, MAR_10, 80))
    ],
    "usage_daily": [
        ("A", "team", "2024-02-20", 0, 50, False),
        *[("C", "usage", MAR_9, 400, 4, True)] * 2,
        ("C", "usage", MAR_10, 300, 1, True),
        ("C", "usage", "2024-03-11", None, None, True),
    ],
    "product_events": [
        event(JAN_1, "signup", "A", "U1"),
        event("2024-01-02", "project_create", "A", "U1"),
        event("2024-01-05", "subscribe_click", "A", "U1"),
        event("2024-01-10", "signup", "B", "U2"),
        event(MAR_9, "job_run", "A", "U1"),
        event(MAR_10, "API_CALL", "A", "U2"),
    ],
    "invoices": [
        (JAN_1, "B", "team", 33.0, 5.0),
        *[(MAR_1, "A", "pro", 180.0, 0.0)] * 2,
        (MAR_1, "B", "pro", 50.0, None),
        (MAR_1, "C", "usage", 14.0, 0.0),
    ],
    "opportunities": [
        ("O1", "A", "inbound", "won", 1200.0, "2024-01-09", "2024-02-08"),
        ("O2", "B", "outbound", "lost", 500.0, "2024-01-12", "2024-01-20"),
        ("O3", "B", None, "discovery", 300.0, "2024-01-15", FEB_1),
    ],
    "tickets": [
        ("T1", "A", "bug", MAR_1, "2024-03-04", 2),
        ("T2", "A", "bug", "2024-03-02", "2024-03-20", 5),
        ("T3", "B", None, "2024-03-05", None, None),
    ],
    "acquisition_spend": [
        *[(1, "2024-01-03", "outbound", None, 90.0)] * 2,
        (2, "2024-04-01", "outbound", None, 999.0),
    ],
    "events": [
        *(
            (f"{MAR_1} {hour}:00", 1, kind)
            for hour, kind in ((10, "view"), (10, "click"))
        ),
        *(
            (f"{MAR_1} {hour}:00", 2, kind)
            for hour, kind in ((10, "click"), (11, "view"))
        ),
        *((f"{MAR_1} 12:00", user_id, "purchase") for user_id in (1, 2, 3)),
    ],
    "orders": [(1, 10.0, JAN_1), (2, 20.0, JAN), (1, 5.0, MAR_1), (1, None, MAR_9)],
}


@pytest.fixture(scope="module")
def company_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("company"), **TABLES)


def job_case(job_name, *expected_rows, where="true", month=None, **settings):
    condition = f"{where} AND month_end_date = '{month}'" if month else where
    return pytest.param(JOBS[job_name], settings, condition, expected_rows, id=job_name)


REVENUE_CASES = [
    job_case(
        "mrr_as_of_by_plan",
        ("team", 2, 2, 140, 70),
        ("usage", 1, 1, 10, 10),
        as_of=date(2024, 3, 9),
    ),
    job_case(
        "mrr_mix_as_of",
        (MAR_9, "segment", "small", "team", 1, 100, 110, 150, 100 / 110, 110 / 150),
        (MAR_9, "segment", "small", "usage", 1, 10, 110, 150, 10 / 110, 110 / 150),
        (MAR_9, "segment", "mid", "team", 1, 40, 40, 150, 1, 40 / 150),
        where="slice_name = 'segment'",
        as_of=date(2024, 3, 9),
    ),
    job_case(
        "active_on",
        ("A", "team", JAN_1, MAR_10, True, False),
        ("A", "pro", MAR_10, None, True, True),
        where="account_id = 'A'",
        as_of=date(2024, 3, 10),
    ),
    job_case(
        "mrr_daily_run_rate",
        (MAR_9, 3, 3, 150, 1800, 0),
        (MAR_10, 3, 3, 300, 3600, 150),
        (MAR, 3, 3, 300, 3600, 0),
    ),
    job_case(
        "movements_company",
        (FEB, "churn", 1, 60, 0, -60, 0.5),
        (FEB, "flat", 1, 100, 100, 0, 0.5),
        (FEB, "new", 1, 0, 10, 10, 0.5),
        month=FEB,
    ),
    job_case(
        "mrr_reactivations", (JAN, 2, 0, 160, 0), (FEB, 1, 0, 10, 0), (MAR, 0, 1, 0, 40)
    ),
    job_case(
        "top_mrr_movers",
        (MAR, "gain", 1, "A", 100, 250, 150),
        (MAR, "gain", 2, "B", 0, 40, 40),
        month=MAR,
    ),
    job_case(
        "plan_migrations",
        (MAR, "team", "pro", 1, 100, 250),
        (MAR, "none", "team", 1, 0, 40),
        (MAR, "usage", "usage", 1, 10, 10),
        month=MAR,
    ),
    job_case(
        "arr_bridge_by_slice",
        (FEB, "team", "small", "us", 1200, 0, 0, 0, 0, 1200),
        (FEB, "team", "mid", "eu", 720, 0, 0, 0, 720, 0),
        (FEB, "usage", "small", "unknown", 0, 120, 0, 0, 0, 120),
        month=FEB,
    ),
    job_case("arr_bridge_annualised", (MAR_1, 3600, 0, 0, 0, 3600)),
    job_case(
        "plan_mix", (MAR, "Pro", 250), (MAR, "Team", 40), (MAR, "Usage", 10), month=MAR
    ),
    job_case(
        "plan_mix_share",
        (FEB, "team", 1, 100, 110, 100 / 110),
        (FEB, "usage", 1, 10, 110, 10 / 110),
        month=FEB,
    ),
    job_case(
        "mrr_by_slice",
        (MAR, 5, "all", "small", "all", 2, 260),
        (MAR, 5, "all", "mid", "all", 1, 40),
        (MAR, 7, "all", "all", "all", 3, 300),
        where="slice_level IN (5, 7)",
        month=MAR,
    ),
    job_case(
        "plan_catalog_repricing",
        ("pro", "seat", 50, 1, 6, 250, 300, 50),
        where="change_mrr > 0",
    ),
    job_case(
        "nrr_grr_by_slice",
        (FEB, "company", "all", 160, 0, 60, 0.625, 0.625),
        (FEB, "segment", "small", 100, 0, 0, 1, 1),
        (FEB, "segment", "mid", 60, 0, 60, 0, 0),
        where="slice_name IN ('company', 'segment')",
        month=FEB,
    ),
    job_case(
        "nrr_trailing_12m",
        ("2025-01-31", 2, 2, 160, 290, 290 / 160, 140 / 160),
        ("2025-02-28", 2, 2, 110, 260, 260 / 110, 1),
        report_date=date(2025, 2, 28),
    ),
    job_case(
        "revenue_cohort_retention",
        (JAN_1, 0, 2, 2, 160, 1, 1),
        (JAN_1, 1, 2, 1, 100, 0.5, 0.625),
        (JAN_1, 2, 2, 2, 290, 1, 290 / 160),
        where=f"cohort_month = '{JAN_1}'",
    ),
    job_case(
        "account_survival",
        ("small", 1, 2, 0, 1),
        ("small", 2, 1, 0, 1),
        ("mid", 1, 1, 1, 0),
    ),
    job_case(
        "mrr_restatement",
        (JAN, 160, 140, -20, 1),
        (FEB, 110, 90, -20, 1),
        (MAR, 300, 300, 0, 0),
    ),
    job_case(
        "warehouse_refresh",
        (JAN, 2, 0, 1680, 2),
        (FEB, 2, 0, 1080, 0),
        (MAR, 3, 0, 3600, 0),
    ),
]

PRODUCT_AND_USAGE_CASES = [
    job_case(
        "activation_by_slice",
        (f"{JAN_1}T00:00:00", "plan_id", "team", 2, 1, 0.5),
        (f"{FEB_1}T00:00:00", "plan_id", "usage", 1, 0, 0),
        where="slice_name = 'plan_id'",
    ),
    job_case(
        "activation_outcomes",
        (JAN_1, True, 1, 1, 1, 1, 1),
        (JAN_1, False, 1, 0, 1, 0, 1),
        (FEB_1, False, 1, 0, 1, 0, 1),
    ),
    job_case(
        "user_retention_cohorts",
        (JAN_1, True, 0, 1, 1, 1),
        (JAN_1, True, 1, 1, 0, 0),
        (JAN_1, True, 2, 1, 1, 1),
        where="activated",
    ),
    job_case("pql_to_paid", (JAN_1, True, 1, 1, 1, 0), (JAN_1, False, 1, 1, 1, 5)),
    job_case("pql_sales_follow_up", (JAN_1, 1, 1, 1, 1, 4), days=4),
    job_case("pql_sales_follow_up", (JAN_1, 1, 0, 0, 0, None), days=3),
    job_case(
        "active_users_rolling",
        (MAR_9, 1, 1, 1, 1),
        (MAR_10, 1, 2, 2, 0.5),
        (MAR, 0, 0, 2, 0),
    ),
    job_case(
        "feature_use_by_plan",
        (MAR_1, "team", "job_run", 1, 1),
        (MAR_1, "pro", "api_call", 1, 1),
        where=f"event_month = '{MAR_1}'",
    ),
    job_case(
        "usage_rollup_daily",
        ("A", MAR_9, 1, 1, 1, False),
        ("A", MAR_10, 1, 1, 1, False),
        where="billable_units > 0",
    ),
    job_case(
        "usage_zero_fill",
        ("C", MAR_9, 800, 8, True, True),
        ("C", MAR_10, 300, 1, True, True),
        ("C", MAR, 0, 0, False, False),
        where="account_id = 'C'",
    ),
    job_case("usage_vs_commit", (MAR, "C", 500, 700, 1.4, 200, 4)),
    job_case(
        "pre_churn_signals",
        ("A", 250, 0, 50, 40, True),
        ("B", 40, 0, 0, None, True),
        ("C", 10, 9, 0, 20, False),
        silent_days=21,
    ),
    job_case("api_error_streaks", ("C", MAR_9, "2024-03-11", 3, 1100)),
    job_case("store_event_funnel", (MAR_1, 3, 2, 1, 1, 0.5)),
    job_case(
        "store_order_cohorts", (JAN_1, 0, 2, 2, 2, 30, 1), (JAN_1, 2, 2, 1, 2, 5, 0.5)
    ),
]

BILLING_AND_CUSTOMER_CASES = [
    job_case(
        "billing_schedule",
        (JAN_1, "B", "team", 60),
        (FEB_1, "B", "team", 60),
        (MAR_1, "B", "team", 40),
        where="account_id = 'B'",
    ),
    job_case(
        "billing_exceptions",
        (MAR_1, "A", "team", 1, 0, "missing", 0),
        (MAR_1, "A", "pro", 1, 2, "surplus", 360),
        (MAR_1, "B", "team", 1, 0, "missing", 0),
        (MAR_1, "B", "pro", 0, 1, "unexpected", 50),
        lookback_months=0,
    ),
    job_case(
        "invoice_mrr_variance",
        (JAN_1, "team", 33, 5, 28, 160, -132, 5 / 33),
        where="mrr = 160",
    ),
    job_case(
        "credit_policy_effects",
        (JAN, True, 1, 5, 60, 0, 0),
        (JAN, False, 1, 0, 100, 1, 1),
        (FEB, False, 2, 0, 110, 1, 260 / 110),
        months=1,
    ),
    job_case(
        "opportunity_conversion",
        (JAN_1, "inbound", 1, 1, 0, 1, 1200, 30),
        (JAN_1, "outbound", 1, 0, 1, 0, 0, None),
        (JAN_1, "unknown", 1, 0, 0, None, 0, None),
    ),
    job_case(
        "open_deals_month_end",
        (JAN, "inbound", 1, 1200, 22, 1),
        (JAN, "unknown", 1, 300, 16, 0),
        month=JAN,
        stale_after_days=16,
    ),
    job_case(
        "source_attribution",
        (JAN_1, "self_serve", 2, 1320, 0, None),
        (JAN_1, "outbound", 0.5, 360, 90, 4),
        (JAN_1, "unknown", 0.5, 360, 0, None),
    ),
    job_case(
        "ticket_resolution_csat",
        (MAR_1, "bug", 2, 2, 1, 10.5, 3.5),
        (MAR_1, "other", 1, 0, 0, None, None),
    ),
    job_case(
        "account_health_scorecard",
        ("A", 250, 0, 0, 2, 360, 0, 3.5, 0),
        ("B", 40, 0, 0, 0, 50, 1, None, 300),
        ("C", 10, 1100, 3, 0, 14, 0, None, 0),
    ),
    job_case("linked_account_groups", ("A", "A", 2, 290), ("B", "A", 2, 290)),
]

PREPARATION_AND_CHECK_CASES = [
    job_case(
        "subscription_days",
        ("A", "team", MAR_9),
        ("A", "team", MAR_10),
        ("A", "pro", MAR_10),
        ("A", "pro", MAR),
        where="account_id = 'A'",
    ),
    job_case(
        "user_days", ("A", "U2", MAR_10), ("A", "U2", MAR), where="user_id = 'U2'"
    ),
    job_case(
        "clamped_term_dates",
        ("A", "team", JAN_1, MAR_10, JAN, MAR),
        ("A", "pro", MAR_10, None, MAR, None),
        where="account_id = 'A'",
    ),
    job_case(
        "calendar_gaps",
        ("usage_daily", MAR, MAR, 1),
        where="table_name = 'usage_daily'",
    ),
    job_case(
        "qa_plan_vs_company", (JAN, 160, 160, 0), (FEB, 110, 110, 0), (MAR, 300, 300, 0)
    ),
    job_case(
        "qa_slice_totals",
        (MAR, "region", 300, 290, 10, 0, False),
        where="NOT passed",
        month=MAR,
    ),
    job_case(
        "qa_slice_movements",
        (FEB, "region", "new", 120, 0, 120, False),
        (FEB, "region", "ending", 1320, 1200, 120, False),
        (MAR, "region", "starting", 1320, 1200, 120, False),
        (MAR, "region", "ending", 3600, 3480, 120, False),
        (MAR, "region", "nrr_base", 1320, 1200, 120, False),
        (MAR, "region", "nrr_kept", 3120, 3000, 120, False),
        where="NOT passed",
    ),
    job_case("qa_price_formula", ("A", "pro", MAR_10, 250, 300, -50, "mismatch")),
    job_case(
        "qa_natural_keys",
        ("invoices", 5, 4, 1, 0, 1),
        ("usage_daily", 5, 4, 1, 0, 1),
        where="repeated_keys > 0",
    ),
    job_case(
        "qa_allowed_values", ("product_events", "event_name", "API_CALL", 1, True)
    ),
    job_case(
        "qa_conditional_nulls",
        ("close_date_on_open_deal", 3, 1),
        where="violations > 0",
    ),
]


@pytest.mark.parametrize(
    ("job", "settings", "condition", "expected"),
    REVENUE_CASES
    + PRODUCT_AND_USAGE_CASES
    + BILLING_AND_CUSTOMER_CASES
    + PREPARATION_AND_CHECK_CASES,
)
def test_job_returns_expected_rows(
    spark, company_dir, job, settings, condition, expected
):
    if "report_date" in get_job_parameters(job):
        settings = {"report_date": date(2024, 3, 31), **settings}
    result_df = job(spark, company_dir, **settings).filter(condition)
    assert Counter(collect_sorted_rows(result_df)) == Counter(expected)
