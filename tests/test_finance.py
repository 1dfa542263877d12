"""Worked examples of CAC payback and revenue recognition using synthetic accounts."""

from datetime import date

from runrate.plans.billing import gaap_tie_out
from runrate.plans.customers import cac_payback
from tests.support import collect_sorted_rows, subscription, write_tables

FEBRUARY_END = date(2024, 2, 29)
MARCH_END = date(2024, 3, 31)


def test_cac_excludes_spend_after_first_payment_or_report_date(spark, tmp_path):
    first_seen_dates = {
        "pays": "2024-01-05",
        "never": "2024-01-20",
        "slow": "2024-02-01",
    }
    data_dir = write_tables(
        tmp_path,
        dim_account=[
            (account_id, None, None, day)
            for account_id, day in first_seen_dates.items()
        ],
        plan_margin=[("team", 0.5), ("pro", 0.8)],
        subscriptions=[
            subscription("pays", "2024-02-01", mrr=400),
            subscription("pays", "2024-03-01", mrr=125, plan="pro"),
            subscription("slow", "2024-02-01", mrr=10),
        ],
        acquisition_spend=[
            (1, "2023-12-20", "inbound", "pays", 100.0),
            *[(2, "2024-02-01", "inbound", "pays", 50.0)] * 2,
            (3, "2024-02-02", "outbound", "pays", 70.0),  # Upsell spend.
            (4, "2024-01-25", "outbound", "never", 200.0),
            (5, "2024-04-01", "outbound", "never", 999.0),  # After the report date.
            (6, "2024-01-10", None, None, 50.0),
            (7, "2024-02-01", "partner", "slow", 200.0),
        ],
    )
    assert collect_sorted_rows(cac_payback(spark, data_dir, report_date=MARCH_END)) == [
        ("2024-01-01", 2, 1, 350, 50, 400, 400, 400, 2, 1.25, 2, 70),
        ("2024-02-01", 1, 1, 200, 0, 200, 200, 10, 40, 0.05, None, 0),
    ]


def test_gaap_tie_out_reconciles_differences_except_missing_invoice(spark, tmp_path):
    march_period = ("2024-03-01", "2024-03-31")
    lines = [
        # Prepaid for 91 days at $3 per day.
        (
            "2024-02-01",
            "prepays",
            "team",
            "recurring",
            "2024-02-01",
            "2024-05-01",
            273.0,
            0.0,
        ),
        (
            "2024-03-22",
            "joins",
            "team",
            "Recurring",
            "2024-03-22",
            "2024-03-31",
            100.0,
            8.0,
        ),
        ("2024-03-01", "leaves", "team", "recurring", *march_period, 62.0, None),
        (
            "2024-03-11",
            "leaves",
            "team",
            "recurring",
            "2024-03-11",
            "2024-03-31",
            -42.0,
            0.0,
        ),
        ("2024-03-01", "long gone", "team", "recurring", *march_period, 500.0, 0.0),
        (
            "2024-03-02",
            "prepays",
            "team",
            "overage",
            "2024-02-01",
            "2024-02-29",
            15.0,
            0.0,
        ),
        ("2024-03-15", "joins", None, "one_time", None, None, 700.0, 0.0),
        ("2024-03-15", "joins", None, "sales_tax", None, None, 9.0, 0.0),
        ("2024-04-01", "draft", None, "one_time", *march_period, 999.0, 0.0),
    ]
    data_dir = write_tables(
        tmp_path,
        subscriptions=[
            subscription("prepays", "2024-02-01", mrr=93),
            subscription("joins", "2024-03-22", mrr=310),
            subscription("leaves", "2024-03-01", "2024-03-11", mrr=62),
            subscription("long gone", "2024-02-01", "2024-02-02", mrr=0),
            subscription("unbilled", "2024-03-01", mrr=50),
        ],
        invoice_lines=[
            (line_id, *lines[line_id]) for line_id in (*range(len(lines)), 1)
        ],
    )
    reconciliation = gaap_tie_out(spark, data_dir, report_date=MARCH_END)
    february, march = reconciliation.orderBy("month_end_date").collect()
    assert march.asDict() == {
        "month_end_date": MARCH_END,
        "ending_arr": 5_436,
        "run_rate_usd": 453,
        "late_starts_usd": 210,
        "ended_terms_usd": 20,
        "unexplained_usd": -50,
        "recurring_usd": 213,
        "overage_usd": 15,
        "one_time_usd": 700,
        "credits_usd": 8,
        "recognised_usd": 920,
        "billed_usd": 835,
        "deferred_usd": -93,
        "deferred_balance_usd": 93,
        "copies_usd": 100,
        "after_cancellation_usd": 500,
        "other_charges_usd": 9,
    }
    assert (february.recognised_usd, february.deferred_balance_usd) == (87, 186)
    assert gaap_tie_out(spark, data_dir, report_date=FEBRUARY_END).collect() == [
        february
    ]
