"""Worked examples for sessions, incidents and support experience, using synthetic accounts."""

from datetime import date

from runrate.plans.customers import support_vs_retention
from runrate.plans.product import user_sessions_build
from runrate.plans.usage import service_incidents
from tests.support import event, collect_sorted_rows, subscription, write_tables


def test_session_spans_midnight_and_ends_when_gap_exceeds_thirty_minutes(
    spark, tmp_path
):
    events = [
        event("2024-03-09 23:45", "JOB_RUN", account="B"),
        *[event("2024-03-10 00:15", "job_run", account="A")] * 2,
        event("2024-03-10 00:20", "api_call", account=None),
        event("2024-03-10 00:40", "file_upload", user=None),
        event("2024-03-10 00:50:00.000001", " api_call", account=None),
    ]
    assert collect_sorted_rows(
        user_sessions_build(spark, write_tables(tmp_path, product_events=events))
    ) == [
        ("U", 1, "2024-03-09T23:45:00", "2024-03-10T00:20:00", "A", 4, 2),
        (
            "U",
            2,
            "2024-03-10T00:50:00.000001",
            "2024-03-10T00:50:00.000001",
            None,
            1,
            0,
        ),
    ]


def test_incident_requires_baseline_and_rate_above_threshold(spark, tmp_path):
    # Failing accounts per day, out of ten. Day 2 has no baseline; day 5 equals the threshold.
    failures_by_day = {1: 0, 2: 9, 3: 1, 4: 1, 5: 2, 6: 4, 7: 7, 8: 1}
    usage = [
        (f"A{account}", "team", f"2024-03-0{day}", 1, 1, account < count)
        for day, count in failures_by_day.items()
        for account in range(10)
    ]
    data_dir = write_tables(
        tmp_path,
        usage_daily=usage * 2,
        subscriptions=[
            subscription("A6", "2024-03-06", mrr=100),
            subscription("A0", "2024-01-01", "2024-03-06", mrr=20),
            subscription("A7", "2024-01-01", mrr=3),
        ],
        tickets=[
            *[("T1", "A0", "bug", "2024-03-07", None, None)] * 2,
            ("T2", "A0", "bug", "2024-03-08", None, None),
            ("T3", "A0", "billing", "2024-03-07", None, None),
            ("T4", "A7", "bug", "2024-03-07", None, None),
        ],
    )
    params = {
        "min_accounts": 2,
        "factor": 2,
        "baseline_days": 2,
        "min_baseline_days": 2,
    }
    incidents = collect_sorted_rows(service_incidents(spark, data_dir, **params))
    assert incidents == [("2024-03-06", "2024-03-07", 0.7, 7, 100, 1)]


def test_support_experience_uses_ticket_state_as_of_quarter_end(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        subscriptions=[
            subscription("leaves", "2024-01-01", "2024-06-30"),
            subscription("waits", "2024-01-01"),
            subscription("grows", "2024-01-01"),
            subscription("grows", "2024-05-01", mrr=50),
        ],
        tickets=[
            ("T1", "leaves", "bug", "2024-01-01", None, None),
            ("T1", "leaves", "bug", "2024-01-01", "2024-03-31", 2),
            ("T2", "waits", "bug", "2024-03-16", None, None),
            ("T3", "grows", "bug", "2024-03-17", "2024-05-01", 1),
        ],
    )
    assert collect_sorted_rows(
        support_vs_retention(spark, data_dir, report_date=date(2024, 6, 30))
    ) == [
        ("2024-03-31", "fine", 1, 1, 0, 1, 100, 150, 0, 1, 1.5),
        ("2024-03-31", "slow", 1, 1, 0, 0, 100, 100, 0, 0, 1),
        ("2024-03-31", "unhappy", 1, 1, 1, 0, 100, 0, 1, 0, 0),
    ]
