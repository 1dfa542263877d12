"""Worked examples and edge cases for the revenue metrics, using synthetic accounts."""

from datetime import date

import pytest

from runrate.operators import bridge, concentration, metric_checks, movements, pricing
from runrate.operators.ledger import account_ledger, plan_ledger
from runrate.operators.snapshots import (
    build_calendar_snapshot,
    build_month_end_snapshot,
)
from tests.support import make_df, collect_sorted_rows, subscription

MARCH_END = date(2024, 3, 31)


@pytest.fixture
def subscriptions(spark):
    return lambda *rows: make_df(spark, "subscriptions", rows)


def subscriptions_with_mrr_change(account, before, after):
    """Build subscription rows with MRR of ``before`` in February and ``after`` in March."""
    return [
        subscription(account, "2024-02-01", "2024-03-10", before),
        subscription(account, "2024-03-10", None, after),
    ]


def march_totals(df):
    totals = bridge.monthly_totals(account_ledger(df, MARCH_END))
    return totals.orderBy("month", ascending=False).limit(1)


def collect_movements(df, **options):
    result = movements.account_movements(plan_ledger(df, MARCH_END, **options))
    return collect_sorted_rows(
        result, "month_end_date", "movement_type", "plan_id", "current_month_mrr"
    )


@pytest.mark.parametrize(
    ("start", "cancel", "half_open", "closed"),
    [
        ("2024-01-10", "2024-01-31", [], ["01-31"]),
        ("2024-01-31", "2024-01-31", [], ["01-31"]),
        ("2024-01-31", "2024-02-01", ["01-31"], ["01-31"]),
        ("2024-02-10", "2024-01-31", [], []),
        ("2024-01-31", None, ["01-31", "02-29", "03-31"], ["01-31", "02-29", "03-31"]),
        ("2024-03-31", "9999-12-31", ["03-31"], ["03-31"]),
        ("2024-04-01", None, [], []),
    ],
)
def test_half_open_and_closed_intervals(
    spark, subscriptions, start, cancel, half_open, closed
):
    df = subscriptions(subscription("A", start, cancel))
    calendar = make_df(
        spark, "calendar_day", [(f"2024-0{month}-05",) for month in range(1, 6)]
    )

    def collect_month_ends(snapshot):
        return [day[5:] for (day,) in collect_sorted_rows(snapshot, "month_end_date")]

    assert collect_month_ends(build_month_end_snapshot(df, MARCH_END)) == half_open
    assert (
        collect_month_ends(build_calendar_snapshot(df, calendar, MARCH_END)) == closed
    )


def test_only_calendar_snapshot_includes_current_month(spark, subscriptions):
    df = subscriptions(subscription("A", "2024-02-01"))
    today = date(2024, 3, 15)
    calendar = make_df(spark, "calendar_day", [("2024-02-01",), ("2024-03-01",)])
    assert build_month_end_snapshot(df, today).count() == 1
    assert build_calendar_snapshot(df, calendar, today).count() == 2


def test_standard_catalogue_prices_seats_and_units(subscriptions):
    df = subscriptions(
        subscription("A", "2024-01-01", plan="pro", seats=12, units=9),
        subscription("B", "2024-01-01", plan="usage", seats=9, units=6_500),
    )
    repriced = pricing.compare_catalogue_mrr(df, pricing.STANDARD_CATALOGUE, MARCH_END)
    expected = [("free", 0), ("pro", 600), ("team", 0), ("usage", 130)]
    assert collect_sorted_rows(repriced, "plan_id", "catalog_mrr") == expected


def test_bridge_movements_reconcile_with_mrr_change(subscriptions):
    changes = {"A": (600, 800), "B": (500, 0), "C": (0, 300), "D": (700, 400)}
    df = subscriptions(
        *(
            row
            for account, change in changes.items()
            for row in subscriptions_with_mrr_change(account, *change)
        )
    )
    assert collect_sorted_rows(march_totals(df), *bridge.mrr_steps()) == [
        (1_800, 300, 200, 300, 500, 1_500)
    ]
    arr_df = bridge.arr_bridge(march_totals(df))
    assert collect_sorted_rows(arr_df, "ending_arr", "net_new_arr", "recon_diff") == [
        (18_000, -3_600, 0)
    ]


def test_retention_excludes_new_revenue(subscriptions):
    changes = {"A": (500, 650), "B": (430, 400), "C": (70, 0), "D": (0, 9_999)}
    df = subscriptions(
        *(
            row
            for account, change in changes.items()
            for row in subscriptions_with_mrr_change(account, *change)
        )
    )
    assert collect_sorted_rows(march_totals(df), *bridge.retention_rates()) == [
        (1.05, 0.9)
    ]
    assert collect_sorted_rows(march_totals(df), bridge.nrr_percent()) == [(105,)]


def test_multiple_subscriptions_per_account_do_not_fan_out(subscriptions):
    df = subscriptions(
        subscription("A", "2024-02-01", mrr=100),
        subscription("A", "2024-02-01", mrr=50, plan="pro"),
    )
    expected = [("2024-02-29", "new", "team", 150), ("2024-03-31", "flat", "team", 150)]
    assert collect_movements(df) == expected


def test_reactivated_account_is_classified_as_new(subscriptions):
    df = subscriptions(
        subscription("A", "2024-01-05", "2024-02-05"),
        subscription("A", "2024-03-05", plan="pro"),
    )
    assert collect_movements(df) == [
        ("2024-01-31", "new", "team", 100),
        ("2024-02-29", "churn", "team", 0),
        ("2024-03-31", "new", "pro", 100),
    ]


def test_trailing_month_is_included_only_when_requested(subscriptions):
    df = subscriptions(subscription("A", "2024-03-05"))
    assert len(collect_movements(df)) == 1
    assert collect_movements(df, include_trailing=True)[1:] == [
        ("2024-04-30", "churn", "team", 0)
    ]


def test_floating_point_error_is_classified_as_flat(subscriptions):
    assert (
        collect_movements(
            subscriptions(*subscriptions_with_mrr_change("A", 0.1 + 0.2, 0.3))
        )[1][1]
        == "flat"
    )


def test_negative_mrr_stays_in_bridge_and_fails_guardrail(subscriptions):
    checks = metric_checks.bridge_guardrails(
        march_totals(subscriptions(*subscriptions_with_mrr_change("A", 10, -5)))
    )
    assert collect_sorted_rows(checks) == [("2024-03-31", 1, False, 1, -180, 1, False)]


@pytest.mark.parametrize(
    ("after", "within"), [(-0.01, False), (0, True), (200, True), (200.01, False)]
)
def test_nrr_bounds_are_inclusive(subscriptions, after, within):
    totals = march_totals(
        subscriptions(*subscriptions_with_mrr_change("A", 100, after))
    )
    checks = metric_checks.nrr_guardrails(totals, lowest_percent=0, highest_percent=200)
    assert collect_sorted_rows(checks, "nrr_totals_pct", "within_bounds") == [
        (after, within)
    ]


def test_boundary_value_uses_upper_band_and_churn_keeps_previous_band(subscriptions):
    df = subscriptions(
        *subscriptions_with_mrr_change("A", 100, 0),
        *subscriptions_with_mrr_change("B", 100, 99.99),
    )
    bands = bridge.contract_value_bands(
        account_ledger(df, MARCH_END), edges_usd=[1_200]
    )
    assert collect_sorted_rows(
        bands, "month_end_date", "acv_band", "accounts", "churned_mrr"
    ) == [
        ("2024-02-29", 1, 2, 0),
        ("2024-03-31", 0, 1, 0),
        ("2024-03-31", 1, 1, 100),
    ]


def test_assertions_detect_snapshot_inconsistent_with_subscriptions(subscriptions):
    source_df = subscriptions(subscription("A", "2024-01-01", "2024-03-31"))
    invalid_df = subscriptions(
        subscription("A", "2024-01-01"),
        subscription("A", "2024-03-01", mrr=-1, plan="pro"),
    )
    findings = metric_checks.monthly_findings(
        build_month_end_snapshot(invalid_df, MARCH_END), source_df
    )
    results = metric_checks.snapshot_assertions(findings)
    expected = [
        ("active_rule", 4, 2),
        ("negative_mrr", 4, 1),
        ("plan_vs_company", 3, 0),
    ]
    assert collect_sorted_rows(results) == expected


def test_concentration_handles_ties_at_cutoff(subscriptions):
    amounts = [400] + [20] * 30
    df = subscriptions(
        *(subscription(f"A{i}", "2024-03-01", mrr=mrr) for i, mrr in enumerate(amounts))
    )
    (metrics,) = collect_sorted_rows(concentration.revenue_concentration(df, MARCH_END))
    assert metrics[1:] == pytest.approx((31, 1_000, 0.58, 21, 0.4**2 + 30 * 0.02**2))
