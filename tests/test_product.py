"""Worked examples and edge cases for product metrics using synthetic events."""

from datetime import date

import pytest

from runrate.operators import activation, engagement, funnels, leads
from tests.support import event, make_df, collect_sorted_rows, subscription

SIGNUP = event("2024-03-04 10:00", "signup")


@pytest.mark.parametrize(
    ("instant", "name", "by_account", "by_user", "by_onboarding"),
    [
        ("2024-03-04 10:00", "file_upload", True, True, True),
        ("2024-03-04 09:00", "file_upload", True, False, True),
        ("2024-03-03 23:59", "file_upload", False, False, False),
        ("2024-03-10 23:59", "file_upload", True, True, True),
        ("2024-03-11 00:00", "file_upload", False, True, True),
        ("2024-03-11 10:00", "file_upload", False, True, False),
        ("2024-03-11 10:01", "file_upload", False, False, False),
        ("2024-03-05 12:00", "api_call", True, False, False),
        ("2024-03-05 12:00", "invite_sent", False, False, True),
        ("2024-03-05 12:00", "File_Upload", False, True, False),
    ],
)
def test_activation_flags_per_definition(
    spark, instant, name, by_account, by_user, by_onboarding
):
    accounts = make_df(spark, "dim_account", [("A", "mid", "eu", "2024-03-04")])
    events = make_df(spark, "product_events", [SIGNUP, event(instant, name)])
    assert activation.account_flags(accounts, events).first().activated == by_account
    assert activation.user_flags(events).first().activated == by_user
    assert (
        activation.onboarding_flags(accounts, events).first().activation_flag
        == by_onboarding
    )


def test_in_window_event_between_out_of_window_events_activates_on_any_weekday(spark):
    rows = []
    for day in range(10, 17):
        rows += [
            event(f"2024-03-{day} 09:00", "job_run", user=f"U{day}"),
            event(f"2024-03-{day} 10:00", "signup", user=f"U{day}"),
            event(f"2024-03-{day + 3} 10:00", "job_run", user=f"U{day}"),
            event(f"2024-03-{day + 7} 11:00", "job_run", user=f"U{day}"),
        ]
    flags = activation.user_flags(make_df(spark, "product_events", rows))
    assert collect_sorted_rows(flags, "activated") == [(True,)] * 7


def test_cohort_rate_falls_back_to_the_first_seen_date(spark):
    accounts = [(f"A{i}", "mid", "us", "2024-06-03") for i in range(100)]
    events = [event("2024-06-05", "project_create", f"A{i}") for i in range(63)]
    flags = activation.account_flags(
        make_df(spark, "dim_account", accounts),
        make_df(spark, "product_events", events),
    )
    assert collect_sorted_rows(activation.cohort_rates(flags, 2)) == [
        ("2024-06-01T00:00:00", 100, 63, 0.63)
    ]


@pytest.mark.parametrize(
    ("names", "single_feature", "combined"),
    [
        (["subscribe_click"], ["03"], ["04"]),
        (["job_run"] * 3, ["03"], ["04"]),
        (["job_run", "job_run", "api_call"], [], ["04"]),
        (["job_run", "job_run", "JOB_RUN"], [], ["04"]),
        (["job_run", "job_run", "job_run "], [], []),
    ],
)
def test_pql_rules_at_window_end_boundary(spark, names, single_feature, combined):
    signals = [event("2024-04-01 10:00", name) for name in names]
    out_of_window_event = event("2024-04-01 10:00:00.000001", "subscribe_click")
    events = make_df(spark, "product_events", [SIGNUP, *signals, out_of_window_event])

    def collect_pql_months(df):
        return [month[5:7] for (month,) in collect_sorted_rows(df, "pql_month")]

    assert collect_pql_months(leads.single_feature_leads(events)) == single_feature
    assert collect_pql_months(leads.combined_use_leads(events)) == combined


@pytest.mark.parametrize(
    ("path", "reached"),
    [
        (["paywall_view", "project_create", "subscribe_click"], (1, 0, 0)),
        (
            ["paywall_view", "project_create", "subscribe_click", "paywall_view"],
            (1, 1, 0),
        ),
        (["paywall_view", *funnels.PRODUCT_STEPS, "paywall_view"], (1, 1, 1)),
    ],
)
def test_funnel_steps_count_only_in_order(spark, path, reached):
    steps = [event(f"2024-03-1{position}", name) for position, name in enumerate(path)]
    (row,) = collect_sorted_rows(
        funnels.signup_funnel(make_df(spark, "product_events", [SIGNUP, *steps]))
    )
    assert row[2:5] == reached


def test_funnel_counts_steps_with_equal_timestamps_at_window_end(spark):
    steps = [event("2024-04-01 10:00", name) for name in funnels.PRODUCT_STEPS]
    result = funnels.signup_funnel(make_df(spark, "product_events", [SIGNUP, *steps]))
    assert collect_sorted_rows(result) == [("2024-03-01", 1, 1, 1, 1, 1)]


def test_seat_use_counts_only_events_in_date_range(spark):
    timestamps = [
        "2024-02-29 23:59:59.999999",
        "2024-03-01",
        "2024-03-28 23:59:59",
        "2024-03-29",
    ]
    usage = engagement.seat_use(
        make_df(spark, "subscriptions", [subscription("A", "2024-01-01", seats=8)]),
        make_df(spark, "dim_user", [("U", "A", None, None)] * 2),
        make_df(
            spark, "product_events", [event(ts, None, user=ts) for ts in timestamps]
        ),
        since=date(2024, 3, 1),
        day=date(2024, 3, 28),
    )
    assert collect_sorted_rows(usage) == [("A", 8, 1, 2, 0.25)]


def test_feature_usage_breaks_start_date_ties_by_smallest_plan_id(spark):
    subscriptions = [
        subscription("A", "2024-03-01", plan=plan) for plan in ("team", "Usage", "pro")
    ]
    usage = engagement.feature_usage(
        make_df(spark, "product_events", [SIGNUP]),
        make_df(spark, "subscriptions", subscriptions),
    )
    assert collect_sorted_rows(usage) == [("2024-03-01", "Usage", "signup", 1, 1)]


def test_feature_usage_reverts_to_older_plan_when_add_on_ends(spark):
    subscriptions = [
        subscription("A", "2024-02-01", "2024-05-15", plan="team"),
        subscription("A", "2024-03-15", "2024-04-15", plan="usage"),
    ]
    events = [event(f"2024-0{month}-15", "job_run") for month in range(1, 6)]
    usage = engagement.feature_usage(
        make_df(spark, "product_events", events),
        make_df(spark, "subscriptions", subscriptions),
    )
    plans = [plan for _, plan in collect_sorted_rows(usage, "event_month", "plan_id")]
    assert plans == ["none", "team", "usage", "team", "none"]
