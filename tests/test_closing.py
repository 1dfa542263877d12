"""Tests that month-end closes and CDC merges match a full rebuild regardless of run order."""

from datetime import date

import pytest

from runrate.plans import REPORT_DATE
from runrate.plans.changes import SubscriptionStore
from runrate.plans.closing import MonthGapError, MonthClose
from runrate.sources.inputs import Inputs
from runrate.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    make_df,
    recorded_writes,
    collect_sorted_rows,
    stopped_at,
    subscription,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def test_close_rejects_month_that_would_leave_a_gap(spark, warehouse):
    month_close = MonthClose(warehouse)
    df = make_df(spark, "subscriptions", [subscription("A", "2024-01-01")])
    month_close.close(df, date(2024, 1, 1))
    with pytest.raises(MonthGapError, match="2024-03 before 2024-02"):
        month_close.close(df, date(2024, 3, 31))
    assert month_close.rows().count() == 1


def test_reclosing_a_month_overwrites_only_that_month(spark, warehouse):
    month_close = MonthClose(warehouse)
    df = make_df(spark, "subscriptions", [subscription("A", "2024-01-01")])
    month_close.close(df, date(2024, 3, 31))
    month_close.close(df.limit(0), date(2024, 2, 29))
    month_close.close(df, date(2024, 4, 30))
    assert [
        day[5:7] for (day,) in collect_sorted_rows(month_close.rows(), "month_end_date")
    ] == ["01", "03", "04"]


def test_catch_up_resumes_after_last_closed_month(spark, warehouse, awkward_dir):
    subscriptions = Inputs(spark, awkward_dir)["subscriptions"]
    MonthClose(warehouse).catch_up(subscriptions, date(2025, 7, 31))
    existing_files = set(MonthClose(warehouse).rows().inputFiles())
    with stopped_at("closed_months"):
        MonthClose(warehouse).catch_up(subscriptions, REPORT_DATE)

    month_close = MonthClose(warehouse)
    month_close.catch_up(subscriptions, REPORT_DATE)
    assert existing_files < set(month_close.rows().inputFiles())
    assert_matches_sql(month_close.rows(), awkward_dir, "month_close_incremental")


def test_stale_upsert_does_not_restore_deleted_subscription(spark, warehouse):
    original = subscription("A", "2024-01-01")
    store = SubscriptionStore(warehouse)
    store.seed(make_df(spark, "subscriptions", [original, original]))
    store.apply(
        make_df(spark, "subscription_changes", [(1, "2025-10-02", "delete", *original)])
    )
    store.apply(
        make_df(spark, "subscription_changes", [(2, "2025-10-01", "upsert", *original)])
    )
    assert store.subscriptions().isEmpty()
    store.apply(
        make_df(spark, "subscription_changes", [(3, "2025-10-02", "upsert", *original)])
    )
    assert collect_sorted_rows(store.subscriptions(), "last_change_id") == [(3,)]


def test_merge_handles_out_of_order_replayed_and_interrupted_batches(
    spark, warehouse, awkward_dir
):
    inputs = Inputs(spark, awkward_dir)
    store = SubscriptionStore(warehouse)
    changes = inputs["subscription_changes"]
    newer_batch, older_batch = (
        changes.filter(f"recorded_at {op} '2025-10-10'") for op in (">=", "<")
    )
    store.seed(inputs["subscriptions"])
    store.apply(newer_batch)
    for table in ("tracked_subscriptions", "pending_changes"):
        with stopped_at(table):
            store.compact()
    with stopped_at("pending_changes"):
        store.apply(older_batch)
    store.seed(inputs["subscriptions"])
    store.apply(older_batch)
    assert_matches_sql(store.subscriptions(), awkward_dir, "subscriptions_upsert")
    store.compact()
    store.apply(changes)
    assert_matches_sql(store.subscriptions(), awkward_dir, "subscriptions_upsert")

    ignored_changes = changes.filter(
        "change_type NOT IN ('upsert', 'delete')"
    ).distinct()
    assert (
        collect_sorted_rows(warehouse.read("ignored_changes"), *ignored_changes.columns)
        == collect_sorted_rows(ignored_changes)
        != []
    )


def test_applying_changes_does_not_rewrite_subscriptions_until_compaction(
    spark, warehouse
):
    def apply_delete(day):
        change = (
            day,
            f"2025-10-0{day}",
            "delete",
            *subscription(f"A{day}", "2024-01-01"),
        )
        with recorded_writes() as written_dfs:
            store.apply(make_df(spark, "subscription_changes", [change]))
        return [path for df in written_dfs for path in df.inputFiles()]

    store = SubscriptionStore(warehouse, compact_after_days=3)
    seed_rows = [subscription(f"A{i}", "2024-01-01") for i in range(9)]
    store.seed(make_df(spark, "subscriptions", seed_rows))
    assert apply_delete(1) == apply_delete(2) == []
    assert store.subscriptions().count() == 7
    assert apply_delete(3) != []
    assert warehouse.read("pending_changes").isEmpty()
    assert store.subscriptions().count() == 6
