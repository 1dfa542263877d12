"""Tests for load, mart and table build jobs: published output and reruns after interruption."""

import pyarrow.parquet as pq
import pytest

from runrate.bootstrap import create_lookup_tables
from runrate.catalog import JOBS, register_warehouse_views
from runrate.plans import REPORT_DATE
from runrate.plans.loading import base_tables_load
from runrate.plans.marts import closed_mart_build, revenue_mart_build
from runrate.plans.preparation import date_spine
from runrate.plans.quality import mrr_assertions_run
from runrate.plans.refresh import warehouse_refresh
from runrate.plans.revenue import mrr_as_of_company, mrr_month_end_account
from runrate.sources.inputs import Inputs
from runrate.sources.schemas import BASE_TABLES, SchemaMismatch
from runrate.sources.warehouse import Warehouse
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    event,
    collect_sorted_rows,
    stopped_at,
    subscription,
    write_tables,
)


def extract(directory, account):
    return write_tables(
        directory,
        dim_account=[(account, "mid", "eu", "2024-01-01"), (account, None, "eu", None)],
        subscriptions=[subscription(account, "2024-01-01")] * 2,
        product_events=[event(f"2024-0{month}-01", "", account) for month in (1, 2)],
    )


def test_reload_preserves_dimensions_and_overwrites_facts(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for account in ("first", "second"):
        base_tables_load(
            spark, extract(tmp_path / account, account), output_dir=warehouse.location
        )

    assert collect_sorted_rows(warehouse.read("dim_account"), "account_id") == [
        ("first",)
    ]
    rejected = collect_sorted_rows(
        warehouse.read("dim_account_rejected"), "account_id", "reason"
    )
    assert rejected == [("first", "missing segment, first_seen_date")]
    assert (
        collect_sorted_rows(warehouse.read("subscriptions"), "account_id")
        == [("second",)] * 2
    )
    assert warehouse.table("product_events").read(["2024-02-01"]).count() == 1
    assert collect_sorted_rows(
        mrr_as_of_company(spark, warehouse.location), "total_mrr"
    ) == [(200,)]


def test_rerun_completes_interrupted_dimension_load(spark, awkward_dir, tmp_path):
    with stopped_at("dim_user"):
        base_tables_load(spark, awkward_dir, output_dir=str(tmp_path))
    counts = base_tables_load(spark, awkward_dir, output_dir=str(tmp_path))
    assert_matches_sql(counts, awkward_dir, "base_tables_load")


def test_load_writes_nothing_on_schema_mismatch(spark, tmp_path):
    data_dir = write_tables(tmp_path / "extract")
    invalid = make_arrow_table("tickets", []).drop_columns("category")
    invalid = invalid.set_column(0, "ticket_id", invalid["ticket_id"].cast("int64"))
    pq.write_table(invalid, f"{data_dir}/tickets.parquet")
    with pytest.raises(
        SchemaMismatch, match="ticket_id .* is bigint; category .* is missing"
    ):
        base_tables_load(spark, data_dir, output_dir=str(tmp_path / "warehouse"))
    assert not (tmp_path / "warehouse").exists()


@pytest.mark.parametrize("found", ["missing", "string"])
def test_load_fails_on_schema_mismatch_in_any_part_file(spark, tmp_path, found):
    valid = make_arrow_table(
        "subscriptions", [subscription("A", "2024-01-01", "2024-02-01")]
    )
    invalid = valid.drop_columns("cancel_date")
    if found == "string":
        invalid = invalid.append_column(
            "cancel_date", valid["cancel_date"].cast("string")
        )
    for name in BASE_TABLES:
        (tmp_path / f"{name}.parquet").mkdir()
        parts = (
            [valid, invalid, valid]
            if name == "subscriptions"
            else [make_arrow_table(name, [])] * 2
        )
        for i, part in enumerate(parts):
            pq.write_table(part, tmp_path / f"{name}.parquet" / f"part {i}.parquet")
    with pytest.raises(
        SchemaMismatch, match=f"cancel_date .* is {found} in .*1.parquet"
    ):
        base_tables_load(spark, str(tmp_path), output_dir=str(tmp_path / "warehouse"))
    assert not (tmp_path / "warehouse").exists()
    assert Inputs(spark, str(tmp_path), verify=True).tables(
        set(BASE_TABLES) - {"subscriptions"}
    )


def test_lookup_tables_are_created_once_and_preserved_by_load(
    spark, empty_dir, tmp_path
):
    create_lookup_tables(Warehouse(spark, str(tmp_path)), REPORT_DATE)
    create_lookup_tables(Warehouse(spark, str(tmp_path)), REPORT_DATE, lookback_days=1)
    counts = base_tables_load(spark, empty_dir, output_dir=str(tmp_path)).filter(
        "rows_loaded > 0"
    )
    assert collect_sorted_rows(counts) == [
        ("calendar_day", 0, 731, 0),
        ("dim_plan", 0, 4, 0),
    ]

    tables = Inputs(spark, str(tmp_path))
    date_bounds = tables["calendar_day"].selectExpr("min(day)", "max(day)")
    assert collect_sorted_rows(date_bounds) == [("2023-10-01", "2025-09-30")]
    assert collect_sorted_rows(tables["dim_plan"])[-2:] == [
        ("team", "Team", "seat", 20, None),
        ("usage", "Usage", "usage", 0, 0.02),
    ]


def test_revenue_mart_publishes_each_metric_once(spark, awkward_dir, tmp_path, caplog):
    warehouse = Warehouse(spark, str(tmp_path))
    with stopped_at("arr_bridge"):
        revenue_mart_build(spark, awkward_dir, output_dir=warehouse.location)
    revenue_mart_build(spark, awkward_dir, output_dir=warehouse.location)

    for name in (
        "mrr_month_end_account",
        "mrr_movements",
        "arr_bridge",
        "nrr_monthly",
        "plan_mix",
    ):
        assert_matches_sql(warehouse.read(name), awkward_dir, name)
    assert_matches_sql(
        warehouse.read("revenue_checks"), awkward_dir, "qa_bridge_guardrails"
    )
    negative_mrr = warehouse.read("mrr_month_end_account").filter(
        "monthly_recurring_revenue < 0"
    )
    assert (
        collect_sorted_rows(warehouse.read("negative_mrr"))
        == collect_sorted_rows(negative_mrr)
        != []
    )
    assert "months fail a check" in caplog.text
    assert "2025-09-30" in warehouse.table("mrr_movements").splits()

    snapshot_path = str(tmp_path / "mrr_month_end_account")
    failed_checks = mrr_assertions_run(
        spark, awkward_dir, snapshot_path=snapshot_path
    ).filter("violations > 0")
    assert collect_sorted_rows(failed_checks, "check_name", "violations") == [
        ("negative_mrr", negative_mrr.count())
    ]


def test_refresh_recovers_from_interruption_and_is_queryable(
    spark, awkward_dir, tmp_path, caplog
):
    with stopped_at("pql_accounts"):
        warehouse_refresh(spark, awkward_dir, output_dir=str(tmp_path))
    summary = warehouse_refresh(spark, awkward_dir, output_dir=str(tmp_path))
    assert_matches_sql(summary, awkward_dir, "warehouse_refresh")
    assert "violations of negative_mrr" in caplog.text

    session = spark.newSession()
    register_warehouse_views(session, str(tmp_path))
    for name in ("nrr_monthly", "plan_mix", "activation_7d_account", "pql_accounts"):
        assert (
            collect_sorted_rows(session.table(name))
            == collect_sorted_rows(JOBS[name](spark, str(tmp_path)))
            != []
        )
    assert not session.table("subscriptions_rejected").isEmpty()


def test_closed_mart_publishes_each_metric_once(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with stopped_at("pql_accounts"):
        closed_mart_build(spark, awkward_dir, output_dir=warehouse.location)
    closed_mart_build(spark, awkward_dir, output_dir=warehouse.location)

    revenue_tables = (
        "mrr_month_end_closed",
        "mrr_movements_account",
        "arr_bridge_annualised",
    )
    for name in (
        *revenue_tables,
        "nrr_waterfall",
        "activation_7d_user",
        "pql_accounts",
    ):
        assert_matches_sql(warehouse.read(name), awkward_dir, name)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("activation_7d_account", "activation_7d_account"),
        ("billing_schedule", "billing_schedule"),
        ("opportunities_build", "deals"),
        ("subscriptions_build", "priced_subscriptions"),
        ("tickets_build", "keyed_tickets"),
        ("usage_rollup_daily", "usage_rollup_daily"),
        ("user_sessions_build", "user_sessions"),
    ],
)
def test_rebuild_overwrites_output_table(spark, awkward_dir, tmp_path, job, table):
    warehouse = Warehouse(spark, str(tmp_path))
    for _ in range(2):
        columns = JOBS[job](spark, awkward_dir, output_dir=warehouse.location).columns
    assert_matches_sql(warehouse.read(table).select(*columns), awkward_dir, job)


def test_date_spine_is_written_only_if_absent(spark, awkward_dir, empty_dir, tmp_path):
    date_spine(spark, awkward_dir, output_dir=str(tmp_path))
    rerun_result = date_spine(spark, empty_dir, output_dir=str(tmp_path))
    assert_matches_sql(rerun_result, awkward_dir, "date_spine")


def test_assertions_on_external_snapshot_write_monthly_reconciliation(
    spark, awkward_dir, tmp_path
):
    path = str(tmp_path / "snapshot")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    mrr_month_end_account(spark, awkward_dir).write.parquet(path)
    settings = {"output_dir": warehouse.location, "snapshot_path": path}
    result = mrr_assertions_run(spark, awkward_dir, **settings)
    assert collect_sorted_rows(result.filter("violations > 0"), "check_name") == [
        ("negative_mrr",)
    ]
    reconciliation = warehouse.read("given_reconciliation").drop(
        "checked", "negative_mrr", "active_rule"
    )
    assert_matches_sql(reconciliation, awkward_dir, "qa_plan_vs_company")
