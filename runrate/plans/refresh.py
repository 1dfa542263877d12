"""Nightly refresh that loads an extract into the warehouse and validates the result."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, last_day

from runrate.functions.columns import total
from runrate.functions.dates import to_utc_date, month_end
from runrate.operators import adjustments, metric_checks
from runrate.operators.calendar import month_spine
from runrate.operators.frames import union_by_name
from runrate.plans import REPORT_DATE, loading, marts, product
from runrate.session import run_concurrently
from runrate.sources.inputs import Inputs
from runrate.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Refresh the warehouse and return monthly control totals.

    Loads the base tables, merges subscription changes, then rebuilds and checks the metrics.
    Publishes ``activation_7d_account``, ``activation_7d_user`` and ``pql_accounts`` along with the
    base tables and revenue mart. Rows that fail checks stay in the tables; violations are reported
    in ``snapshot_assertions``, by month in ``snapshot_findings``, and as logged warnings. Every
    step overwrites its tables, so an interrupted refresh can safely be rerun.
    """
    warehouse = Warehouse(spark, output_dir)
    changes = Inputs(spark, data_dir, verify=True)["subscription_changes"]
    loading.base_tables_load(spark, data_dir, output_dir=warehouse.location)
    merged = adjustments.apply_subscription_changes(
        warehouse.read("subscriptions"), changes
    )
    warehouse.publish("subscriptions", merged)
    _rebuild_metrics(warehouse, report_date)
    _check_snapshot(warehouse)
    return warehouse.publish(
        "refresh_controls", _compute_control_totals(warehouse, report_date)
    )


def _rebuild_metrics(warehouse: Warehouse, report_date: date) -> None:
    spark = warehouse.spark
    warehouse_dir = warehouse.location
    run_concurrently(
        spark,
        lambda: marts.revenue_mart_build(
            spark, warehouse_dir, output_dir=warehouse_dir, report_date=report_date
        ),
        lambda: product.activation_7d_account(
            spark, warehouse_dir, output_dir=warehouse_dir
        ),
        lambda: warehouse.publish(
            "activation_7d_user", product.activation_7d_user(spark, warehouse_dir)
        ),
        lambda: warehouse.publish(
            "pql_accounts", product.pql_accounts(spark, warehouse_dir)
        ),
    )


def _check_snapshot(warehouse: Warehouse) -> None:
    snapshot, subscriptions = map(
        warehouse.read, ("mrr_month_end_account", "subscriptions")
    )
    monthly_findings = metric_checks.monthly_findings(snapshot, subscriptions)
    findings = warehouse.publish("snapshot_findings", monthly_findings)
    checks = warehouse.publish(
        "snapshot_assertions", metric_checks.snapshot_assertions(findings)
    )
    for check in checks.filter(col("violations") > 0).collect():
        _log.warning(
            "the snapshot has %d violations of %s", check.violations, check.check_name
        )


def _compute_control_totals(warehouse: Warehouse, report_date: date) -> DataFrame:
    """Compute control totals from the published tables for each month in the subscription spine."""
    cohorts = warehouse.read("activation_7d_user")
    metrics = union_by_name(
        warehouse.read("snapshot_findings"),
        warehouse.read("arr_bridge"),
        cohorts.withColumn("month_end_date", last_day(to_utc_date("signup_month"))),
    )
    return (
        month_spine(warehouse.read("subscriptions"), report_date)
        .select(month_end())
        .join(metrics, "month_end_date", "left")
        .groupBy("month_end_date")
        .agg(
            total("checked").alias("snapshot_rows"),
            total("negative_mrr").alias("negative_rows"),
            total("ending_arr").alias("ending_arr"),
            total("signups").alias("signups"),
        )
    )
