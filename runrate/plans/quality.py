"""Data quality checks for raw tables and metrics.

Checks only report violations; they do not raise or drop rows.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from runrate.functions.dates import to_utc_date
from runrate.operators import metric_checks, slices, snapshots, table_checks
from runrate.operators.activation import account_flags
from runrate.operators.bridge import monthly_totals
from runrate.operators.calendar import missing_days, month_spine, join_to_spine
from runrate.operators.frames import union_by_name
from runrate.operators.ledger import account_ledger, plan_ledger
from runrate.plans import REPORT_DATE
from runrate.session import run_concurrently
from runrate.sources.inputs import Inputs
from runrate.sources.schemas import BASE_TABLES, TABLES
from runrate.sources.warehouse import Warehouse, read_path

# Fact tables expected to have rows every day, mapped to their date or timestamp column.
DAILY_FACTS = {
    "usage_daily": "usage_date",
    "product_events": "event_timestamp",
    "tickets": "opened_date",
    "opportunities": "created_date",
}


def mrr_assertions_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
    snapshot_path: str | None = None,
) -> DataFrame:
    """Check month-end snapshots for negative MRR, plan total mismatches and inactive subscriptions.

    Checks the table at ``snapshot_path`` (a published table or plain Parquet) if given, otherwise
    both built-in snapshots. Each snapshot's monthly company totals, plan totals and violation
    counts are published as ``<snapshot>_reconciliation``.
    """
    inputs = Inputs(spark, data_dir, verify=True)
    warehouse = Warehouse(spark, output_dir)
    subscriptions = inputs["subscriptions"]
    if snapshot_path:
        snapshot_dfs = {"given": read_path(spark, snapshot_path)}
    else:
        calendar = inputs["calendar_day"]
        snapshot_dfs = {
            "half_open": snapshots.build_month_end_snapshot(subscriptions, report_date),
            "closed": snapshots.build_calendar_snapshot(
                subscriptions, calendar, report_date
            ),
        }

    def check_snapshot(name: str, snapshot: DataFrame) -> DataFrame:
        findings = metric_checks.monthly_findings(snapshot, subscriptions).orderBy(
            "month_end_date"
        )
        published = warehouse.publish(f"{name}_reconciliation", findings)
        results = metric_checks.snapshot_assertions(published)
        return results.select(lit(name).alias("snapshot_name"), "*")

    return union_by_name(
        *run_concurrently(
            spark, *(partial(check_snapshot, *item) for item in snapshot_dfs.items())
        )
    )


def qa_plan_vs_company(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Reconcile company MRR with the sum of plan totals for each month end, ordered by date."""
    snapshot = snapshots.build_month_end_snapshot(
        Inputs(spark, data_dir)["subscriptions"], report_date
    )
    return metric_checks.plan_reconciliation(snapshot)


def qa_bridge_guardrails(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Check that each ARR bridge month is present, reconciles and has no negative account MRR."""
    subscriptions = Inputs(spark, data_dir)["subscriptions"]
    totals = monthly_totals(account_ledger(subscriptions, report_date))
    spine = month_spine(subscriptions, report_date)
    return metric_checks.bridge_guardrails(join_to_spine(totals, spine))


def qa_nrr_guardrails(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    lowest_percent: float = 0,
    highest_percent: float = 200,
) -> DataFrame:
    """Check that monthly NRR is within bounds and that both NRR formulas agree."""
    totals = monthly_totals(
        account_ledger(Inputs(spark, data_dir)["subscriptions"], report_date)
    )
    return metric_checks.nrr_guardrails(totals, lowest_percent, highest_percent)


def qa_slice_totals(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Check that MRR totals over known plans, segments and regions each match company MRR."""
    inputs = Inputs(spark, data_dir)
    return metric_checks.slice_totals(
        inputs["subscriptions"], inputs["dim_plan"], inputs["dim_account"], report_date
    )


def qa_slice_movements(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Check that ARR bridge and NRR components for known slices sum to the company totals."""
    inputs = Inputs(spark, data_dir)
    subscriptions = inputs["subscriptions"]
    accounts = inputs["dim_account"]
    ledger = plan_ledger(subscriptions, report_date)
    reports = slices.compute_arr_bridge_by_slice(
        ledger, accounts
    ), slices.compute_retention_by_slice(ledger, accounts)
    return metric_checks.slice_movements(
        *reports, subscriptions, inputs["dim_plan"], report_date
    )


def qa_unique_account_month(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Find duplicate account-month keys in the snapshot, which would fan out a direct join."""
    subscriptions = Inputs(spark, data_dir)["subscriptions"]
    return metric_checks.repeated_account_months(subscriptions, report_date)


def qa_activation_guardrails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each account has one activation row, with a signup date and a non-null flag."""
    inputs = Inputs(spark, data_dir)
    accounts = inputs["dim_account"]
    flags = account_flags(accounts, inputs["product_events"])
    return metric_checks.activation_guardrails(flags, accounts)


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive calendar days missing from each daily fact table."""
    inputs = Inputs(spark, data_dir)
    dates = {
        name: inputs[name].select(to_utc_date(date_col))
        for name, date_col in DAILY_FACTS.items()
    }
    return missing_days(inputs["calendar_day"], dates)


def qa_price_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscriptions whose stored MRR does not match the MRR computed from list prices."""
    inputs = Inputs(spark, data_dir)
    return table_checks.find_price_mismatches(
        inputs["subscriptions"], inputs["dim_plan"]
    )


def qa_ref_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows for every foreign key to the account, plan and user dimensions."""
    table_names = (
        name for name in BASE_TABLES if TABLES[name].key or TABLES[name].foreign_keys
    )
    return table_checks.check_foreign_keys(Inputs(spark, data_dir).tables(table_names))


def qa_natural_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate natural keys, distinguishing exact duplicates from conflicting rows."""
    table_names = (name for name in BASE_TABLES if TABLES[name].key)
    return table_checks.check_natural_keys(Inputs(spark, data_dir).tables(table_names))


def qa_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every required column to preview what a load would reject."""
    return table_checks.check_required_values(
        Inputs(spark, data_dir).tables(BASE_TABLES)
    )


def qa_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each value outside a column's documented allowed values."""
    table_names = (name for name in BASE_TABLES if TABLES[name].allowed)
    return table_checks.check_allowed_values(
        Inputs(spark, data_dir).tables(table_names)
    )


def qa_conditional_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that close dates and CSAT scores are consistent with opportunity and ticket status."""
    inputs = Inputs(spark, data_dir)
    return table_checks.check_state_rules(inputs["opportunities"], inputs["tickets"])
