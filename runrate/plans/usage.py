"""Usage reports: daily rollups, usage versus commitments, and early warning signals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from runrate.operators import incidents, usage
from runrate.plans import REPORT_DATE
from runrate.sources.inputs import Inputs
from runrate.sources.splits import Split
from runrate.sources.warehouse import Warehouse


def usage_rollup_daily(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Aggregate product events by account and day, and publish them partitioned by month."""
    daily_usage = usage.daily_rollup(
        Inputs(spark, data_dir, verify=True)["product_events"]
    )
    partition_spec = Split.by_month("usage_month", "usage_date")
    table = Warehouse(spark, output_dir).table("usage_rollup_daily", partition_spec)
    return table.replace(daily_usage, gather=True).drop(partition_spec.name)


def usage_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage for every account and calendar day, zero-filling days without usage."""
    inputs = Inputs(spark, data_dir)
    return usage.zero_fill_usage(
        inputs["usage_daily"], inputs["dim_account"], inputs["calendar_day"]
    )


def usage_vs_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly used and committed units on the usage plan, and compute billable overage."""
    inputs = Inputs(spark, data_dir)
    return usage.compare_usage_to_commitment(
        inputs["usage_daily"],
        inputs["subscriptions"],
        inputs["dim_plan"],
        inputs["calendar_day"],
    )


def pre_churn_signals(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    period_days: int = 28,
    drop_factor: float = 2,
    silent_days: int = 14,
) -> DataFrame:
    """Return paying accounts and their MRR, flagging those whose usage fell sharply or stopped."""
    inputs = Inputs(spark, data_dir)
    return usage.flag_at_risk_accounts(
        inputs["usage_daily"],
        inputs["subscriptions"],
        report_date,
        period_days=period_days,
        drop_factor=drop_factor,
        silent_days=silent_days,
    )


def api_error_streaks(
    spark: SparkSession, data_dir: str, *, min_days: int = 3
) -> DataFrame:
    """Find streaks of consecutive days with API errors for each account."""
    return usage.find_error_streaks(Inputs(spark, data_dir)["usage_daily"], min_days)


def service_incidents(
    spark: SparkSession,
    data_dir: str,
    *,
    min_accounts: int = 5,
    factor: float = 3,
    baseline_days: int = 28,
    min_baseline_days: int = 7,
) -> DataFrame:
    """Report service incidents and their impact.

    An incident is a run of days on which the share of accounts with API errors is far above the
    baseline.
    """
    inputs = Inputs(spark, data_dir)
    rule = incidents.AlarmRule(min_accounts, factor, baseline_days, min_baseline_days)
    return incidents.incident_report(
        inputs["usage_daily"], inputs["subscriptions"], inputs["tickets"], rule
    )
