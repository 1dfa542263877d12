"""Jobs for the billing schedule, billing exceptions and invoice-to-revenue reconciliation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from runrate.operators import billing, recognition
from runrate.plans import REPORT_DATE
from runrate.sources.inputs import Inputs
from runrate.sources.warehouse import Warehouse

LOOKBACK_MONTHS = 18


def billing_schedule(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
    lookback_months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Publish each subscription's billable months, including its final month."""
    subscriptions = Inputs(spark, data_dir, verify=True)["subscriptions"]
    schedule = billing.build_billing_schedule(
        subscriptions, report_date, lookback_months
    )
    return Warehouse(spark, output_dir).publish(
        "billing_schedule", schedule, split_by="invoice_month"
    )


def billing_exceptions(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    lookback_months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Reconcile invoices against the billing schedule to find revenue leakage and overbilling."""
    inputs = Inputs(spark, data_dir)
    subscriptions = inputs["subscriptions"]
    invoices = inputs["invoices"]
    return billing.find_invoice_mismatches(
        subscriptions, invoices, report_date, lookback_months
    )


def invoice_mrr_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare billed and credited amounts with month-end MRR, per month and plan."""
    inputs = Inputs(spark, data_dir)
    return billing.variance_to_mrr(inputs["subscriptions"], inputs["invoices"])


def credit_policy_effects(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    months: int = 3,
) -> DataFrame:
    """Compare retention after ``months`` months for accounts with and without a credit."""
    inputs = Inputs(spark, data_dir)
    subscriptions = inputs["subscriptions"]
    invoices = inputs["invoices"]
    return billing.retention_after_credits(subscriptions, invoices, report_date, months)


def gaap_tie_out(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    max_service_days: int = 1_100,
) -> DataFrame:
    """Reconcile each month's ending ARR to the revenue recognised from the billing ledger.

    A service period is treated as invalid if it is missing, reversed or longer than
    ``max_service_days``. See :mod:`runrate.operators.recognition` for the rule and the steps.
    """
    inputs = Inputs(spark, data_dir)
    subscriptions = inputs["subscriptions"]
    invoice_lines = inputs["invoice_lines"]
    return recognition.revenue_tie_out(
        subscriptions, invoice_lines, report_date, max_service_days
    )
