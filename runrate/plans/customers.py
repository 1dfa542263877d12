"""Sales, support and account-level customer reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from runrate.operators import attribution, health, linking, payback, sales, support
from runrate.plans import REPORT_DATE
from runrate.sources.inputs import Inputs


def opportunity_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rate, won value and sales cycle length by deal source and creation quarter."""
    return sales.compute_conversion_metrics(Inputs(spark, data_dir)["opportunities"])


def open_deals_month_end(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    stale_after_days: int = 120,
) -> DataFrame:
    """Summarise the value and age of the open sales pipeline as of each month end."""
    return sales.summarise_open_pipeline(
        Inputs(spark, data_dir)["opportunities"], report_date, stale_after_days
    )


def cac_payback(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute the customer acquisition cost (CAC) payback period in months per account cohort.

    See :func:`runrate.operators.payback.acquisition_payback` for which spend is included.
    """
    inputs = Inputs(spark, data_dir)
    return payback.acquisition_payback(
        inputs["subscriptions"],
        inputs["dim_account"],
        inputs["acquisition_spend"],
        inputs["plan_margin"],
        report_date,
    )


def source_attribution(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Report new customers, their initial ARR and acquisition spend by quarter and deal source."""
    inputs = Inputs(spark, data_dir)
    return attribution.source_returns(
        inputs["subscriptions"],
        inputs["opportunities"],
        inputs["acquisition_spend"],
        report_date,
    )


def support_vs_retention(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute next-quarter churn, expansion and revenue retention by support experience."""
    inputs = Inputs(spark, data_dir)
    return support.compute_retention_by_support_experience(
        inputs["subscriptions"], inputs["tickets"], report_date
    )


def ticket_resolution_csat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise ticket volume, resolution time and CSAT by month opened and category."""
    return support.summarise_ticket_resolution(Inputs(spark, data_dir)["tickets"])


def account_health_scorecard(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return revenue, usage, engagement, billing, support and open deal metrics per account."""
    inputs = Inputs(spark, data_dir)
    month_to_date = (report_date.replace(day=1), report_date)
    return health.scorecard(
        accounts=inputs["dim_account"],
        subscriptions=inputs["subscriptions"],
        usage=inputs.covering("usage_daily", *month_to_date),
        events=inputs.covering("product_events", *month_to_date),
        invoices=inputs["invoices"],
        tickets=inputs["tickets"],
        opportunities=inputs["opportunities"],
        day=report_date,
    )


def linked_account_groups(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Group accounts that share users, directly or transitively, and compute each group's MRR."""
    inputs = Inputs(spark, data_dir)
    return linking.customer_groups(
        inputs["dim_user"],
        inputs["product_events"],
        inputs["subscriptions"],
        report_date,
    )
