"""Revenue and account retention metrics: monthly, year over year and by cohort."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from runrate.operators import bridge, cohorts, slices
from runrate.operators.ledger import account_ledger, plan_ledger
from runrate.plans import REPORT_DATE
from runrate.sources.inputs import Inputs


def nrr_monthly(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute monthly net revenue retention as a percentage, excluding new revenue."""
    ledger = account_ledger(Inputs(spark, data_dir)["subscriptions"], report_date)
    return bridge.monthly_nrr(bridge.monthly_totals(ledger))


def nrr_grr_by_slice(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute net and gross revenue retention for the company and by plan, segment and region."""
    inputs = Inputs(spark, data_dir)
    ledger = plan_ledger(inputs["subscriptions"], report_date)
    return slices.compute_retention_by_slice(ledger, inputs["dim_account"])


def nrr_trailing_12m(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    months: int = 12
) -> DataFrame:
    """Compute net, gross and logo retention for accounts paying ``months`` months earlier."""
    subscriptions = Inputs(spark, data_dir)["subscriptions"]
    return cohorts.trailing_retention(subscriptions, report_date, months)


def revenue_cohort_retention(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Build the cohort triangle of account and MRR retention by first paying month."""
    return cohorts.revenue_cohorts(
        Inputs(spark, data_dir)["subscriptions"], report_date
    )


def account_survival(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute Kaplan-Meier survival curves of paying accounts by segment, with right-censoring."""
    inputs = Inputs(spark, data_dir)
    return cohorts.survival_curves(
        inputs["subscriptions"], inputs["dim_account"], report_date
    )
