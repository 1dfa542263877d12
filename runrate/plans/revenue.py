"""Recurring revenue metrics: MRR snapshots, movements, the ARR bridge and plan mix.

A subscription is active from its start date (inclusive) to its cancel date (exclusive). Amounts are
rounded to cents and summed exactly, and subscriptions are aggregated per account before months are
compared. Monthly results cover the month ends up to the report date.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from runrate.operators import (
    bridge,
    concentration,
    movements,
    pricing,
    slices,
    snapshots,
)
from runrate.operators.ledger import account_ledger, plan_ledger
from runrate.plans import REPORT_DATE
from runrate.sources.inputs import Inputs


def mrr_as_of_company(
    spark: SparkSession, data_dir: str, *, as_of: date = date(2025, 8, 30)
) -> DataFrame:
    """Compute company MRR as of a date, with active subscription and account counts."""
    return snapshots.compute_company_mrr_as_of(
        Inputs(spark, data_dir)["subscriptions"], as_of
    )


def mrr_as_of_by_plan(
    spark: SparkSession, data_dir: str, *, as_of: date = date(2025, 8, 30)
) -> DataFrame:
    """Compute MRR by plan as of a date, with counts and average MRR per active subscription."""
    return snapshots.compute_plan_mrr_as_of(
        Inputs(spark, data_dir)["subscriptions"], as_of
    )


def mrr_mix_as_of(
    spark: SparkSession, data_dir: str, *, as_of: date = date(2025, 8, 30)
) -> DataFrame:
    """Compute MRR and plan mix shares as of a date, for the company and by segment and region."""
    inputs = Inputs(spark, data_dir)
    return slices.compute_plan_mix_as_of(
        inputs["subscriptions"], inputs["dim_plan"], inputs["dim_account"], as_of
    )


def active_on(
    spark: SparkSession, data_dir: str, *, as_of: date = date(2025, 8, 31)
) -> DataFrame:
    """Flag subscriptions active on a date, using both inclusive and exclusive cancel dates."""
    return snapshots.flag_active_subscriptions(
        Inputs(spark, data_dir)["subscriptions"], as_of
    )


def mrr_month_end_account(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Build a snapshot with one row per active subscription at each month end."""
    return snapshots.build_month_end_snapshot(
        Inputs(spark, data_dir)["subscriptions"], report_date
    )


def mrr_daily_run_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute company MRR, ARR and active account count for every calendar day."""
    inputs = Inputs(spark, data_dir)
    return snapshots.compute_daily_run_rate(
        inputs["subscriptions"], inputs["calendar_day"]
    )


def mrr_movements(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    include_trailing: bool = False,
) -> DataFrame:
    """Classify each account's monthly MRR change as new, expansion, contraction, churn or flat.

    ``include_trailing`` appends one extra month in which every account's MRR drops to zero.
    """
    subscriptions = Inputs(spark, data_dir)["subscriptions"]
    ledger = plan_ledger(subscriptions, report_date, include_trailing=include_trailing)
    return movements.account_movements(ledger)


def movements_company(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Aggregate account counts and MRR by month and movement type, with the logo churn rate."""
    ledger = account_ledger(Inputs(spark, data_dir)["subscriptions"], report_date)
    return movements.totals_by_movement(ledger)


def mrr_reactivations(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Split each month's new MRR between first-time and reactivated customers."""
    return movements.new_and_returning(
        Inputs(spark, data_dir)["subscriptions"], report_date
    )


def top_mrr_movers(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    count: int = 10,
) -> DataFrame:
    """Return the accounts with the largest MRR gains and losses in each month."""
    return movements.top_movers(
        Inputs(spark, data_dir)["subscriptions"], report_date, count
    )


def plan_migrations(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute monthly account and MRR flows between primary plans, including new and churn."""
    return movements.plan_flows(
        plan_ledger(Inputs(spark, data_dir)["subscriptions"], report_date)
    )


def arr_bridge(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Bridge starting to ending ARR by month, with net new ARR and the unreconciled difference."""
    ledger = account_ledger(Inputs(spark, data_dir)["subscriptions"], report_date)
    return bridge.arr_bridge(bridge.monthly_totals(ledger))


def arr_bridge_by_slice(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute the ARR bridge by primary plan, segment and region; each sums to company totals."""
    inputs = Inputs(spark, data_dir)
    ledger = plan_ledger(inputs["subscriptions"], report_date)
    return slices.compute_arr_bridge_by_slice(ledger, inputs["dim_account"])


def acv_band_movements(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    edges_usd: tuple[float, ...] = (1_000, 5_000, 25_000, 100_000),
) -> DataFrame:
    """Compute MRR and its movements by annual contract value (ACV) band."""
    ledger = account_ledger(Inputs(spark, data_dir)["subscriptions"], report_date)
    return bridge.contract_value_bands(ledger, edges_usd)


def plan_mix(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute month-end MRR by plan name for the plans in ``dim_plan``."""
    inputs = Inputs(spark, data_dir)
    return slices.plan_mix(inputs["subscriptions"], inputs["dim_plan"], report_date)


def plan_mix_share(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute plan and company MRR at each month end, with each plan's share."""
    return slices.compute_plan_shares(
        Inputs(spark, data_dir)["subscriptions"], report_date
    )


def mrr_by_slice(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Build a cube of month-end MRR and account counts over plan, segment and region."""
    inputs = Inputs(spark, data_dir)
    return slices.build_mrr_cube(
        inputs["subscriptions"], inputs["dim_account"], report_date
    )


def mrr_concentration(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute the largest accounts' share of each month's MRR."""
    subscriptions = Inputs(spark, data_dir)["subscriptions"]
    return concentration.revenue_concentration(subscriptions, report_date)


def plan_catalog_repricing(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    catalogue: tuple[pricing.PlanPrice, ...] = pricing.STANDARD_CATALOGUE,
) -> DataFrame:
    """Compute MRR for active subscriptions repriced using the given catalogue."""
    return pricing.compare_catalogue_mrr(
        Inputs(spark, data_dir)["subscriptions"], catalogue, report_date
    )
