"""Recurring revenue jobs based on the calendar table.

In these jobs a subscription is still active on its cancel date. Months come from the calendar
table up to the report date, including the month in progress, and are keyed by their first day.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from runrate.operators import bridge, movements, snapshots
from runrate.operators.ledger import calendar_ledger
from runrate.plans import REPORT_DATE
from runrate.sources.inputs import Inputs


def mrr_month_end_closed(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Snapshot active subscriptions at each calendar month end. The cancel date is inclusive."""
    inputs = Inputs(spark, data_dir)
    return snapshots.build_calendar_snapshot(
        inputs["subscriptions"], inputs["calendar_day"], report_date
    )


def mrr_movements_account(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each account's new, expansion, contraction and churned revenue per calendar month."""
    inputs = Inputs(spark, data_dir)
    subscriptions = inputs["subscriptions"]
    calendar = inputs["calendar_day"]
    return movements.calendar_movements(subscriptions, calendar, report_date)


def arr_bridge_annualised(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return annualised MRR movements and ending ARR per calendar month."""
    return bridge.annualised_movements(_totals(Inputs(spark, data_dir), report_date))


def nrr_waterfall(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the net revenue retention ratio and its components per calendar month."""
    return bridge.nrr_waterfall(_totals(Inputs(spark, data_dir), report_date))


def _totals(inputs: Inputs, report_date: date) -> DataFrame:
    ledger = calendar_ledger(
        inputs["subscriptions"], inputs["calendar_day"], report_date
    )
    return bridge.monthly_totals(ledger)
