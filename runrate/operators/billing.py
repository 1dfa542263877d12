"""Billing schedules, invoice reconciliation and billing variance against MRR."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from runrate.functions.columns import sum_columns
from runrate.functions.dates import (
    explode_range,
    last_day_of_month,
    month_end,
    month_number,
    to_month_number,
    month_start,
)
from runrate.functions.money import cents_or_zero, cents_to_dollars
from runrate.functions.revenue import MRR
from runrate.operators.frames import union_by_name
from runrate.operators.ledger import lagged_spells
from runrate.operators.terms import with_active_month_range


def build_billing_schedule(
    subscriptions: DataFrame, today: date, lookback_months: int
) -> DataFrame:
    """Return one row per subscription and billable month, without proration."""
    return _billed_months(subscriptions, today, lookback_months).select(
        month_start().alias("invoice_month"),
        "account_id",
        "plan_id",
        col(MRR).alias("mrr"),
    )


def _billed_months(
    subscriptions: DataFrame, today: date, lookback_months: int
) -> DataFrame:
    """Explode to one row per ``month`` from start through cancellation, within the lookback."""
    current_month = to_month_number(today)
    first_month = greatest(
        month_number("start_date"), lit(current_month - lookback_months)
    )
    last_month = least(month_number("cancel_date"), lit(current_month))
    return subscriptions.withColumn("month", explode_range(first_month, last_month))


def _invoice_cents(invoices: DataFrame) -> DataFrame:
    return invoices.select(
        month_number("invoice_month").alias("month"),
        "account_id",
        "plan_id",
        lit(1).alias("invoices"),
        cents_or_zero("invoice_amount_usd").alias("invoiced"),
        cents_or_zero("credit_amount_usd").alias("credits"),
    )


def find_invoice_mismatches(
    subscriptions: DataFrame, invoices: DataFrame, today: date, lookback_months: int
) -> DataFrame:
    """Return account-plan-months whose invoice count differs from the paid subscriptions due."""
    paid_subscriptions = subscriptions.filter(col(MRR) > 0).distinct()
    scheduled = _billed_months(paid_subscriptions, today, lookback_months).withColumn(
        "due", lit(1)
    )
    invoice_date = col("invoice_month")
    current_month = to_month_number(today)
    in_lookback = (
        invoice_date > last_day_of_month(current_month - lookback_months - 1)
    ) & (invoice_date <= last_day_of_month(current_month))
    expected, actual = col("due"), col("invoices")
    mismatch_type = (
        when(actual < expected, "missing")
        .when(expected == 0, "unexpected")
        .otherwise("surplus")
    )
    return (
        union_by_name(scheduled, _invoice_cents(invoices.filter(in_lookback)))
        .groupBy("month", "account_id", "plan_id")
        .agg(*sum_columns("due", "invoices", "invoiced"))
        .filter(expected != actual)
        .select(
            month_start(),
            "account_id",
            "plan_id",
            expected.alias("invoices_due"),
            actual.alias("invoices_found"),
            mismatch_type.alias("problem"),
            cents_to_dollars("invoiced").alias("invoiced_usd"),
        )
    )


def variance_to_mrr(subscriptions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Compare billing and credits with month-end MRR per plan, for months with any invoice."""
    last_invoice_month = invoices.select(month_number(F.max("invoice_month"))).scalar()
    active_mrr = (
        with_active_month_range(subscriptions, last_invoice_month)
        .groupBy("plan_id", "first", "last")
        .agg(*sum_columns("cents"))
        .withColumn("month", explode_range())
    )
    net_billed = col("invoiced") - col("credits")
    return (
        union_by_name(active_mrr, _invoice_cents(invoices))
        .groupBy("month", "plan_id")
        .agg(*sum_columns("cents", "invoices", "invoiced", "credits"))
        .withColumn(
            "month_invoices", F.sum("invoices").over(Window.partitionBy("month"))
        )
        .filter(col("month_invoices") > 0)
        .select(
            month_start(),
            "plan_id",
            cents_to_dollars("invoiced").alias("invoiced_usd"),
            cents_to_dollars("credits").alias("credits_usd"),
            cents_to_dollars(net_billed).alias("net_billed_usd"),
            cents_to_dollars("cents").alias("mrr"),
            cents_to_dollars(net_billed - col("cents")).alias("variance_usd"),
            try_divide("credits", "invoiced").alias("credit_rate"),
        )
    )


def retention_after_credits(
    subscriptions: DataFrame, invoices: DataFrame, end_date: date, lag_months: int
) -> DataFrame:
    """Compare each month's credited and uncredited paying accounts on retention ``lag_months`` later.

    The comparison is not causal: credits tend to go to accounts that are already dissatisfied.
    """
    lagged_mrr = (
        lagged_spells(subscriptions, end_date, lag_months)
        .withColumn(
            "month", explode_range(col("first") - lag_months, col("last") - lag_months)
        )
        .select("account_id", "month", "then", "now")
    )
    credited_invoices = _invoice_cents(invoices.filter(col("credit_amount_usd") != 0))
    return (
        union_by_name(lagged_mrr, credited_invoices)
        .groupBy("account_id", "month")
        .agg(*sum_columns("then", "now", "credits"))
        .filter(col("then") > 0)
        .groupBy(month_end(), (col("credits") > 0).alias("credited"))
        .agg(
            count("*").alias("accounts"),
            cents_to_dollars(F.sum("credits")).alias("credits_usd"),
            cents_to_dollars(F.sum("then")).alias("mrr"),
            (count_if(col("now") > 0) / count("*")).alias("logo_retention"),
            (F.sum("now") / F.sum("then")).alias("revenue_retention"),
        )
    )
