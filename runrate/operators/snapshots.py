"""Point-in-time, month-end and daily MRR snapshots."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    lit,
)

from runrate.functions.columns import sum_columns
from runrate.functions.dates import (
    explode_range,
    last_completed_month,
    month_end,
    to_month_number,
    month_start,
)
from runrate.functions.money import annual_dollars, cents, cents_to_dollars
from runrate.functions.revenue import MRR, is_active
from runrate.operators.calendar import calendar_months
from runrate.operators.frames import union_by_name
from runrate.operators.intervals import sum_overlapping_intervals
from runrate.operators.terms import (
    OPEN_END,
    with_active_date_range,
    with_active_month_range,
)


def compute_company_mrr_as_of(subscriptions: DataFrame, as_of_date: date) -> DataFrame:
    """Compute company-wide active subscriptions, accounts and MRR as of a date.

    The result is empty if no subscription is active.
    """
    return (
        subscriptions.filter(is_active(as_of_date))
        .groupBy(lit(as_of_date).alias("as_of_date"))
        .agg(
            count("*").alias("active_rows"),
            count_distinct("account_id").alias("distinct_accounts"),
            cents_to_dollars(F.sum(cents(MRR))).alias("total_mrr"),
        )
    )


def compute_plan_mrr_as_of(subscriptions: DataFrame, as_of_date: date) -> DataFrame:
    """Compute active subscriptions, accounts and MRR per plan as of a date.

    The average is taken over subscription rows with non-null MRR.
    """
    return (
        subscriptions.filter(is_active(as_of_date))
        .withColumn("cents", cents(MRR))
        .groupBy("plan_id")
        .agg(
            count("*").alias("active_rows_per_plan"),
            count_distinct("account_id").alias("distinct_accounts_per_plan"),
            cents_to_dollars(F.sum("cents")).alias("total_mrr_per_plan"),
            cents_to_dollars(avg("cents")).alias("avg_mrr_per_active_account_per_plan"),
        )
    )


def flag_active_subscriptions(subscriptions: DataFrame, as_of_date: date) -> DataFrame:
    """Flag subscriptions active on a date, under both inclusive and exclusive cancel dates."""
    return subscriptions.select(
        "account_id",
        "plan_id",
        "start_date",
        "cancel_date",
        is_active(as_of_date, cancel_day_counts=True).alias("active_closed"),
        is_active(as_of_date).alias("active_half_open"),
    )


def build_month_end_snapshot(subscriptions: DataFrame, end_date: date) -> DataFrame:
    """Return one row per active subscription at each month end, without a join or shuffle."""
    terms = with_active_month_range(subscriptions, last_completed_month(end_date))
    return _select_snapshot_columns(terms.withColumn("month", explode_range()))


def build_calendar_snapshot(
    subscriptions: DataFrame, calendar: DataFrame, end_date: date
) -> DataFrame:
    """Build the snapshot for the calendar's months, treating the cancel date as inclusive."""
    terms = with_active_month_range(
        subscriptions, to_month_number(end_date), cancel_day_counts=True
    )
    months = broadcast(
        calendar_months(calendar, end_date)
    )  # One row per calendar month.
    snapshot = terms.withColumn("month", explode_range()).join(
        months, "month", "left_semi"
    )
    return _select_snapshot_columns(snapshot)


def _select_snapshot_columns(df: DataFrame) -> DataFrame:
    amount = col(MRR).alias("monthly_recurring_revenue")
    return df.select(month_start(), month_end(), "account_id", "plan_id", amount)


def compute_daily_run_rate(subscriptions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute company MRR, ARR and active accounts for each calendar day.

    Uses running totals of daily net changes to avoid exploding subscriptions into daily rows.
    """
    intervals = sum_overlapping_intervals(
        with_active_date_range(subscriptions),
        ["account_id"],
        ["cents", "terms"],
        OPEN_END,
    )
    terms = col("terms")
    previous_terms = col("previous_terms")
    changes = intervals.select(
        date_from_unix_date("first").alias("day"),
        (col("cents") - col("previous_cents")).alias("cents"),
        (terms - previous_terms).alias("terms"),
        ((terms > 0).cast("int") - (previous_terms > 0).cast("int")).alias("accounts"),
    )
    daily_changes = (
        union_by_name(changes, calendar.withColumn("reported", lit(1)))
        .groupBy("day")
        .agg(*sum_columns("cents", "terms", "accounts", "reported"))
    )
    # An unpartitioned window is safe here: there is only one row per date.
    cumulative_window = Window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = daily_changes.select(
        col("day").alias("as_of_date"),
        F.sum("terms").over(cumulative_window).alias("active_rows"),
        F.sum("accounts").over(cumulative_window).alias("distinct_accounts"),
        cents_to_dollars(F.sum("cents").over(cumulative_window)).alias("total_mrr"),
        annual_dollars(F.sum("cents").over(cumulative_window)).alias("arr"),
        cents_to_dollars("cents").alias("change_mrr"),
        "reported",
    )
    return running_totals.filter(col("reported") > 0).drop("reported")
