"""MRR ledger: each account's current and previous month-end MRR for every month.

Movements, bridges and retention are all aggregates of a ledger. It has one row per account and
month in which the account has an active subscription at either month end, with these columns:

``account_id``, ``month``
    the account and the month number (see :mod:`runrate.functions.dates`)
``cents``, ``previous_cents``
    MRR at the current and previous month end, summed over all the account's subscriptions
``terms``, ``previous_terms``
    the number of active subscription rows on those two dates

Ledger rows are generated after the last shuffle by account, so shuffle volume scales with the
number of subscriptions rather than subscriptions times months.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
)

from runrate.functions.columns import explode_rows, total
from runrate.functions.dates import (
    explode_range,
    last_completed_month,
    month_number,
    to_month_number,
)
from runrate.functions.money import cents_or_zero
from runrate.functions.revenue import MRR, is_active
from runrate.operators.intervals import sum_overlapping_intervals
from runrate.operators.terms import with_active_month_range

_MEASURES = ("cents", "terms")


def account_spells(
    subscriptions: DataFrame, end_date: date, keys: Sequence[str] = ("account_id",)
) -> DataFrame:
    """Return spells: month ranges over which an account's ``cents`` and ``terms`` are constant."""
    last_month = last_completed_month(end_date)
    return sum_overlapping_intervals(
        with_active_month_range(subscriptions, last_month), keys, _MEASURES, last_month
    )


def paying_spells(subscriptions: DataFrame, end_date: date) -> DataFrame:
    """Return the spells with positive MRR, adding the account's first paying month as ``entry``."""
    spells = account_spells(subscriptions, end_date).filter(col("cents") > 0)
    return spells.withColumn(
        "entry", F.min("first").over(Window.partitionBy("account_id"))
    )


def lagged_spells(
    subscriptions: DataFrame, end_date: date, lag_months: int
) -> DataFrame:
    """Return spells of lagged (``then``) and current (``now``) MRR where lagged MRR is positive.

    Each subscription is emitted twice, once shifted by ``lag_months``, which puts both values in
    one spell without a self-join on a monthly snapshot. A negative ``now`` is clamped to 0.
    """
    last_month = last_completed_month(end_date)
    first = col("first")
    last = col("last")
    amount = col("cents")
    zero = lit(0)
    current_and_lagged = explode_rows(
        [
            {"first": first, "last": last, "now": amount, "then": zero},
            {
                "first": first + lag_months,
                "last": last + lag_months,
                "now": zero,
                "then": amount,
            },
        ]
    )
    intervals = with_active_month_range(subscriptions, last_month).select(
        "account_id", current_and_lagged
    )
    spells = sum_overlapping_intervals(
        intervals, ["account_id"], ["now", "then"], last_month
    )
    return spells.filter(col("then") > 0).withColumn("now", greatest("now", zero))


def account_ledger(subscriptions: DataFrame, end_date: date) -> DataFrame:
    """Build the ledger for all month ends up to ``end_date``."""
    return _explode_spells(account_spells(subscriptions, end_date))


def single_month_ledger(
    subscriptions: DataFrame, previous_end: date, end: date
) -> DataFrame:
    """Build the ledger for the month between two month ends, using only rows active at either."""
    in_current = is_active(end)
    in_previous = is_active(previous_end)
    return (
        subscriptions.filter(in_current | in_previous)
        .withColumns({"cents": cents_or_zero(MRR), "terms": lit(1)})
        .groupBy("account_id")
        .agg(*_measure_aggregates(in_current, in_previous))
        .withColumn("month", lit(to_month_number(end)))
    )


def calendar_ledger(
    subscriptions: DataFrame, calendar: DataFrame, end_date: date
) -> DataFrame:
    """Build the ledger under the calendar rule: a subscription is active on its cancellation date.

    Covers the months with a calendar day up to ``end_date``. Months missing from the calendar are
    treated as having no active subscriptions, so all revenue in the calendar's first month is new.
    """
    last_month = to_month_number(end_date)
    terms = with_active_month_range(subscriptions, last_month, cancel_day_counts=True)
    ledger = _explode_spells(
        sum_overlapping_intervals(terms, ["account_id"], _MEASURES, last_month)
    )

    month = month_number("day")
    current_and_next = [
        {"month": month + shift, "shift": lit(shift)} for shift in (0, 1)
    ]
    calendar_months = (
        calendar.filter(col("day") <= end_date)
        .select(explode_rows(current_and_next))
        .groupBy("month")
        .agg(
            (F.min("shift") == 0).alias("listed"),
            (F.max("shift") == 1).alias("follows_listed"),
        )
        .filter("listed")
    )
    previous_measures = {
        name: when(col("follows_listed"), col(name)).otherwise(0)
        for name in ("previous_cents", "previous_terms")
    }
    return (
        ledger.join(broadcast(calendar_months), "month")  # One row per calendar month.
        .withColumns(previous_measures)
        .filter(col("terms") + col("previous_terms") > 0)
        .drop("listed", "follows_listed")
    )


def plan_ledger(
    subscriptions: DataFrame, end_date: date, *, include_trailing: bool = False
) -> DataFrame:
    """Build the ledger with each account's primary plan, from its largest active subscription.

    Adds ``current_plan`` and ``previous_plan`` (null without an active subscription) and
    ``plan_id``, the current plan falling back to the previous one. Ties go to the smallest plan ID.
    ``include_trailing`` appends one extra month in which every account's MRR drops to zero.
    """
    last_month = last_completed_month(end_date)
    # Pre-aggregate identical intervals to bound the rows per account by plans times month pairs.
    terms = (
        with_active_month_range(subscriptions, last_month)
        .filter(col("first") <= col("last"))
        .groupBy("account_id", "plan_id", "first", "last")
        .agg(
            F.sum("cents").alias("cents"),
            count("*").alias("terms"),
            (-F.max("cents")).alias("rank"),
        )
        .repartition("account_id")
    )
    end_month = least(col("last") + 1, lit(last_month + include_trailing))
    in_current = col("month") <= col("last")
    in_previous = col("month") > col("first")
    plan_sort_key = struct("rank", "plan_id")
    return (
        terms.withColumn("month", explode_range("first", end_month))
        .groupBy("account_id", "month")
        .agg(
            *_measure_aggregates(in_current, in_previous),
            F.min(when(in_current, plan_sort_key))["plan_id"].alias("current_plan"),
            F.min(when(in_previous, plan_sort_key))["plan_id"].alias("previous_plan"),
        )
        .withColumn("plan_id", coalesce("current_plan", "previous_plan"))
    )


def account_mrr(subscriptions: DataFrame, day: date) -> DataFrame:
    """Return the MRR in ``cents`` for each account with an active subscription on ``day``."""
    active = subscriptions.filter(is_active(day))
    return active.groupBy("account_id").agg(F.sum(cents_or_zero(MRR)).alias("cents"))


def paid_dates(subscriptions: DataFrame) -> DataFrame:
    """Return the start date of each account's first paid subscription as ``paid_date``."""
    paid = subscriptions.filter(col(MRR) > 0)
    return paid.groupBy("account_id").agg(F.min("start_date").alias("paid_date"))


def _measure_aggregates(in_current: Column, in_previous: Column) -> list[Column]:
    """Build sums of each ledger measure over rows active at the current and previous month end."""
    return [
        total(when(condition, col(name))).alias(prefix + name)
        for prefix, condition in (("", in_current), ("previous_", in_previous))
        for name in _MEASURES
    ]


def _explode_spells(spells: DataFrame) -> DataFrame:
    """Explode spells into ledger rows, keeping only the churn month of an inactive spell."""
    first = col("first")
    last = when(col("terms") > 0, col("last")).when(col("previous_terms") > 0, first)
    is_first_month = col("month") == first
    previous_measures = {
        f"previous_{name}": when(is_first_month, col(f"previous_{name}")).otherwise(
            col(name)
        )
        for name in _MEASURES
    }
    monthly_rows = spells.withColumn("month", explode_range(first, last))
    return monthly_rows.withColumns(previous_measures).drop("first", "last")
