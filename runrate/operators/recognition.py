"""Revenue recognition from the billing ledger and reconciliation to the ARR bridge.

Charges are recognised straight-line over the days of their service period. Service days before the
invoice month are recognised as a catch-up in that month, so late invoices never restate a month.
Credits and charges with no valid service period, such as set-up fees, are recognised when invoiced.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    date_sub,
    datediff,
    dayofmonth,
    explode,
    greatest,
    least,
    lit,
    lower,
    trim,
    unix_date,
    when,
)

from runrate.functions.columns import allowed_or_default, sum_columns
from runrate.functions.dates import (
    explode_range,
    last_day_of_month,
    last_completed_month,
    month_end,
    month_number,
    month_start,
)
from runrate.functions.money import (
    annual_dollars,
    cents_or_zero,
    cents_to_dollars,
    integer_divide,
)
from runrate.operators.bridge import monthly_totals
from runrate.operators.frames import join_skewed, union_by_name
from runrate.operators.intervals import sum_overlapping_intervals
from runrate.operators.ledger import account_ledger
from runrate.operators.terms import (
    OPEN_END,
    with_active_date_range,
    with_active_month_range,
)
from runrate.sources.scratch import stage
from runrate.vocabulary import CHARGE_TYPES

_NON_REVENUE_KINDS = ("after_cancellation", "other_charges")


def revenue_tie_out(
    subscriptions: DataFrame,
    invoice_lines: DataFrame,
    end_date: date,
    max_service_days: int,
) -> DataFrame:
    """Reconcile the bridge's ending ARR to recognised revenue for each completed month.

    The reconciliation starts from ``run_rate_usd`` (ending ARR / 12):

    - Subtract ``late_starts_usd``, the run rate not earned because a term started mid-month.
    - Add ``ended_terms_usd``, the revenue from terms that ended by month end.
    - Add ``unexplained_usd``, the variance between the ledger and the subscriptions (e.g. missing
      or mispriced lines), to get the ledger's ``recurring_usd``.
    - Add ``overage_usd`` and ``one_time_usd``, less ``credits_usd``, to get ``recognised_usd``.

    ``deferred_usd`` is the net amount of the month's ``billed_usd`` added to
    ``deferred_balance_usd``. Three amounts are excluded from both billings and revenue: duplicate
    lines (``copies_usd``), recurring charges that start after their plan was cancelled
    (``after_cancellation_usd``) and other charges such as taxes (``other_charges_usd``).
    """
    last_month = last_completed_month(end_date)
    charges = stage(
        _aggregate_charges(invoice_lines, subscriptions, last_month, max_service_days)
    )
    kind, amount = col("kind"), col("amount")
    is_revenue = kind.isin(*CHARGE_TYPES)
    invoiced = charges.select(
        col("invoiced_in").alias("month"),
        "copies",
        when(is_revenue, amount).alias("billed"),
        when(is_revenue, col("credits")).alias("credits"),
        *(when(kind == name, amount).alias(name) for name in _NON_REVENUE_KINDS),
    )
    bridge = monthly_totals(account_ledger(subscriptions, end_date))
    facts = union_by_name(
        bridge.select("month", col("ending").alias("run_rate")),
        _proration_adjustments(subscriptions, last_month),
        _recognised_revenue(charges.filter(is_revenue), last_month),
        invoiced,
    )
    earned = col("recurring") + col("overage") + col("one_time")
    contracted = col("run_rate") - col("late_starts") + col("ended_terms")
    derived_cols = {
        "unexplained": col("recurring") - contracted,
        "recognised": earned - col("credits"),
        "deferred": col("billed") - earned,
        # An unpartitioned window is safe here: there is only one row per month.
        "deferred_balance": F.sum(col("billed") - earned).over(Window.orderBy("month")),
    }
    reconciliation_cols = (
        "run_rate",
        "late_starts",
        "ended_terms",
        "unexplained",
        *CHARGE_TYPES,
        "credits",
    )
    amount_cols = (
        *reconciliation_cols,
        "recognised",
        "billed",
        "deferred",
        "deferred_balance",
        "copies",
    )
    return (
        facts.groupBy("month")
        .agg(*sum_columns(*facts.drop("month").columns))
        .withColumns(derived_cols)
        .select(
            month_end(),
            annual_dollars("run_rate").alias("ending_arr"),
            *(
                cents_to_dollars(name).alias(f"{name}_usd")
                for name in (*amount_cols, *_NON_REVENUE_KINDS)
            ),
        )
    )


def _aggregate_charges(
    invoice_lines: DataFrame,
    subscriptions: DataFrame,
    last_month: int,
    max_service_days: int,
) -> DataFrame:
    """Deduplicate invoice lines and sum by ``kind``, ``invoiced_in`` month and service period."""
    has_valid_period = datediff("service_end_date", "service_start_date").between(
        0, max_service_days - 1
    )
    period_cols = {
        name: when(has_valid_period, col(name)).otherwise(col("invoice_date"))
        for name in ("service_start_date", "service_end_date")
    }
    distinct_lines = (
        invoice_lines.filter(col("invoice_date") <= last_day_of_month(last_month))
        .groupBy(*invoice_lines.columns)
        .count()
        .withColumns({**period_cols, "amount": cents_or_zero("amount_usd")})
    )
    join_keys = ["account_id", "plan_id"]
    intervals = sum_overlapping_intervals(
        with_active_date_range(subscriptions), join_keys, ["terms"], OPEN_END
    )
    inactive_intervals = intervals.filter(col("terms") == 0).select(
        *join_keys, "first", "last"
    )
    starts_while_inactive = unix_date("service_start_date").between(
        col("first"), col("last")
    )
    kind = allowed_or_default(lower(trim("charge_type")), CHARGE_TYPES, "other_charges")
    # Flag only positive amounts: a negative line after a cancellation refunds the unused days.
    is_after_cancellation = (
        (kind == "recurring") & (col("amount") > 0) & col("first").isNotNull()
    )
    return (
        join_skewed(
            distinct_lines, inactive_intervals, join_keys, "left", starts_while_inactive
        )
        .groupBy(
            when(is_after_cancellation, "after_cancellation")
            .otherwise(kind)
            .alias("kind"),
            month_number("invoice_date").alias("invoiced_in"),
            *period_cols,
        )
        .agg(
            *sum_columns("amount"),
            F.sum(cents_or_zero("credit_amount_usd")).alias("credits"),
            F.sum(col("amount") * (col("count") - 1)).alias("copies"),
        )
    )


def _recognised_revenue(charges: DataFrame, last_month: int) -> DataFrame:
    """Compute each charge's recognised revenue per ``month``.

    Monthly amounts are differences of truncated running totals, so no cents are lost to rounding.
    """
    month = col("month")
    invoice_month = col("invoiced_in")
    service_days = datediff("service_end_date", "service_start_date") + 1

    def cumulative_revenue(as_of_month: Column) -> Column:
        elapsed_days = datediff(month_end(as_of_month), "service_start_date") + 1
        prorated = integer_divide(
            col("amount") * least(elapsed_days, service_days), service_days
        )
        return when(
            (as_of_month >= invoice_month) & (elapsed_days > 0), prorated
        ).otherwise(0)

    end_month = least(
        greatest(month_number("service_end_date"), invoice_month), lit(last_month)
    )
    revenue = cumulative_revenue(month) - cumulative_revenue(month - 1)
    return charges.withColumn("month", explode_range(invoice_month, end_month)).select(
        "month",
        *(when(col("kind") == name, revenue).alias(name) for name in CHARGE_TYPES),
    )


def _proration_adjustments(subscriptions: DataFrame, last_month: int) -> DataFrame:
    """Compute daily proration adjustments to the run rate for each term's first and last month."""
    is_active_at_month_end = col("month") <= col("last")
    service_start = greatest("start_date", month_start())
    service_days = (
        datediff(least(date_sub("cancel_date", 1), month_end()), service_start) + 1
    )
    earned = integer_divide(col("cents") * service_days, dayofmonth(month_end()))
    return (
        with_active_month_range(subscriptions, last_month)
        .withColumn("month", explode(array_distinct(array("first", col("last") + 1))))
        .filter((service_days > 0) & (col("month") <= last_month))
        .select(
            "month",
            when(is_active_at_month_end, col("cents") - earned).alias("late_starts"),
            when(~is_active_at_month_end, earned).alias("ended_terms"),
        )
    )
