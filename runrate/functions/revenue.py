"""Business rules shared by all revenue metrics: when a subscription is active, and how a change in
an account's monthly recurring revenue (MRR) is classified."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, when

MRR = "estimated_monthly_mrr_usd"


def is_active(day: date | Column, *, cancel_day_counts: bool = False) -> Column:
    """Check whether a subscription is active on ``day``. Excludes the cancel date by default."""
    cancel_date = col("cancel_date")
    not_ended = cancel_date >= day if cancel_day_counts else cancel_date > day
    return (col("start_date") <= day) & (cancel_date.isNull() | not_ended)


def movement_amounts(previous: Column, current: Column) -> dict[str, Column]:
    """Split an MRR change into ``new``, ``expansion``, ``contraction`` and ``churned`` amounts.

    A change from or to a negative MRR is not assigned to any category. It shows up as a
    reconciliation difference, which the data quality checks detect.
    """
    rules = {
        "new": ((previous == 0) & (current > 0), current),
        "expansion": ((previous > 0) & (current > previous), current - previous),
        "contraction": ((current > 0) & (current < previous), previous - current),
        "churned": ((current == 0) & (previous > 0), previous),
    }
    return {name: when(*rule).otherwise(0) for name, rule in rules.items()}


def movement_type(previous: Column, current: Column) -> Column:
    """Classify an MRR change as new, expansion, churn, contraction or flat."""
    increase = when(previous == 0, "new").otherwise("expansion")
    decrease = when(current == 0, "churn").otherwise("contraction")
    return (
        when(current > previous, increase)
        .when(current < previous, decrease)
        .otherwise("flat")
    )
