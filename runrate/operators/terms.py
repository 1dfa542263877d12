"""Convert subscriptions to the month or day intervals used by the revenue operators.

Both functions keep the input columns and add the inclusive bounds ``first`` and ``last``, the
MRR as ``cents``, and ``terms``, a constant 1 that sums to a subscription count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, date_add, least, lit, unix_date

from runrate.functions.dates import month_end, month_number
from runrate.functions.money import cents_or_zero
from runrate.functions.revenue import MRR

# Sentinel end day for open-ended subscriptions, later than any real date.
OPEN_END = 2**30


def with_active_month_range(
    subscriptions: DataFrame,
    last_month: Column | int,
    *,
    cancel_day_counts: bool = False
) -> DataFrame:
    """Add the range of month ends at which each subscription is active, which may be empty.

    The range is capped at ``last_month``; subscriptions that start later are filtered out.
    """
    first_inactive_date = (
        date_add("cancel_date", 1) if cancel_day_counts else col("cancel_date")
    )
    return subscriptions.filter(
        col("start_date") <= month_end(lit(last_month))
    ).withColumns(
        {
            "first": month_number("start_date"),
            "last": least(month_number(first_inactive_date) - 1, lit(last_month)),
            "cents": cents_or_zero(MRR),
            "terms": lit(1),
        }
    )


def with_active_date_range(subscriptions: DataFrame) -> DataFrame:
    """Add each subscription's range of active days, dropping those that are never active."""
    intervals = subscriptions.withColumns(
        {
            "first": unix_date("start_date"),
            "last": coalesce(unix_date("cancel_date") - 1, lit(OPEN_END)),
            "cents": cents_or_zero(MRR),
            "terms": lit(1),
        }
    )
    return intervals.filter(col("first") <= col("last"))
