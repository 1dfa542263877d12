"""Date arithmetic that does not depend on the session time zone.

Jobs represent months and days as integer offsets from January 1970. Ranges, shifts and
differences use integer arithmetic, and values are converted to dates only for the final result.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    explode,
    floor,
    last_day,
    lit,
    make_dt_interval,
    sequence,
    trunc,
    unix_date,
    when,
    year,
)

from runrate.functions.columns import ColumnOrName, to_column

EPOCH = date(1970, 1, 1)


def to_month_number(day: date) -> int:
    """Convert a Python date to its month number (months since the epoch)."""
    return (day.year - EPOCH.year) * 12 + day.month - 1


def last_completed_month(day: date) -> int:
    """Return the number of the latest month that ends on or before ``day``."""
    return to_month_number(day + timedelta(days=1)) - 1


def last_day_of_month(month: int) -> date:
    """Return the month end date for a month number."""
    year_offset, next_month_index = divmod(month + 1, 12)
    return date(EPOCH.year + year_offset, next_month_index + 1, 1) - timedelta(days=1)


def month_number(day: ColumnOrName) -> Column:
    """Convert a date column to its month number (months since the epoch)."""
    return year(day) * 12 + F.month(day) - (EPOCH.year * 12 + 1)


def month_start(month: ColumnOrName = "month") -> Column:
    """Convert a month number to the month's first day, aliased as ``month_start_date``."""
    return add_months(lit(EPOCH), month).alias("month_start_date")


def month_end(month: ColumnOrName = "month") -> Column:
    """Convert a month number to the month's last day, aliased as ``month_end_date``."""
    return last_day(month_start(month)).alias("month_end_date")


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp stored without a time zone."""
    return to_column(timestamp).cast("date")


def start_of_day(day: ColumnOrName) -> Column:
    """Convert a date to a midnight timestamp without a time zone."""
    return to_column(day).cast("timestamp_ntz")


def truncate_to_month(col: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_utc_date(col), "month")


def add_days(timestamp: ColumnOrName, days: int) -> Column:
    """Add exactly ``days`` * 24 hours to a timestamp."""
    return to_column(timestamp) + make_dt_interval(lit(days))


def in_date_range(timestamp: ColumnOrName, start: date, end: date) -> Column:
    """Check whether a timestamp's date is between ``start`` and ``end``, inclusive."""
    timestamp = to_column(timestamp)
    cutoff = end + timedelta(days=1)
    return (timestamp >= start_of_day(lit(start))) & (
        timestamp < start_of_day(lit(cutoff))
    )


def day_block(col: ColumnOrName, block_days: int) -> Column:
    """Return the index of the fixed block of ``block_days`` days containing a date or timestamp."""
    return floor(unix_date(to_utc_date(col)) / block_days).cast("int")


def explode_range(start: ColumnOrName = "first", end: ColumnOrName = "last") -> Column:
    """Explode an inclusive integer range into rows. Reversed or null bounds produce no rows."""
    return explode(when(to_column(start) <= to_column(end), sequence(start, end)))
