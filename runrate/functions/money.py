"""Exact money arithmetic.

Amounts are stored as doubles, whose sums depend on the order of addition. Every job therefore
rounds them to whole cents first, uses integer arithmetic and converts back to dollars at the end.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, when

from runrate.functions.columns import ColumnOrName, to_column, fill_null

MONTHS_PER_YEAR = 12


def cents(amount: ColumnOrName) -> Column:
    """Convert dollars to whole cents, rounding half away from zero. Nulls are preserved."""
    return (to_column(amount).cast("decimal(19,2)") * 100).cast("bigint")


def cents_or_zero(amount: ColumnOrName) -> Column:
    """Convert dollars to whole cents, treating null as 0."""
    return fill_null(cents(amount), 0)


def total_price_cents(quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Multiply a quantity by a dollar price using decimal arithmetic and round to whole cents."""
    return cents(
        to_column(quantity).cast("decimal(19,0)")
        * to_column(price).cast("decimal(18,10)")
    )


def cents_to_dollars(amount_cents: ColumnOrName) -> Column:
    """Convert cents to dollars."""
    return to_column(amount_cents) / 100


def annual_dollars(monthly_cents: ColumnOrName) -> Column:
    """Convert a monthly amount in cents to an annual amount in dollars."""
    return cents_to_dollars(to_column(monthly_cents) * MONTHS_PER_YEAR)


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", numerator, denominator)


def rounded_ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    scale: int,
    *,
    percent: bool = False
) -> Column:
    """Divide two integers, rounding half away from zero to ``scale`` decimal places.

    Floating-point error can round a tie in the wrong direction, so the rounding uses integer
    arithmetic. Returns null when the denominator is 0.
    """
    dividend = to_column(numerator).cast("decimal(20,0)") * 10 ** (scale + 2 * percent)
    divisor = to_column(denominator).cast("decimal(20,0)")
    offset = when(dividend < 0, -F.abs(divisor)).otherwise(F.abs(divisor))
    return (
        when(divisor != 0, integer_divide(2 * dividend + offset, 2 * divisor))
        / 10**scale
    )
