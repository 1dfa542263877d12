"""Sets of days spanning up to 64 consecutive days, stored as 64-bit bitmaps.

Unlike a distinct count or ``collect_set``, a bitmap is a fixed-size aggregate: it is partially
aggregated before the shuffle and needs no extra shuffle. Days are given as day numbers. Longer
histories are stored as one bitmap per :func:`block` of days.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    getbit,
    greatest,
    least,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    unix_date,
    when,
)

from runrate.functions.columns import ColumnOrName, to_column, fill_null

_BLOCK_BITS = 6
_LAST_POSITION = 2**_BLOCK_BITS - 1


def block(day: ColumnOrName) -> Column:
    """Return the index of the 64-day block containing ``day``."""
    return shiftright(day, _BLOCK_BITS)


def block_start_day(block_index: ColumnOrName) -> Column:
    """Return the first day number in a block."""
    return shiftleft(block_index, _BLOCK_BITS)


def last_day(block_index: ColumnOrName) -> Column:
    """Return the last day number in a block."""
    return block_start_day(block_index) + _LAST_POSITION


def collect(day: Column) -> Column:
    """Aggregate days into a bitmap, ignoring nulls. All days must fit in a 64-day window."""
    return fill_null(bit_or(_shift_bits("shiftleft", lit(1), _bit_position(day))), 0)


def count_distinct_dates(day: ColumnOrName) -> Column:
    """Count the distinct dates in a group. All dates must fit in a 64-day window."""
    return bit_count(collect(unix_date(day))).cast("bigint")


def between(
    start: ColumnOrName, end: ColumnOrName, block_index: ColumnOrName
) -> Column:
    """Return a bitmap of the block's days between ``start`` and ``end``, inclusive."""
    overlaps = (to_column(start) <= last_day(block_index)) & (
        to_column(end) >= block_start_day(block_index)
    )
    low_bit = _bit_position(greatest(start, block_start_day(block_index)))
    high_bit = _bit_position(least(end, last_day(block_index)))
    start_mask = _shift_bits("shiftleft", lit(-1), low_bit)
    end_mask = _shift_bits("shiftrightunsigned", lit(-1), _LAST_POSITION - high_bit)
    return when(overlaps, start_mask.bitwiseAND(end_mask)).otherwise(0)


def contains(bitmap: ColumnOrName, day: Column) -> Column:
    """Check whether the bitmap contains ``day``."""
    return getbit(bitmap, _bit_position(day)) == 1


def days_until_next(bitmap: ColumnOrName, day: Column) -> Column:
    """Return the days from ``day`` to the next day set in its block's bitmap, or null if none."""
    later_bits = shiftrightunsigned(
        _shift_bits("shiftrightunsigned", to_column(bitmap), _bit_position(day)), 1
    )
    # Subtracting 1 flips every bit up to and including the lowest set bit.
    return when(later_bits != 0, bit_count(later_bits.bitwiseXOR(later_bits - 1)))


def _bit_position(day: Column) -> Column:
    return day.bitwiseAND(_LAST_POSITION)


def _shift_bits(function_name: str, bitmap: Column, num_bits: Column) -> Column:
    """Shift a 64-bit value by a column. The PySpark wrappers accept only constant shifts."""
    return call_function(function_name, bitmap.cast("bigint"), num_bits)
