"""Helpers for building column expressions."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, inline, lit, struct, when

ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [expression.alias(name) for name, expression in expressions.items()]


def fill_null(col: ColumnOrName, default: object) -> Column:
    """Replace nulls with the literal ``default``."""
    return coalesce(col, lit(default))


def total(col: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return fill_null(F.sum(col), 0)


def sum_columns(*names: str) -> list[Column]:
    """Sum each column with :func:`total`, preserving its name."""
    return [total(name).alias(name) for name in names]


def allowed_or_default(
    col: ColumnOrName, allowed: Sequence[str], default: str
) -> Column:
    """Replace nulls and values not in ``allowed`` with ``default``."""
    col = to_column(col)
    return when(col.isin(*allowed), col).otherwise(default)


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Explode each input row into the given rows without rescanning the input."""
    return inline(array(*(struct(*alias_columns(row)) for row in rows)))
