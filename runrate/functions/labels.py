"""Binning and labelling of numeric values."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import get, lit

from runrate.functions.columns import ColumnOrName, to_column


def band(col: ColumnOrName, edges: Sequence[float]) -> Column:
    """Return the bin index: the number of ``edges`` less than or equal to the value."""
    return sum(((to_column(col) >= edge).cast("int") for edge in edges), lit(0))


@dataclass(frozen=True)
class LabelBins:
    """Labelled bins defined by ascending cut points. Each bin includes its lower bound."""

    labels: tuple[str, ...]
    cuts: tuple[float, ...]

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.cuts) + 1 or list(self.cuts) != sorted(
            self.cuts
        ):
            raise ValueError(
                "a scale needs rising cut points and one more label than cut points"
            )

    def label(self, col: ColumnOrName) -> Column:
        """Return the bin label for a value, or null if the value is null."""
        return get(lit(list(self.labels)), band(col, self.cuts))
