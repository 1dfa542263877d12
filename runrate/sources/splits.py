"""Partitioning schemes for warehouse tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from runrate.functions.dates import truncate_to_month

# The bucket count controls partition pruning for small batches, not write parallelism.
DEFAULT_BUCKETS = 32


@dataclass(frozen=True)
class Split:
    """A partition column, defined by its name and the expression that computes it."""

    name: str
    value: Column

    @classmethod
    def by_column(cls, name: str) -> "Split":
        """Partition by an existing column."""
        return cls(name, col(name))

    @classmethod
    def by_month(cls, name: str, time_column: str) -> "Split":
        """Partition by the month of a date or timestamp column."""
        return cls(name, truncate_to_month(time_column))

    @classmethod
    def by_hash(cls, keys: Sequence[str], buckets: int) -> "Split":
        """Hash-partition by the key columns. The partition column name records the bucket count."""
        return cls(
            f"bucket_of_{buckets}", pmod(xxhash64(*keys), lit(buckets)).cast("int")
        )

    def values_in(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values in ``df``: at most one per month or bucket."""
        return [str(row[0]) for row in df.select(self.value).distinct().collect()]
