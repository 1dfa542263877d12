"""Deterministic pseudo-random numbers derived from keys.

Uses MD5 rather than Spark-specific hashes so that other systems can reproduce the values.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring

from runrate.functions.columns import ColumnOrName, to_column

SCORE_STEPS = 10_000


def hash_bucket(
    key_cols: Sequence[ColumnOrName], num_buckets: int = SCORE_STEPS
) -> Column:
    """Hash the colon-joined keys to a stable bucket in ``[0, num_buckets)``; null if any is."""
    key_parts = [
        part for col in key_cols for part in (lit(":"), to_column(col).cast("string"))
    ]
    hash_prefix = substring(md5(concat(*key_parts[1:])), 1, 8)
    return (conv(hash_prefix, 16, 10).cast("bigint") % num_buckets).cast("int")
