"""General DataFrame helpers: unions, literal tables, skew joins and running totals."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, xxhash64, zeroifnull

from runrate.functions.columns import explode_rows


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Aggregating a union of fact tables takes a single shuffle, whereas joining their aggregates
    takes one per table. It also avoids join fan-out.
    """
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Build a small DataFrame from literal rows without using a Python worker."""
    literals = ({name: lit(value) for name, value in row.items()} for row in rows)
    return spark.range(1, numPartitions=1).select(explode_rows(literals))


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition round-robin before exploding each row into hundreds.

    Spark sizes tasks by their input, so the explode would otherwise run in only a few tasks.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    )


def join_skewed(
    facts: DataFrame,
    aggregated: DataFrame,
    keys: Sequence[str],
    how: str,
    extra_condition: Column | None = None,
) -> DataFrame:
    """Join a potentially skewed fact table to an aggregate with one row per key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle, which an aggregate on the join keys does not. Adding a hash of the keys to the join
    forces a separate shuffle of the aggregate, so a hot key can be split across tasks. If the
    aggregate has a few rows per key, ``extra_condition`` selects among them.
    """
    key_aliases = {name: f"_other_{name}" for name in (*keys, "_key_hash")}
    left, right = (
        df.withColumn("_key_hash", xxhash64(*keys)) for df in (facts, aggregated)
    )
    conditions = [col(name) == col(alias) for name, alias in key_aliases.items()]
    if extra_condition is not None:
        conditions.append(extra_condition)
    joined = left.join(right.withColumnsRenamed(key_aliases), conditions, how)
    return joined.select(
        *keys, *joined.drop(*key_aliases, *key_aliases.values()).columns
    )


def running_totals(
    df: DataFrame, position: Column, totals: Mapping[str, str], block_size: int = 1024
) -> DataFrame:
    """Add cumulative sum columns, ordered by the integer ``position``.

    ``totals`` maps each output column to its source column. Sums are computed within blocks of
    positions, so the unpartitioned window that adds earlier blocks sees only one row per block.
    The input is read twice, so stage it if it is expensive to compute.
    """
    with_blocks = df.withColumn("_block", floor(position / block_size))
    preceding_blocks = Window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    within_block = Window.partitionBy("_block").orderBy(position)
    block_offsets = (
        with_blocks.groupBy("_block")
        .agg(*(F.sum(column).alias(name) for name, column in totals.items()))
        .select(
            "_block",
            *(F.sum(name).over(preceding_blocks).alias(name) for name in totals),
        )
    )
    sums = {
        name: zeroifnull(name) + F.sum(column).over(within_block)
        for name, column in totals.items()
    }
    return with_blocks.join(block_offsets, "_block").withColumns(sums).drop("_block")
