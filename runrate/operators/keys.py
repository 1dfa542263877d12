"""Deterministic surrogate keys, labels and samples: the same input always gives the same output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    greatest,
    length,
    lit,
    lpad,
    make_dt_interval,
    monotonically_increasing_id,
    spark_partition_id,
)

from runrate.functions.dates import to_utc_date, start_of_day
from runrate.functions.hashing import SCORE_STEPS, hash_bucket
from runrate.functions.labels import LabelBins
from runrate.functions.money import integer_divide
from runrate.sources.scratch import stage

_SECONDS_PER_DAY = 86_400


def with_sequence_key(
    df: DataFrame, name: str, order_by: Sequence[str], prefix: str, digits: int
) -> DataFrame:
    """Prepend a column of gapless sequential keys like ``T0000001``, ordered by ``order_by``.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the
    sizes of the preceding partitions. The sorted rows are staged so that both steps see the same
    partitions, even after an executor is lost. The source partition ID is the last sort key,
    which reduces skew by spreading a large group of tied rows across many partitions.
    """
    sorted_df = stage(
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    # The unpartitioned window and the broadcast handle only one row per partition.
    preceding_row_count = F.sum("_size").over(Window.orderBy("_range")) - col("_size")
    offsets = (
        sorted_df.groupBy("_range")
        .agg(count("*").alias("_size"), F.min("_id").alias("_first_id"))
        .select("_range", (preceding_row_count + 1 - col("_first_id")).alias("_offset"))
    )
    row_number = (col("_id") + col("_offset")).cast("string")
    padded_number = lpad(
        row_number, greatest(length(row_number), lit(digits)), lit("0")
    )
    key = concat(lit(prefix), padded_number).alias(name)
    return sorted_df.join(broadcast(offsets), "_range").select(key, *df.columns)


def account_assignments(
    accounts: DataFrame,
    bucket_salt: str | None,
    bucket_bins: LabelBins,
    score_salt: str | None,
    score_bins: LabelBins,
) -> DataFrame:
    """Assign each account a hash ``bucket`` in [0, 100) and ``score`` in [0, 1), with labels.

    Different salts produce independent assignments.
    """

    def build_salted_key(salt: str | None) -> list:
        return ["account_id"] if salt is None else ["account_id", lit(salt)]

    return (
        accounts.select("account_id")
        .distinct()
        .withColumn("bucket", hash_bucket(build_salted_key(bucket_salt), 100))
        .withColumn("bucket_label", bucket_bins.label("bucket"))
        .withColumn("score", hash_bucket(build_salted_key(score_salt)) / SCORE_STEPS)
        .withColumn("score_label", score_bins.label("score"))
    )


def sample_user_days(events: DataFrame, rate: float) -> DataFrame:
    """Return all events for about ``rate`` of the user-days. A higher rate returns a superset."""
    user_day_bucket = hash_bucket(["user_id", to_utc_date("event_timestamp")])
    return events.filter(user_day_bucket < round(rate * SCORE_STEPS))


def usage_instants(usage: DataFrame) -> DataFrame:
    """Assign each account-day of usage a hash-based ``score`` and map it to a second of the day."""
    step = col("step").cast("bigint")
    offset = integer_divide(
        step * _SECONDS_PER_DAY + SCORE_STEPS // 2, lit(SCORE_STEPS)
    )
    return (
        usage.select("account_id", "usage_date")
        .distinct()
        .withColumn("step", hash_bucket(["account_id", "usage_date"]))
        .withColumn("score", step / SCORE_STEPS)
        .withColumn(
            "usage_timestamp",
            start_of_day("usage_date") + make_dt_interval(secs=offset),
        )
        .drop("step")
    )
