"""Approximate aggregations over the largest tables. Only fixed-size sketches are shuffled."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
    xxhash64,
)

from runrate.functions.columns import explode_rows, fill_null, sum_columns
from runrate.functions.dates import to_utc_date, truncate_to_month
from runrate.vocabulary import UNKNOWN

# HyperLogLog with 2**14 registers has a standard error of 0.8%.
_HLL_PRECISION = 14
# A KLL sketch of this size has a normalised rank error below 0.15% at 99% confidence.
_KLL_SIZE = 2048
# Tracking this many items per possible heavy hitter keeps the error below 10% of the threshold.
_TRACKED_ITEMS_PER_HEAVY_HITTER = 30

QUANTILES = {"p50_units": 0.5, "p90_units": 0.9, "p99_units": 0.99}


def estimate_active_counts(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct users and accounts per day, per month and overall.

    Sketches are built once at daily grain, then merged for the coarser grains.
    """
    id_cols = {"approx_users": col("user_id"), "approx_accounts": col("account_id")}
    # Hash IDs first because the sketch ignores empty strings.
    sketches = [
        hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _HLL_PRECISION).alias(
            name
        )
        for name, value in id_cols.items()
    ]
    daily_sketches = events.groupBy(to_utc_date("event_timestamp").alias("day")).agg(
        count("*").alias("event_count"), *sketches
    )
    period_starts = {
        "day": col("day"),
        "month": truncate_to_month("day"),
        "all": lit(None).cast("date"),
    }
    periods = explode_rows(
        {"grain": lit(grain), "start": start} for grain, start in period_starts.items()
    )
    return (
        daily_sketches.select("*", periods)
        .groupBy("grain", "start")
        .agg(
            coalesce("start", F.min("day")).alias("period_start"),
            *sum_columns("event_count"),
            *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in id_cols),
        )
        .drop("start")
    )


def estimate_usage_quantiles(usage: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of daily billable units by month and plan."""
    monthly_sketches = (
        usage.filter(col("billable_units").isNotNull())
        .groupBy(
            truncate_to_month("usage_date").alias("usage_month"),
            fill_null("plan_id", UNKNOWN).alias("plan_id"),
        )
        .agg(
            count("*").alias("row_count"),
            kll_sketch_agg_bigint("billable_units", _KLL_SIZE).alias("sketch"),
            F.max("billable_units").alias("max_units"),
        )
    )
    quantiles = [
        kll_sketch_get_quantile_bigint("sketch", lit(rank)).alias(name)
        for name, rank in QUANTILES.items()
    ]
    return monthly_sketches.select(
        "usage_month", "plan_id", "row_count", *quantiles, "max_units"
    )


def find_heavy_hitters(events: DataFrame, min_percent: float) -> DataFrame:
    """Find accounts with at least ``min_percent`` of a month's events and estimate their counts.

    The frequent-items sketch never underestimates, so there are no false negatives. Accounts just
    below the threshold may appear as false positives.
    """
    max_heavy_hitters = math.ceil(100 / min_percent)
    candidates = call_function(
        "approx_top_k",
        col("account_id"),
        lit(2 * max_heavy_hitters),
        lit(_TRACKED_ITEMS_PER_HEAVY_HITTER * max_heavy_hitters),
    )
    return (
        events.filter(col("account_id").isNotNull())
        .groupBy(truncate_to_month("event_timestamp").alias("event_month"))
        .agg(count("*").alias("month_events"), candidates.alias("candidates"))
        .select("*", inline("candidates").alias("account_id", "approx_events"))
        .filter(col("approx_events") * 100 >= col("month_events") * min_percent)
        .select("event_month", "account_id", "month_events", "approx_events")
    )
