"""Approximate reports that scan the largest tables once and shuffle only sketches."""

from pyspark.sql import DataFrame, SparkSession

from runrate.operators import sketches
from runrate.sources.inputs import Inputs


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, monthly and all-time distinct users and accounts, with about 1% error."""
    return sketches.estimate_active_counts(Inputs(spark, data_dir)["product_events"])


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily billable units by month and plan, for sizing commitments."""
    return sketches.estimate_usage_quantiles(Inputs(spark, data_dir)["usage_daily"])


def approx_heavy_accounts(
    spark: SparkSession, data_dir: str, *, min_percent: float = 1.0
) -> DataFrame:
    """Find heavy-hitter accounts by their share of each month's product events."""
    return sketches.find_heavy_hitters(
        Inputs(spark, data_dir)["product_events"], min_percent
    )
