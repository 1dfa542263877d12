"""Funnel and cohort reports for an online store's web events and orders."""

from pyspark.sql import DataFrame, SparkSession

from runrate.operators.funnels import daily_store_funnel
from runrate.operators.orders import order_cohorts
from runrate.sources.inputs import Inputs


def store_event_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily visitors and users at each step of the ordered view, click, purchase funnel."""
    return daily_store_funnel(Inputs(spark, data_dir)["events"])


def store_order_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention and revenue for cohorts defined by first order month."""
    return order_cohorts(Inputs(spark, data_dir)["orders"])
