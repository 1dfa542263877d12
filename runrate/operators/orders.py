"""Repeat purchase analysis for online store orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first

from runrate.functions.columns import sum_columns, total
from runrate.functions.dates import to_utc_date, month_number, month_start


def order_cohorts(orders: DataFrame) -> DataFrame:
    """Aggregate buyers, orders and revenue by first-order month and months since first order.

    Orders are pre-aggregated by customer and month to bound the window that assigns the cohort.
    """
    cohort_totals = (
        orders.filter(col("o_custkey").isNotNull() & col("o_orderdate").isNotNull())
        .groupBy("o_custkey", month_number(to_utc_date("o_orderdate")).alias("month"))
        .agg(count("*").alias("order_count"), total("o_totalprice").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("o_custkey")))
        .groupBy("cohort", "month")
        .agg(count("*").alias("buyers"), *sum_columns("order_count", "revenue"))
    )
    cohort_size = first("buyers").over(Window.partitionBy("cohort").orderBy("month"))
    return cohort_totals.select(
        month_start("cohort").alias("cohort_month"),
        (col("month") - col("cohort")).alias("months_since"),
        cohort_size.alias("cohort_customers"),
        "buyers",
        "order_count",
        "revenue",
        (col("buyers") / cohort_size).alias("retention"),
    )
