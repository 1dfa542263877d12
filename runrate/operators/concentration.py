"""Revenue concentration in the largest accounts."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    floor,
    greatest,
    least,
    lit,
    log2,
)

from runrate.functions.columns import fill_null, sum_columns
from runrate.functions.dates import explode_range, month_end
from runrate.functions.money import cents_to_dollars, integer_divide
from runrate.operators.ledger import account_spells

TOP_ACCOUNTS = 10
COVERED_PERCENT = 80

# Bands are logarithmic: amounts in the same band differ by at most about 1%.
_BANDS_PER_DOUBLING = 64


def revenue_concentration(subscriptions: DataFrame, end_date: date) -> DataFrame:
    """Compute the top-10 share, account count covering 80% of MRR and HHI per month end.

    Results are exact without sorting a whole month in one task: accounts are first counted per
    MRR amount, and the amounts are then ranked within bands.
    """
    mrr_counts = (
        account_spells(subscriptions, end_date)
        .filter(col("cents") > 0)
        .withColumn("month", explode_range())
        .groupBy("month", "cents")
        .agg(F.count("*").alias("accounts"))
    )
    amount = col("cents")
    month_revenue = col("month_revenue")

    def clamp_account_count(count: Column) -> Column:
        return greatest(lit(0), least(count, "accounts"))

    target_revenue = integer_divide(month_revenue * COVERED_PERCENT + 99, lit(100))
    accounts_needed = integer_divide(
        target_revenue - col("revenue_above") + amount - 1, amount
    )
    top_revenue = F.sum(
        clamp_account_count(TOP_ACCOUNTS - col("accounts_above")) * amount
    )
    metrics = (
        _with_totals_above(mrr_counts)
        .groupBy("month")
        .agg(
            F.sum("accounts").alias("paying_accounts"),
            cents_to_dollars(F.sum("revenue")).alias("total_mrr"),
            (top_revenue / F.sum("revenue")).alias("top10_share"),
            F.sum(clamp_account_count(accounts_needed)).alias("accounts_for_80_pct"),
            F.sum(col("accounts") * (amount / month_revenue) ** 2).alias("hhi"),
        )
    )
    return metrics.select(month_end(), "*").drop("month")


def _with_totals_above(mrr_counts: DataFrame) -> DataFrame:
    """Add ``month_revenue``, and the count and revenue of that month's accounts with higher MRR."""

    def sum_preceding(name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(window) - col(name)

    # The band totals and the within-band ranking reuse the same shuffle.
    banded = (
        mrr_counts.withColumn(
            "band", fill_null(floor(log2("cents") * _BANDS_PER_DOUBLING), 0)
        )
        .repartition("month", "band")
        .withColumn("revenue", col("cents") * col("accounts"))
    )
    across_bands = Window.partitionBy("month").orderBy(desc("band"))
    within_band = Window.partitionBy("month", "band").orderBy(desc("cents"))
    measures = ("accounts", "revenue")
    band_offsets = (
        banded.groupBy("month", "band")
        .agg(*sum_columns(*measures))
        .select(
            "month",
            "band",
            F.sum("revenue").over(Window.partitionBy("month")).alias("month_revenue"),
            *(
                sum_preceding(name, across_bands).alias(f"{name}_above")
                for name in measures
            ),
        )
    )
    # A 64-bit amount falls into one of about 4,000 bands, which bounds the broadcast per month.
    return banded.join(broadcast(band_offsets), ["month", "band"]).withColumns(
        {
            f"{name}_above": col(f"{name}_above") + sum_preceding(name, within_band)
            for name in measures
        }
    )
