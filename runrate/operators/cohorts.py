"""Long-term retention metrics: year-over-year retention, revenue cohorts and survival curves."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    lead,
    least,
    lit,
    product,
    when,
)

from runrate.functions.columns import alias_columns, sum_columns
from runrate.functions.dates import (
    explode_range,
    last_completed_month,
    month_end,
    month_start,
)
from runrate.functions.money import cents_to_dollars
from runrate.operators.ledger import account_spells, lagged_spells, paying_spells
from runrate.operators.slices import with_profile


def trailing_retention(
    subscriptions: DataFrame, end_date: date, lag_months: int
) -> DataFrame:
    """Compute net, gross and logo retention of accounts that were paying ``lag_months`` earlier."""
    totals = (
        lagged_spells(subscriptions, end_date, lag_months)
        .withColumn("month", explode_range())
        .groupBy("month")
        .agg(
            count("*").alias("base_accounts"),
            count_if(col("now") > 0).alias("retained_accounts"),
            F.sum(least("then", "now")).alias("kept"),
            *sum_columns("then", "now"),
        )
    )
    return totals.select(
        month_end(),
        "base_accounts",
        "retained_accounts",
        cents_to_dollars("then").alias("starting_mrr"),
        cents_to_dollars("now").alias("ending_mrr"),
        (col("now") / col("then")).alias("nrr"),
        (col("kept") / col("then")).alias("grr"),
    )


def fill_cohort_triangle(
    cohort_totals: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    last_month: int,
) -> DataFrame:
    """Zero-fill the missing months of a cohort triangle through ``last_month``.

    ``cohort_totals`` has one row per ``cohort`` month number, ``keys`` and ``month``, and must
    include each cohort's month 0. The result has ``cohort_month``, the keys, ``months_since``, the
    measures and their values in month 0 as ``initial_<measure>``.
    """
    cohort_window = Window.partitionBy("cohort", *keys).orderBy("first")
    intervals = (
        cohort_totals.filter(col("month").between(col("cohort"), last_month))
        .withColumnRenamed("month", "first")
        .withColumns(
            {
                "last": lead("first", default=last_month + 1).over(cohort_window) - 1,
                **{
                    f"initial_{name}": first(name).over(cohort_window)
                    for name in measures
                },
            }
        )
    )
    is_observed = col("month") == col("first")
    return intervals.withColumn("month", explode_range()).select(
        month_start("cohort").alias("cohort_month"),
        *keys,
        (col("month") - col("cohort")).alias("months_since"),
        *alias_columns(
            {name: when(is_observed, col(name)).otherwise(0) for name in measures}
        ),
        *(f"initial_{name}" for name in measures),
    )


def revenue_cohorts(subscriptions: DataFrame, end_date: date) -> DataFrame:
    """Compute monthly logo and revenue retention, with cohorts based on first paying month end."""
    cohort_totals = (
        paying_spells(subscriptions, end_date)
        .withColumn("month", explode_range())
        .groupBy(col("entry").alias("cohort"), "month")
        .agg(count("*").alias("accounts"), *sum_columns("cents"))
    )
    return fill_cohort_triangle(
        cohort_totals, [], ["accounts", "cents"], last_completed_month(end_date)
    ).select(
        "cohort_month",
        "months_since",
        col("initial_accounts").alias("cohort_accounts"),
        col("accounts").alias("paying_accounts"),
        cents_to_dollars("cents").alias("mrr"),
        (col("accounts") / col("initial_accounts")).alias("logo_retention"),
        (col("cents") / col("initial_cents")).alias("revenue_retention"),
    )


def survival_curves(
    subscriptions: DataFrame, accounts: DataFrame, end_date: date
) -> DataFrame:
    """Compute Kaplan-Meier survival of paying accounts per segment, by months since first payment.

    An account leaves the risk set at its first churn, or is right-censored when observation ends.
    """
    is_paying = col("cents") > 0
    was_paying = col("previous_cents") > 0
    lifetimes = (
        account_spells(subscriptions, end_date)
        .filter(is_paying != was_paying)
        .groupBy("account_id")
        .agg(
            F.min("first").alias("entry"),
            F.min(when(was_paying, col("first"))).alias("churn"),
        )
    )
    observed_months = coalesce("churn", lit(last_completed_month(end_date))) - col(
        "entry"
    )
    is_final_month = col("tenure_months") == col("observed")
    risk_sets = (
        with_profile(lifetimes, accounts)
        .withColumn("observed", observed_months)
        .withColumn("tenure_months", explode_range(lit(1), "observed"))
        .groupBy("segment", "tenure_months")
        .agg(
            count("*").alias("at_risk"),
            count_if(is_final_month & col("churn").isNotNull()).alias("churned"),
        )
    )
    tenure_window = Window.partitionBy("segment").orderBy("tenure_months")
    conditional_survival = 1 - col("churned") / col("at_risk")
    return risk_sets.withColumn(
        "survival", product(conditional_survival).over(tenure_window)
    )
