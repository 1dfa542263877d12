"""Customer acquisition cost (CAC) and payback period by cohort."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    min_by,
    try_divide,
    when,
)

from runrate.functions.columns import fill_null, sum_columns
from runrate.functions.dates import (
    explode_range,
    last_completed_month,
    month_number,
    month_start,
)
from runrate.functions.money import cents_or_zero, cents_to_dollars
from runrate.functions.revenue import MRR
from runrate.operators.frames import union_by_name
from runrate.operators.intervals import sum_overlapping_intervals
from runrate.operators.terms import with_active_date_range, with_active_month_range


def deduplicate_postings(spend: DataFrame, end_date: date) -> DataFrame:
    """Deduplicate sales and marketing postings through ``end_date`` and add a ``cents`` column."""
    postings = spend.filter(col("spend_date") <= end_date).distinct()
    return postings.withColumn("cents", cents_or_zero("amount_usd"))


def first_payments(subscriptions: DataFrame, end_date: date) -> DataFrame:
    """Return each account's first paid start date (``paid_date``) and initial MRR (``cents``)."""
    paid_terms = subscriptions.filter((col(MRR) > 0) & (col("start_date") <= end_date))
    return (
        with_active_date_range(paid_terms)
        .groupBy("account_id", "start_date")
        .agg(*sum_columns("cents"))
        .groupBy("account_id")
        .agg(
            F.min("start_date").alias("paid_date"),
            min_by("cents", "start_date").alias("cents"),
        )
    )


def acquisition_payback(
    subscriptions: DataFrame,
    accounts: DataFrame,
    spend: DataFrame,
    margins: DataFrame,
    end_date: date,
) -> DataFrame:
    """Compute the acquisition cost and payback period of each monthly cohort.

    A cohort contains the accounts first seen in a completed month, including those that never paid.
    ``direct_cost_usd`` is spend on those accounts through their first payment date.
    ``shared_cost_usd`` is spend in the cohort month on campaigns or on prospects with no first-seen
    date. Spend after an account's first payment is excluded from acquisition cost and reported as
    ``later_spend_usd``.

    ``payback_months`` is the standard estimate: cost divided by the margin on ``new_mrr``, the MRR
    at each customer's first paying month end. ``months_to_recover`` is the actual payback period:
    months from the cohort month until cumulative margin covers the cost, or null if it has not yet.
    Plans missing from ``margins`` contribute zero margin.
    """
    last_month = last_completed_month(end_date)
    account_cohorts = accounts.groupBy("account_id").agg(
        month_number(F.min("first_seen_date")).alias("cohort")
    )
    facts = union_by_name(
        account_cohorts.withColumn("accounts", lit(1)),
        _allocate_spend(
            deduplicate_postings(spend, end_date),
            account_cohorts,
            first_payments(subscriptions, end_date),
        ),
        _monthly_margins(subscriptions, margins, account_cohorts, last_month),
    )
    cohort_window = Window.partitionBy("cohort")
    cost = col("direct") + col("shared")
    cumulative_margin = F.sum("margin").over(cohort_window.orderBy("age"))
    measures = sum_columns(
        "accounts", "customers", "direct", "shared", "later", "new", "gain", "margin"
    )
    totals = (
        facts.filter(col("cohort") <= last_month)
        .groupBy("cohort", greatest(col("month") - col("cohort"), lit(0)).alias("age"))
        .agg(*measures)
        .withColumn("covered", cumulative_margin >= F.sum(cost).over(cohort_window))
        .groupBy("cohort")
        .agg(
            *measures,
            F.min(when(col("covered"), col("age"))).alias("months_to_recover"),
        )
    )
    return totals.select(
        month_start("cohort").alias("cohort_month"),
        "accounts",
        "customers",
        cents_to_dollars("direct").alias("direct_cost_usd"),
        cents_to_dollars("shared").alias("shared_cost_usd"),
        cents_to_dollars(cost).alias("acquisition_cost_usd"),
        try_divide(cents_to_dollars(cost), "customers").alias("cac_usd"),
        cents_to_dollars("new").alias("new_mrr"),
        try_divide(cost, "gain").alias("payback_months"),
        try_divide("margin", cost).alias("recovered_share"),
        "months_to_recover",
        cents_to_dollars("later").alias("later_spend_usd"),
    )


def _allocate_spend(
    postings: DataFrame, account_cohorts: DataFrame, payments: DataFrame
) -> DataFrame:
    """Classify daily account spend as ``direct``, ``shared`` or ``later`` and add ``cohort``."""
    is_post_acquisition = fill_null(col("spend_date") > col("paid_date"), False)
    conditions = {
        "direct": ~is_post_acquisition & col("cohort").isNotNull(),
        "shared": ~is_post_acquisition & col("cohort").isNull(),
        "later": is_post_acquisition,
    }
    return (
        postings.groupBy("account_id", "spend_date")
        .agg(*sum_columns("cents"))
        .join(account_cohorts, "account_id", "left")
        .join(payments.drop("cents"), "account_id", "left")
        .select(
            coalesce(
                "cohort", when(~is_post_acquisition, month_number("spend_date"))
            ).alias("cohort"),
            *(
                when(cond, col("cents")).alias(name)
                for name, cond in conditions.items()
            ),
        )
    )


def _monthly_margins(
    subscriptions: DataFrame,
    margins: DataFrame,
    account_cohorts: DataFrame,
    last_month: int,
) -> DataFrame:
    """Compute ``margin`` per account and paying month, rounded to whole cents per subscription.

    An account's first paying month also sets ``customers`` to 1, ``new`` to its MRR and ``gain``
    to its margin.
    """
    margin_rate = fill_null("gross_margin", 0).cast("decimal(7,6)")
    terms = (
        with_active_month_range(subscriptions, last_month)
        .join(
            broadcast(margins), "plan_id", "left"
        )  # One row per plan in the price list.
        .withColumn("margin", F.round(col("cents") * margin_rate).cast("bigint"))
    )
    is_first_month = col("month") == col("entry")
    initial_values = {"customers": lit(1), "new": col("cents"), "gain": col("margin")}
    return (
        sum_overlapping_intervals(
            terms, ["account_id"], ["cents", "margin"], last_month
        )
        .filter(col("cents") > 0)
        .withColumn("entry", F.min("first").over(Window.partitionBy("account_id")))
        .join(account_cohorts, "account_id")
        .withColumn("month", explode_range())
        .withColumns(
            {
                name: when(is_first_month, value)
                for name, value in initial_values.items()
            }
        )
    )
