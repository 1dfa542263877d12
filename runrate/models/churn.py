"""Predict the probability that a paying account has churned one quarter later.

Each example is a paying account at a month end, with point-in-time features as of that date.
The model trains on all earlier quarterly snapshots whose labels were known at the cutoff, then
scores the accounts paying at the cutoff.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    least,
    lit,
    try_divide,
    when,
)

from runrate.functions import daysets
from runrate.functions.columns import sum_columns, total
from runrate.functions.dates import (
    last_day_of_month,
    last_completed_month,
    month_end,
    month_number,
)
from runrate.functions.money import cents_to_dollars
from runrate.models.logistic import fit_probability, indicators, log_scale
from runrate.operators.slices import with_profile
from runrate.operators.support import CSAT_COLUMN, score_in_range
from runrate.operators.terms import with_active_month_range
from runrate.sources.scratch import stage
from runrate.vocabulary import SEGMENTS

HORIZON_MONTHS = 3
_HISTORY_MONTHS = 6
_EXAMPLE_KEY = ["account_id", "as_of"]


def churn_risk(
    subscriptions: DataFrame,
    usage: DataFrame,
    tickets: DataFrame,
    accounts: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Predict ``churn_probability`` for accounts paying at the last month end up to ``cutoff``.

    ``churned`` is the actual outcome, included for evaluation; it does not affect the score.
    """
    cutoff_month = last_completed_month(cutoff)
    first_month = subscriptions.agg(
        least(month_number(F.min("start_date")), lit(cutoff_month))
    ).first()[0]
    as_of_months = list(range(cutoff_month, first_month - 1, -HORIZON_MONTHS))
    first_seen = col("first_seen_date")
    known_accounts = accounts.filter(
        first_seen.isNull() | (first_seen <= last_day_of_month(cutoff_month))
    )
    # Stage the examples so that training and scoring do not each rescan the usage data.
    examples = stage(
        with_profile(
            _label_paying_accounts(subscriptions, as_of_months), known_accounts
        )
        .join(_usage_history(usage, as_of_months), _EXAMPLE_KEY, "left")
        .join(_support_history(tickets, as_of_months), _EXAMPLE_KEY, "left")
    )
    training = examples.filter(col("as_of") < cutoff_month)
    probability = fit_probability(training, _features(), col("churned"))
    return examples.filter(col("as_of") == cutoff_month).select(
        "account_id",
        cents_to_dollars("cents").alias("mrr"),
        "churned",
        probability.alias("churn_probability"),
    )


def _features() -> dict[str, Column]:
    recent_rate = try_divide("recent_events", "recent_rows")
    earlier_rate = try_divide("earlier_events", "earlier_rows")
    has_both_rates = recent_rate.isNotNull() & earlier_rate.isNotNull()
    return {
        "size": log_scale(cents_to_dollars("cents")),
        "tenure": log_scale("tenure"),
        "days_last_month": log_scale("days_last_month"),
        "days_month_before": log_scale("days_month_before"),
        "days_earlier": log_scale("days_earlier"),
        "days_silent": log_scale("days_silent"),
        "never_used": col("days_silent").isNull(),
        "intensity_change": when(
            has_both_rates, log_scale(recent_rate) - log_scale(earlier_rate)
        ),
        "error_share": col("error_share"),
        "tickets": log_scale("tickets"),
        "complaints": log_scale("complaints"),
        "low_scores": log_scale("low_scores"),
        **indicators("segment", SEGMENTS),
    }


def _label_paying_accounts(
    subscriptions: DataFrame, as_of_months: list[int]
) -> DataFrame:
    """Return the paying accounts at each ``as_of`` month end with their ``churned`` label."""
    as_of = col("as_of")
    first_month = col("first")
    last_month = col("last")

    def mrr_at(month: Column) -> Column:
        return total(when(month.between(first_month, last_month), col("cents")))

    return (
        with_active_month_range(subscriptions, max(as_of_months) + HORIZON_MONTHS)
        .withColumn("as_of", explode(lit(as_of_months)))
        .filter(first_month <= as_of + HORIZON_MONTHS)
        .groupBy(*_EXAMPLE_KEY)
        .agg(
            mrr_at(as_of).alias("cents"),
            (mrr_at(as_of + HORIZON_MONTHS) <= 0).alias("churned"),
            F.max(as_of - first_month).alias("tenure"),
        )
        .filter(col("cents") > 0)
    )


def _usage_history(usage: DataFrame, as_of_months: list[int]) -> DataFrame:
    monthly_usage = (
        usage.filter(_in_history("usage_date", as_of_months))
        .groupBy("account_id", month_number("usage_date").alias("month"))
        .agg(
            daysets.count_distinct_dates("usage_date").alias("days"),
            F.max("usage_date").alias("last_used"),
            count("*").alias("rows"),
            count_if("api_error_flag").alias("errors"),
            *sum_columns("feature_events"),
        )
    )
    months_ago = col("as_of") - col("month")

    def sum_if(condition: Column, col_name: str) -> Column:
        return total(when(condition, col(col_name)))

    return (
        _explode_as_of_months(monthly_usage, as_of_months)
        .groupBy(*_EXAMPLE_KEY)
        .agg(
            sum_if(months_ago == 0, "days").alias("days_last_month"),
            sum_if(months_ago == 1, "days").alias("days_month_before"),
            sum_if(months_ago > 1, "days").alias("days_earlier"),
            sum_if(months_ago == 0, "feature_events").alias("recent_events"),
            sum_if(months_ago == 0, "rows").alias("recent_rows"),
            sum_if(months_ago > 0, "feature_events").alias("earlier_events"),
            sum_if(months_ago > 0, "rows").alias("earlier_rows"),
            F.min(datediff(month_end("as_of"), "last_used")).alias("days_silent"),
            (F.sum("errors") / F.sum("rows")).alias("error_share"),
        )
    )


def _support_history(tickets: DataFrame, as_of_months: list[int]) -> DataFrame:
    tickets_in_range = tickets.filter(_in_history("opened_date", as_of_months))
    score_known = (col("resolved_date") <= month_end("as_of")) & score_in_range()
    return (
        _explode_as_of_months(
            tickets_in_range.withColumn("month", month_number("opened_date")),
            as_of_months,
        )
        .groupBy(*_EXAMPLE_KEY)
        .agg(
            count("*").alias("tickets"),
            count_if(col("category").isin("billing", "bug")).alias("complaints"),
            count_if(score_known & (col(CSAT_COLUMN) <= 2)).alias("low_scores"),
        )
    )


def _in_history(date_col: str, as_of_months: list[int]) -> Column:
    """Check whether a date falls in the lookback window of any as-of month."""
    lower_bound = last_day_of_month(min(as_of_months) - _HISTORY_MONTHS)
    upper_bound = last_day_of_month(max(as_of_months))
    return (col(date_col) > lower_bound) & (col(date_col) <= upper_bound)


def _explode_as_of_months(df: DataFrame, as_of_months: list[int]) -> DataFrame:
    """Repeat each row for every ``as_of`` month whose lookback window contains its ``month``."""
    in_lookback = (col("as_of") - col("month")).between(0, _HISTORY_MONTHS - 1)
    return df.withColumn("as_of", explode(lit(as_of_months))).filter(in_lookback)
