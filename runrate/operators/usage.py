"""Daily and monthly usage aggregates and churn risk indicators."""

from datetime import date
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    datediff,
    floor,
    greatest,
    lead,
    least,
    lit,
    lower,
    try_divide,
    unix_date,
    when,
)

from runrate.functions import daysets
from runrate.functions.columns import fill_null, sum_columns, total
from runrate.functions.dates import (
    to_utc_date,
    explode_range,
    truncate_to_month,
    month_end,
    month_number,
)
from runrate.functions.money import cents_to_dollars, total_price_cents
from runrate.operators.calendar import calendar_bounds, filter_to_calendar
from runrate.operators.frames import repartition_evenly, union_by_name
from runrate.operators.intervals import consecutive_runs
from runrate.operators.ledger import account_mrr
from runrate.operators.terms import with_active_month_range
from runrate.vocabulary import ERROR_EVENT_PREFIX, METERED_EVENTS, USAGE_PLAN

ACCOUNT_DAYS_PER_TASK = 1_000_000


def daily_rollup(events: DataFrame) -> DataFrame:
    """Aggregate product events by account and date. Event names are case-insensitive."""
    event_name = col("name")
    return (
        events.filter(col("account_id").isNotNull())
        .withColumn("name", fill_null(lower("event_name"), ""))
        .groupBy("account_id", to_utc_date("event_timestamp").alias("usage_date"))
        .agg(
            count_if(event_name.isin(*METERED_EVENTS)).alias("billable_units"),
            count("*").alias("feature_events"),
            count_distinct("user_id").alias("active_users"),
            bool_or(event_name.startswith(ERROR_EVENT_PREFIX)).alias("api_error_flag"),
        )
    )


def monthly_rollup(usage: DataFrame) -> DataFrame:
    """Aggregate daily usage by account and month after dropping exact duplicates."""
    error_date = when(col("api_error_flag"), col("usage_date"))
    return (
        usage.distinct()
        .groupBy("account_id", truncate_to_month("usage_date").alias("usage_month"))
        .agg(
            *sum_columns("billable_units", "feature_events"),
            daysets.count_distinct_dates("usage_date").alias("active_days"),
            daysets.count_distinct_dates(error_date).alias("error_days"),
            F.max("usage_date").alias("last_usage_date"),
        )
    )


def zero_fill_usage(
    usage: DataFrame, accounts: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return a row per known account and calendar day since it was first seen, zero-filling gaps.

    Only the sparse rows are shuffled, once, by account and block of days. Each row is exploded to
    fill the gap up to the next, so the dense table is never joined or shuffled. To limit skew, an
    account is spread across its blocks and aggregated to one row per date before the window.
    """
    calendar_start, calendar_end = map(unix_date, calendar_bounds(calendar))
    # Add a start marker per account and block so that each block can be filled independently.
    start_markers = (
        repartition_evenly(
            accounts.groupBy("account_id").agg(F.min("first_seen_date").alias("seen"))
        )
        .withColumn("first", greatest(unix_date("seen"), calendar_start))
        .withColumn(
            "block", explode_range(daysets.block("first"), daysets.block(calendar_end))
        )
        .withColumn("first", greatest("first", daysets.block_start_day("block")))
        .select("account_id", "first", lit(True).alias("start"))
    )
    num_partitions = _estimate_zero_fill_partitions(usage, accounts, calendar)
    sparse = (
        union_by_name(usage.withColumn("first", unix_date("usage_date")), start_markers)
        .repartition(num_partitions, "account_id", daysets.block("first"))
        .withColumn("block", daysets.block("first"))
        .groupBy("account_id", "block", "first")
        .agg(
            *sum_columns("billable_units", "feature_events"),
            bool_or(fill_null("api_error_flag", False)).alias("api_error_flag"),
            bool_or(col("start").isNull()).alias("has_usage"),
            bool_or("start").alias("start"),
        )
    )
    block_window = Window.partitionBy("account_id", "block").orderBy("first")
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    intervals = sparse.withColumns(
        {
            "started": bool_or("start").over(cumulative_window),
            "last": least(
                lead("first").over(block_window) - 1,
                daysets.last_day("block"),
                calendar_end,
            ),
        }
    )
    is_interval_start = col("day") == col("first")
    dense = (
        intervals.filter("started")
        .withColumn("day", explode_range())
        .select(
            "account_id",
            date_from_unix_date("day").alias("usage_date"),
            when(is_interval_start, col("billable_units"))
            .otherwise(0)
            .alias("billable_units"),
            when(is_interval_start, col("feature_events"))
            .otherwise(0)
            .alias("feature_events"),
            (is_interval_start & col("api_error_flag")).alias("api_error_flag"),
            (is_interval_start & col("has_usage")).alias("has_usage"),
        )
    )
    return filter_to_calendar(dense, calendar, "usage_date")


def _estimate_zero_fill_partitions(
    usage: DataFrame, accounts: DataFrame, calendar: DataFrame
) -> int:
    """Estimate the partition count for the input and exploded rows; Spark cannot size the latter.

    A task holds its usage in two aggregates and a sort, so it gets a quarter of an input partition.
    """
    partitions_for_days = ceil(
        accounts.count() * calendar.count() / ACCOUNT_DAYS_PER_TASK
    )
    partitions_for_usage = 4 * usage.rdd.getNumPartitions()
    return max(
        partitions_for_days,
        partitions_for_usage,
        usage.sparkSession.sparkContext.defaultParallelism,
    )


def compare_usage_to_commitment(
    usage: DataFrame, subscriptions: DataFrame, plans: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compare used and committed units on the usage plan, per calendar month end and account."""
    is_usage_plan = col("plan_id") == USAGE_PLAN
    _, calendar_end = calendar_bounds(calendar)
    commitments = with_active_month_range(
        subscriptions.filter(is_usage_plan), month_number(calendar_end)
    ).select(
        "account_id",
        explode_range().alias("month"),
        col("monthly_commit_units").alias("committed_units"),
        "terms",
    )
    plan_usage = (
        usage.filter(is_usage_plan)
        .distinct()
        .select(
            "account_id",
            month_number("usage_date").alias("month"),
            col("billable_units").alias("used_units"),
        )
    )
    unit_rate = plans.filter(is_usage_plan).select("unit_rate_usd").scalar()
    overage = greatest(col("used_units") - col("committed_units"), lit(0))
    account_months = (
        union_by_name(commitments, plan_usage)
        .groupBy("account_id", "month")
        .agg(*sum_columns("committed_units", "used_units", "terms"))
        .filter(col("terms") > 0)
        .select(
            month_end(),
            "account_id",
            "committed_units",
            "used_units",
            try_divide("used_units", "committed_units").alias("utilisation"),
            overage.alias("overage_units"),
            cents_to_dollars(total_price_cents(overage, unit_rate)).alias(
                "overage_usd"
            ),
        )
    )
    return filter_to_calendar(account_months, calendar, "month_end_date")


def flag_at_risk_accounts(
    usage: DataFrame,
    subscriptions: DataFrame,
    as_of_date: date,
    *,
    period_days: int,
    drop_factor: float,
    silent_days: int,
) -> DataFrame:
    """Return each paying account's usage in the last two periods, with a churn risk flag.

    An account is at risk if usage fell by a factor of more than ``drop_factor`` or it has been
    inactive for at least ``silent_days``.
    """
    age_days = datediff(lit(as_of_date), "usage_date")
    events = col("feature_events")
    usage_trend = (
        usage.filter(col("usage_date") <= as_of_date)
        .withColumn("period", floor(age_days / period_days))
        .groupBy("account_id")
        .agg(
            total(when(col("period") == 0, events)).alias("recent_events"),
            total(when(col("period") == 1, events)).alias("prior_events"),
            F.min(age_days).alias("days_silent"),
        )
    )
    has_usage_drop = col("recent_events") * drop_factor < col("prior_events")
    is_inactive = fill_null(col("days_silent") >= silent_days, True)
    return (
        account_mrr(subscriptions, as_of_date)
        .filter(col("cents") > 0)
        .select("account_id", cents_to_dollars("cents").alias("mrr"))
        .join(usage_trend, "account_id", "left")
        .fillna(0, ["recent_events", "prior_events"])
        .withColumn("at_risk", has_usage_drop | is_inactive)
    )


def find_error_streaks(usage: DataFrame, min_days: int) -> DataFrame:
    """Find streaks of at least ``min_days`` consecutive days on which an account had API errors."""
    error_days = (
        usage.groupBy("account_id", col("usage_date").alias("day"))
        .agg(bool_or("api_error_flag").alias("failed"), *sum_columns("billable_units"))
        .filter("failed")
    )
    streaks = consecutive_runs(error_days, "account_id", *sum_columns("billable_units"))
    return streaks.filter(col("run_days") >= min_days).withColumnsRenamed(
        {"run_start": "streak_start", "run_end": "streak_end", "run_days": "error_days"}
    )
