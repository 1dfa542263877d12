"""Day and month spines, and filters based on the calendar table.

The calendar has one row per date, so it stays small at any data volume and is safe to broadcast.
"""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    date_add,
    date_from_unix_date,
    get,
    greatest,
    last_day,
    least,
    lit,
    trunc,
    unix_date,
    when,
)

from runrate.functions.columns import fill_null
from runrate.functions.dates import explode_range, last_completed_month, month_number
from runrate.operators.frames import repartition_evenly, union_by_name
from runrate.operators.intervals import consecutive_runs


def build_calendar(spark: SparkSession, today: date, lookback_days: int) -> DataFrame:
    """Build a calendar table covering ``today`` and the preceding ``lookback_days``."""
    offsets = spark.range(-lookback_days, 1, numPartitions=1)
    return offsets.select(date_add(lit(today), col("id").cast("int")).alias("day"))


def day_spine(subscriptions: DataFrame, end_date: date) -> DataFrame:
    """Build a date spine with month boundaries, from the earliest start through ``end_date``."""
    days = (
        subscriptions.agg(unix_date(F.min("start_date")).alias("first"))
        .select(explode_range("first", unix_date(lit(end_date))).alias("number"))
        .select(date_from_unix_date("number").alias("day"))
    )
    return days.withColumns(
        {
            "month_start_date": trunc("day", "month"),
            "month_end_date": last_day("day"),
            "is_month_end": col("day") == last_day("day"),
        }
    )


def month_spine(subscriptions: DataFrame, end_date: date) -> DataFrame:
    """Return ``month`` numbers from the earliest start to the last month completed by ``end_date``."""
    first_month = subscriptions.agg(month_number(F.min("start_date")).alias("first"))
    return first_month.select(
        explode_range("first", lit(last_completed_month(end_date))).alias("month")
    )


def join_to_spine(monthly_metrics: DataFrame, spine: DataFrame) -> DataFrame:
    """Left join metrics onto the spine by ``month``, filling numeric nulls with zero."""
    return spine.join(monthly_metrics, "month", "left").fillna(0)


def calendar_months(calendar: DataFrame, end_date: date) -> DataFrame:
    """Return the distinct ``month`` numbers of calendar dates on or before ``end_date``."""
    days = calendar.filter(col("day") <= end_date)
    return days.select(month_number("day").alias("month")).distinct()


def calendar_bounds(calendar: DataFrame) -> tuple[Column, Column]:
    """Return the calendar's first and last dates as scalar subqueries."""
    return (
        calendar.select(F.min("day")).scalar(),
        calendar.select(F.max("day")).scalar(),
    )


def filter_to_calendar(df: DataFrame, calendar: DataFrame, date_col: str) -> DataFrame:
    """Keep the rows whose ``date_col`` value is in the calendar."""
    # Spark probes integer keys in an array, several times faster than it hashes dates.
    calendar_days = broadcast(calendar.select(unix_date("day").alias("listed_day")))
    return df.join(calendar_days, unix_date(date_col) == col("listed_day"), "left_semi")


def subscription_days(
    subscriptions: DataFrame, calendar: DataFrame, today: date
) -> DataFrame:
    """Return one row per subscription and calendar day of service, including the cancel date.

    An open subscription runs through ``today``.
    """
    terms = subscriptions.select(
        "account_id",
        "plan_id",
        col("start_date").alias("first"),
        fill_null("cancel_date", today).alias("last"),
    )
    return _explode_calendar_days(terms, calendar, "usage_date")


def user_days(
    users: DataFrame, calendar: DataFrame, today: date, lookback_days: int
) -> DataFrame:
    """Return one row per user and calendar day since creation, within ``lookback_days``."""
    lookback_start = today - timedelta(days=lookback_days)
    lifetimes = users.filter(col("created_date") <= today).select(
        "account_id",
        "user_id",
        greatest("created_date", lit(lookback_start)).alias("first"),
        lit(today).alias("last"),
    )
    return _explode_calendar_days(lifetimes, calendar, "event_date")


def _explode_calendar_days(
    intervals: DataFrame, calendar: DataFrame, date_col: str
) -> DataFrame:
    """Explode each inclusive ``first`` to ``last`` date range into one row per calendar day."""
    calendar_start, calendar_end = calendar_bounds(calendar)
    clipped = intervals.withColumns(
        {
            "first": unix_date(greatest("first", calendar_start)),
            "last": unix_date(least("last", calendar_end)),
        }
    )
    days = (
        repartition_evenly(clipped)
        .withColumn(date_col, explode_range())
        .drop("first", "last")
    )
    return filter_to_calendar(
        days.withColumn(date_col, date_from_unix_date(date_col)), calendar, date_col
    )


def shift_subscription_dates(
    subscriptions: DataFrame, offset_days: int, max_date: date
) -> DataFrame:
    """Shift each subscription's dates by ``offset_days``, capped at ``max_date``.

    Open subscriptions stay open, and a shifted cancel date never precedes the shifted start date.
    """
    shifted_start = least(date_add("start_date", offset_days), lit(max_date))
    shifted_cancel = greatest(
        least(date_add("cancel_date", offset_days), lit(max_date)), shifted_start
    )
    return subscriptions.select(
        "account_id",
        "plan_id",
        "start_date",
        "cancel_date",
        shifted_start.alias("effective_start_date"),
        when(col("cancel_date").isNotNull(), shifted_cancel).alias(
            "effective_cancel_date"
        ),
    )


def missing_days(calendar: DataFrame, fact_dates: Mapping[str, DataFrame]) -> DataFrame:
    """Find gaps of consecutive calendar days on which a fact table has no rows.

    ``fact_dates`` maps each fact table's name to a DataFrame containing only its date column.
    """
    table_names = lit(list(fact_dates))
    observed = [
        dates.toDF("day").withColumns({"fact": lit(index), "present": lit(True)})
        for index, dates in enumerate(fact_dates.values())
    ]
    expected = calendar.withColumn(
        "fact", explode_range(lit(0), lit(len(observed) - 1))
    )
    missing = (
        union_by_name(expected, *observed)
        .groupBy("fact", "day")
        .agg(bool_or("present").alias("present"))
        .filter(col("present").isNull())
    )
    return consecutive_runs(missing, "fact").select(
        get(table_names, "fact").alias("table_name"),
        col("run_start").alias("gap_start"),
        col("run_end").alias("gap_end"),
        col("run_days").alias("missing_days"),
    )
