"""Product engagement metrics: rolling active users, seat utilisation and feature usage by plan."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    count_distinct,
    date_from_unix_date,
    desc,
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
from runrate.functions.columns import allowed_or_default, fill_null, sum_columns, total
from runrate.functions.dates import (
    to_utc_date,
    explode_range,
    truncate_to_month,
    in_date_range,
)
from runrate.functions.revenue import is_active
from runrate.operators.frames import union_by_name
from runrate.operators.terms import with_active_date_range
from runrate.sources.scratch import stage
from runrate.vocabulary import EVENT_NAMES, NO_PLAN, OTHER, SEAT_PLANS


def rolling_active_users(
    events: DataFrame, calendar: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count exact distinct users per calendar day over each trailing window in ``window_days``.

    Each active day starts an interval that lasts until the user's next active day or the end of
    the window, whichever comes first. A user's intervals never overlap, so distinct counts reduce
    to sums.
    """
    max_window = max(window_days)
    interval_counts = (
        _active_days(events)
        .groupBy("day", least("days_to_next", lit(max_window)).alias("length"))
        .count()
        .withColumn("age", explode_range(lit(0), col("length") - 1))
        .withColumn("day", date_from_unix_date(col("day") + col("age")))
    )
    user_counts = [
        total(when(col("age") < days, col("count"))).alias(f"users_{days}d")
        for days in window_days
    ]
    return (
        union_by_name(interval_counts, calendar.withColumn("reported", lit(True)))
        .groupBy(col("day").alias("activity_date"))
        .agg(*user_counts, bool_or("reported").alias("reported"))
        .filter("reported")
        .drop("reported")
        .withColumn(
            "stickiness",
            try_divide(f"users_{min(window_days)}d", f"users_{max_window}d"),
        )
    )


def _active_days(events: DataFrame) -> DataFrame:
    """Return one row per user and active epoch ``day``, with ``days_to_next`` (null for the last).

    For both shuffles, the days are packed into one bitmask per user and block of days.
    """
    day = col("day")
    blocks = (
        events.filter(col("user_id").isNotNull())
        .select("user_id", unix_date(to_utc_date("event_timestamp")).alias("day"))
        .groupBy("user_id", daysets.block(day).alias("block"))
        .agg(daysets.collect(day).alias("days"), F.min(day).alias("first"))
        .withColumn(
            "next", lead("first").over(Window.partitionBy("user_id").orderBy("first"))
        )
    )
    days_to_next = coalesce(daysets.days_until_next("days", day), col("next") - day)
    return (
        blocks.withColumn("day", explode_range("first", daysets.last_day("block")))
        .filter(daysets.contains("days", day))
        .select("day", days_to_next.alias("days_to_next"))
    )


def seat_use(
    subscriptions: DataFrame,
    users: DataFrame,
    events: DataFrame,
    since: date,
    day: date,
) -> DataFrame:
    """Compare seats committed on ``day`` with registered users and users active ``since`` a date."""
    seats = subscriptions.filter(
        is_active(day) & col("plan_id").isin(*SEAT_PLANS)
    ).select("account_id", col("seats_committed").alias("seats"), lit(1).alias("terms"))
    recent_events = events.filter(in_date_range("event_timestamp", since, day))
    user_flags = (
        union_by_name(
            users.select("account_id", "user_id", lit(1).alias("registered")),
            recent_events.select("account_id", "user_id", lit(1).alias("active")),
        )
        .filter(col("user_id").isNotNull())
        .groupBy("account_id", "user_id")
        .agg(
            F.max("registered").alias("registered_users"),
            F.max("active").alias("active_users"),
        )
    )
    return (
        union_by_name(seats, user_flags)
        .groupBy("account_id")
        .agg(*sum_columns("seats", "registered_users", "active_users", "terms"))
        .filter(col("terms") > 0)
        .drop("terms")
        .withColumn("utilisation", try_divide("active_users", "seats"))
    )


def plan_days(
    subscriptions: DataFrame, first_day: Column, last_day: Column
) -> DataFrame:
    """Return a bitmask of the ``days`` each account was on each plan, per ``block`` in the range.

    An account has at most one plan per day. Overlapping subscriptions are prioritised by latest
    start date, then smallest plan id. The priority window has one row per start date and plan.
    """
    blocks = explode_range(
        daysets.block(greatest("first", first_day)),
        daysets.block(least("last", last_day)),
    )
    plan_masks = (
        with_active_date_range(subscriptions)
        .withColumn("block", blocks)
        .groupBy("account_id", "block", "first", "plan_id")
        .agg(bit_or(daysets.between("first", "last", "block")).alias("days"))
    )
    higher_priority_window = (
        Window.partitionBy("account_id", "block")
        .orderBy(desc("first"), "plan_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    unassigned_mask = bitwise_not(
        fill_null(bit_or("days").over(higher_priority_window), 0)
    )
    return (
        plan_masks.withColumn("days", col("days").bitwiseAND(unassigned_mask))
        .filter(col("days") != 0)
        .groupBy("account_id", "block", "plan_id")
        .agg(bit_or("days").alias("days"))
    )


def feature_usage(events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Count events and distinct accounts per month, event name and plan as of the event date.

    Events are scanned once and pre-aggregated by account, day and name. Each row is then checked
    against one day bitmask per plan, regardless of how many subscriptions the account has.
    """
    day = col("day")
    daily_counts = stage(
        events.groupBy(
            "account_id",
            unix_date(to_utc_date("event_timestamp")).alias("day"),
            allowed_or_default(lower("event_name"), EVENT_NAMES, OTHER).alias(
                "event_name"
            ),
        ).count()
    )
    first_day, last_day = (
        daily_counts.select(fill_null(agg_fn(day), 0)).scalar()
        for agg_fn in (F.min, F.max)
    )
    account_plans = plan_days(subscriptions, first_day, last_day).withColumnRenamed(
        "account_id", "holder"
    )
    keys_match = (col("account_id") == col("holder")) & (
        daysets.block(day) == col("block")
    )
    return (
        daily_counts.join(
            account_plans, keys_match & daysets.contains("days", day), "left"
        )
        .groupBy(
            truncate_to_month(date_from_unix_date(day)).alias("event_month"),
            fill_null("plan_id", NO_PLAN).alias("plan_id"),
            "event_name",
        )
        .agg(
            F.sum("count").alias("event_count"),
            count_distinct("account_id").alias("accounts"),
        )
    )
