"""Seven-day activation: whether a core action occurs within a week of signup.

The three definitions differ in grain, window and qualifying actions. Each scans the events once
and pre-aggregates them before any join, reducing even hot keys to a few rows per month. The
date-based definition stores day bitmasks. The timestamp-based definitions store the first and last
action of each week: a 168-hour window cannot fall strictly between the two, so if it contains any
action from that week, it contains at least one of them.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    lower,
    struct,
    unix_date,
    when,
)

from runrate.functions import daysets
from runrate.functions.columns import fill_null
from runrate.functions.dates import (
    to_utc_date,
    day_block,
    add_days,
    truncate_to_month,
    start_of_day,
    month_number,
    to_month_number,
)
from runrate.functions.money import rounded_ratio
from runrate.operators.cohorts import fill_cohort_triangle
from runrate.operators.slices import explode_slices, with_profile
from runrate.vocabulary import (
    ACCOUNT_ACTIONS,
    ONBOARDING_ACTIONS,
    SIGNUP,
    UNKNOWN,
    USER_ACTIONS,
)

WINDOW_DAYS = 7


def account_flags(
    accounts: DataFrame, events: DataFrame, actions: Sequence[str] = ACCOUNT_ACTIONS
) -> DataFrame:
    """Compute ``activated`` per distinct account in ``accounts`` and ``signup_date``.

    The signup date comes from the first signup event, falling back to the first-seen date. An
    action on that date or the next six activates the account. Event names must match exactly.
    """
    event_name = col("event_name")
    day = col("day")
    action_bitmasks = (
        events.filter(event_name.isin(SIGNUP, *actions))
        .withColumn("day", unix_date(to_utc_date("event_timestamp")))
        .groupBy("account_id", daysets.block(day).alias("block"))
        .agg(
            F.min(when(event_name == SIGNUP, day)).alias("signup"),
            daysets.collect(when(event_name.isin(*actions), day)).alias("action_days"),
        )
        .withColumn("signup", F.min("signup").over(Window.partitionBy("account_id")))
    )
    signup_day = unix_date("signup_date")
    window_mask = daysets.between(signup_day, signup_day + WINDOW_DAYS - 1, "block")
    return (
        accounts.select("account_id", "first_seen_date")
        .distinct()
        .join(action_bitmasks, "account_id", "left")
        .withColumn(
            "signup_date", coalesce(date_from_unix_date("signup"), "first_seen_date")
        )
        .groupBy("account_id", "signup_date")
        .agg(
            _any_row_matches(col("action_days").bitwiseAND(window_mask) != 0).alias(
                "activated"
            )
        )
    )


def user_flags(events: DataFrame, actions: Sequence[str] = USER_ACTIONS) -> DataFrame:
    """Compute ``activated`` and ``signup_date`` for each user with a signup event.

    An action from the first signup through 168 hours later, inclusive, activates the user. Event
    names are case-insensitive.
    """
    relevant_events = _lowercase_event_names(events).filter(
        col("event_name").isin(SIGNUP, *actions)
    )
    return (
        _aggregate_user_weekly_actions(relevant_events, actions)
        .groupBy("user_id", to_utc_date("signup").alias("signup_date"))
        .agg(_has_action_in_window(col("signup")).alias("activated"))
    )


def onboarding_flags(
    accounts: DataFrame, events: DataFrame, actions: Sequence[str] = ONBOARDING_ACTIONS
) -> DataFrame:
    """Compute ``activation_flag`` per account and first-seen date, with its monthly cohort's rate.

    An action within 168 hours of the start of that date activates the account; signup events are
    ignored. Event names must match exactly.
    """
    weekly_actions = _aggregate_weekly_actions(
        events.filter(col("event_name").isin(*actions)), "account_id", actions
    )
    flags = (
        accounts.select("account_id", col("first_seen_date").alias("signup_date"))
        .filter(col("signup_date").isNotNull())
        .distinct()
        .join(weekly_actions, "account_id", "left")
        .groupBy("account_id", "signup_date")
        .agg(
            _has_action_in_window(start_of_day("signup_date"))
            .cast("int")
            .alias("activation_flag")
        )
        .withColumn("cohort", month_number("signup_date"))
    )
    # Broadcast one row per month; a window function would shuffle each cohort into a single task.
    rates = flags.groupBy("cohort").agg(avg("activation_flag").alias("cohort_rate"))
    return flags.join(broadcast(rates), "cohort").drop("cohort")


def cohort_rates(flags: DataFrame, digits: int, *slice_cols: str) -> DataFrame:
    """Compute signups, activations and the rounded activation rate per signup month and slice."""
    signup_month = start_of_day(truncate_to_month("signup_date")).alias("signup_month")
    return (
        flags.groupBy(signup_month, *slice_cols)
        .agg(count("*").alias("signups"), count_if("activated").alias("activated_7d"))
        .withColumn(
            "activation_rate_7d", rounded_ratio("activated_7d", "signups", digits)
        )
    )


def sliced_rates(
    flags: DataFrame, accounts: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Compute account cohort activation rates separately by segment, region and first plan."""
    first_plans = subscriptions.groupBy("account_id").agg(
        F.min(struct("start_date", "plan_id"))["plan_id"].alias("plan_id")
    )
    enriched = (
        with_profile(flags.filter(col("signup_date").isNotNull()), accounts)
        .join(first_plans, "account_id", "left")
        .fillna(UNKNOWN, ["plan_id"])
    )
    return cohort_rates(
        enriched.select("*", explode_slices()), 2, "slice_name", "slice_value"
    )


def retention_by_activation(
    events: DataFrame, end_date: date, actions: Sequence[str] = USER_ACTIONS
) -> DataFrame:
    """Compute monthly user retention since signup by activation status, counting any event."""
    month = month_number(to_utc_date("event_timestamp")).alias("month")
    is_activated = _has_action_in_window(col("signup")).over(
        Window.partitionBy("user_id")
    )
    cohort_counts = (
        _aggregate_user_weekly_actions(_lowercase_event_names(events), actions, month)
        .select(
            "user_id",
            month_number(to_utc_date("signup")).alias("cohort"),
            is_activated.alias("activated"),
            "month",
        )
        .distinct()
        .groupBy("cohort", "activated", "month")
        .agg(count("*").alias("users"))
    )
    return fill_cohort_triangle(
        cohort_counts, ["activated"], ["users"], to_month_number(end_date)
    ).select(
        "cohort_month",
        "activated",
        "months_since",
        col("initial_users").alias("cohort_users"),
        col("users").alias("active_users"),
        (col("users") / col("initial_users")).alias("retention"),
    )


def _lowercase_event_names(events: DataFrame) -> DataFrame:
    return events.withColumn("event_name", lower("event_name"))


def _aggregate_weekly_actions(
    events: DataFrame, key: str, actions: Sequence[str], *extra_keys: Column
) -> DataFrame:
    """Return the first and last action per key and week. Other events group under a null week."""
    event_name = col("event_name")
    event_ts = col("event_timestamp")
    return (
        events.filter(col(key).isNotNull())
        .withColumn("action", when(event_name.isin(*actions), event_ts))
        .groupBy(key, day_block("action", WINDOW_DAYS).alias("week"), *extra_keys)
        .agg(
            F.min(when(event_name == SIGNUP, event_ts)).alias("signup"),
            F.min("action").alias("first_action"),
            F.max("action").alias("last_action"),
        )
    )


def _aggregate_user_weekly_actions(
    events: DataFrame, actions: Sequence[str], *extra_keys: Column
) -> DataFrame:
    """Aggregate weekly actions for signed-up users, adding each user's first ``signup``."""
    first_signup = F.min("signup").over(Window.partitionBy("user_id"))
    weekly_actions = _aggregate_weekly_actions(
        events, "user_id", actions, *extra_keys
    ).withColumn("signup", first_signup)
    return weekly_actions.filter(col("signup").isNotNull())


def _has_action_in_window(start: Column) -> Column:
    """Build an aggregate that checks weekly rows for an action in the 168 hours from ``start``."""
    end = add_days(start, WINDOW_DAYS)
    first_action = col("first_action")
    last_action = col("last_action")
    return _any_row_matches(
        first_action.between(start, end) | last_action.between(start, end)
    )


def _any_row_matches(condition: Column) -> Column:
    """Build an aggregate that is true if any row matches ``condition``, treating null as false."""
    return bool_or(fill_null(condition, False))
