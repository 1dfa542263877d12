"""Ordered funnels, computed without sorting each user's events.

A user completes a three-step funnel if and only if a second-step event falls between their
earliest first step and their latest third step. Checking this takes one aggregation and one
join, both of which tolerate skew from highly active users.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, lower, try_divide, when

from runrate.functions.dates import to_utc_date, truncate_to_month
from runrate.operators.frames import union_by_name
from runrate.operators.intervals import join_events_to_windows
from runrate.operators.signups import filter_signup_window_events, filter_events_by_name
from runrate.sources.scratch import stage
from runrate.vocabulary import SIGNUP

PRODUCT_STEPS = ("project_create", "paywall_view", "subscribe_click")
PRODUCT_DAYS = 28
STORE_STEPS = ("view", "click", "purchase")


def signup_funnel(events: DataFrame) -> DataFrame:
    """Count users per signup month reaching project, paywall and subscribe click within 28 days."""
    journeys = filter_signup_window_events(
        events, "user_id", (SIGNUP, *PRODUCT_STEPS), PRODUCT_DAYS
    )
    counts = _count_funnel_steps(
        journeys.withColumn("cohort_month", truncate_to_month("window_start")),
        filter_events_by_name(events, "user_id", PRODUCT_STEPS),
        report_by="cohort_month",
        steps=PRODUCT_STEPS,
        days=PRODUCT_DAYS,
    ).toDF(
        "cohort_month",
        "signups",
        "created_project",
        "viewed_paywall",
        "clicked_subscribe",
    )
    return counts.withColumn(
        "conversion_rate", try_divide("clicked_subscribe", "signups")
    )


def daily_store_funnel(web_events: DataFrame) -> DataFrame:
    """Count visitors per date who view, then click, then purchase on that date."""
    visits = web_events.dropna(subset=["ts", "user_id"]).select(
        "user_id",
        to_utc_date("ts").alias("event_date"),
        col("ts").alias("event_timestamp"),
        lower("event_type").alias("name"),
    )
    counts = _count_funnel_steps(
        visits, visits, report_by="event_date", steps=STORE_STEPS, days=1
    ).toDF("event_date", "visitors", "viewers", "clickers", "buyers")
    return counts.withColumn("conversion_rate", try_divide("buyers", "viewers"))


def _count_funnel_steps(
    journeys: DataFrame,
    events: DataFrame,
    report_by: str,
    steps: Sequence[str],
    days: int,
) -> DataFrame:
    """Count all users in ``journeys`` and those reaching each of three steps, per ``report_by``.

    Second steps are looked up in ``events``, which may be any cheaper superset of ``journeys``.
    A journey lasts at most ``days``, and joining on time buckets of that length splits hot keys.
    """
    event_ts = col("event_timestamp")
    first_step_ts = col("opened")
    third_step_ts = col("closed")
    is_first_step, is_second_step, is_third_step = (
        col("name") == step for step in steps
    )
    keys = ["user_id", report_by]
    bounds = stage(
        journeys.groupBy(*keys).agg(
            F.min(when(is_first_step, event_ts)).alias("opened"),
            F.max(when(is_second_step, event_ts)).alias("last_second"),
            F.max(when(is_third_step, event_ts)).alias("closed"),
        )
    )
    reached_second_step = col("last_second") >= first_step_ts
    windows = bounds.filter(
        reached_second_step & (first_step_ts <= third_step_ts)
    ).select(
        *keys, first_step_ts.alias("window_start"), third_step_ts.alias("window_end")
    )
    converted_users = (
        join_events_to_windows(
            events.filter(is_second_step).select("user_id", event_ts),
            windows,
            "user_id",
            days,
        )
        .select(*keys, lit(True).alias("finished"))
        .distinct()
    )
    return (
        union_by_name(bounds, converted_users)
        .groupBy(report_by)
        .agg(
            count_if(col("finished").isNull()),
            count(first_step_ts),
            count_if(reached_second_step),
            count("finished"),
        )
    )
