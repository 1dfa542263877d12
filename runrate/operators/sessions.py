"""Sessionisation of user events by inactivity gap.

Events are pre-aggregated into intraday time buckets the size of the allowed gap, since a session
boundary cannot fall between two events in the same bucket. This limits the gap detection window to
a few dozen rows per day, even under heavy skew such as one user generating a third of all events.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count_if,
    floor,
    hour,
    lag,
    lit,
    lower,
    make_dt_interval,
    map_from_arrays,
    minute,
    try_element_at,
)

from runrate.functions.columns import fill_null
from runrate.functions.dates import to_utc_date
from runrate.vocabulary import FEATURES


def user_sessions(events: DataFrame, gap_minutes: int) -> DataFrame:
    """Return one row per user session, splitting on inactivity longer than ``gap_minutes``."""
    if gap_minutes < 1:
        raise ValueError("gap_minutes must be at least 1")
    event_time = col("event_timestamp")
    time_bucket = floor((hour(event_time) * 60 + minute(event_time)) / gap_minutes)
    feature_bits = map_from_arrays(
        lit(list(FEATURES)), lit([2**n for n in range(len(FEATURES))])
    )
    single_event_sessions = events.filter(col("user_id").isNotNull()).withColumns(
        {
            "session_start": event_time,
            "session_end": event_time,
            "event_count": lit(1),
            "features_used": fill_null(
                try_element_at(feature_bits, lower("event_name")), 0
            ),
        }
    )
    session_aggs = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("event_count").alias("event_count"),
        bit_or("features_used").alias("features_used"),
        F.min("account_id").alias("account_id"),
    ]
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    session_expiry = lag("session_end").over(user_window) + make_dt_interval(
        mins=lit(gap_minutes)
    )
    return (
        single_event_sessions.groupBy("user_id", to_utc_date(event_time), time_bucket)
        .agg(*session_aggs)
        .withColumn("opens", fill_null(col("session_start") > session_expiry, True))
        .withColumn("session_number", count_if("opens").over(user_window).cast("int"))
        .groupBy("user_id", "session_number")
        .agg(*session_aggs)
        .select(
            "user_id",
            "session_number",
            "session_start",
            "session_end",
            "account_id",
            "event_count",
            bit_count("features_used").alias("features_used"),
        )
    )
