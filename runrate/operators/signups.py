"""The time after an account's or user's first signup, and the events that fall into it.

The case of event names does not matter here.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower

from runrate.functions.dates import add_days
from runrate.operators.intervals import join_events_to_windows
from runrate.sources.scratch import stage
from runrate.vocabulary import SIGNUP


def filter_events_by_name(
    events: DataFrame, key: str, names: Sequence[str]
) -> DataFrame:
    """The events that have a key and one of the names, with the lower-cased name as ``name``."""
    chosen = col(key).isNotNull() & col("name").isin(*names)
    named = events.select(
        key, "event_timestamp", "event_name", lower("event_name").alias("name")
    )
    return named.filter(chosen)


def build_signup_windows(events: DataFrame, key: str, days: int) -> DataFrame:
    """Per key, ``window_start`` at its first signup and ``window_end`` that many days later.

    The signups are staged, so a join broadcasts them when they are measured to be small and the
    events then need no shuffle at all.
    """
    signups = filter_events_by_name(events, key, [SIGNUP]).groupBy(key)
    firsts = stage(signups.agg(F.min("event_timestamp").alias("window_start")))
    return firsts.withColumn("window_end", add_days("window_start", days))


def filter_signup_window_events(
    events: DataFrame, key: str, names: Sequence[str], days: int
) -> DataFrame:
    """The named events that lie in their key's signup window, both ends included."""
    windows = build_signup_windows(events, key, days)
    return join_events_to_windows(
        filter_events_by_name(events, key, names), windows, key, days
    )
