"""Interval operators that replace range joins against a calendar table.

An interval is a row with inclusive integer bounds ``first`` and ``last``, which hold month or
day numbers. It is empty if ``last`` is less than ``first``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, lead, lit, unix_date

from runrate.functions.columns import explode_rows, alias_columns
from runrate.functions.dates import day_block, explode_range


def sum_overlapping_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    horizon: Column | int,
) -> DataFrame:
    """Sum each key's overlapping intervals into spells: disjoint intervals with constant totals.

    A key's spells are contiguous from its earliest ``first`` through ``horizon``. Each has the
    sum of every measure (0 where no interval applies) and, in ``previous_<measure>``, the sum
    immediately before the spell.

    Only an interval's two endpoints are shuffled, regardless of its length. They are
    pre-aggregated by key and period, so each window partition has at most one row per period.
    """
    horizon, first = lit(horizon), F.col("first")
    start_delta = {"first": first, **{name: F.col(name) for name in measures}}
    end_delta = {
        "first": greatest(F.col("last") + 1, first),
        **{name: -F.col(name) for name in measures},
    }
    deltas = (
        intervals.select(*keys, explode_rows([start_delta, end_delta]))
        .filter(first <= horizon)
        .groupBy(*keys, "first")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    key_window = Window.partitionBy(*keys).orderBy("first")
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {name: F.sum(name).over(cumulative_window) for name in measures}
    return deltas.select(
        *keys,
        "first",
        coalesce(lead("first").over(key_window) - 1, horizon).alias("last"),
        *alias_columns(totals),
        *alias_columns(
            {f"previous_{name}": total - F.col(name) for name, total in totals.items()}
        ),
    )


def consecutive_runs(days: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Group distinct ``(key, day)`` rows into runs of consecutive dates (gaps and islands).

    Returns the key, ``run_start``, ``run_end``, ``run_days`` and the given aggregates. Each window
    partition has one row per date, regardless of the number of underlying fact rows.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy("day"))
    return (
        days.withColumn("run", unix_date("day") - row_number)
        .groupBy(key, "run")
        .agg(
            F.min("day").alias("run_start"),
            F.max("day").alias("run_end"),
            count("*").alias("run_days"),
            *aggregates,
        )
        .drop("run")
    )


def join_events_to_windows(
    events: DataFrame, windows: DataFrame, join_key: str, block_days: int
) -> DataFrame:
    """Join events to their key's time window, ``window_start`` through ``window_end`` inclusive.

    The join is on ``join_key`` and a block of ``block_days`` dates; each window is replicated for
    every block it overlaps. This spreads a hot key across its blocks, and because both sides come
    directly from a shuffle, adaptive query execution can split a block that is still skewed.
    """
    blocks = explode_range(
        *(day_block(col, block_days) for col in ("window_start", "window_end"))
    )
    return (
        events.withColumn("block", day_block("event_timestamp", block_days))
        .join(windows.withColumn("block", blocks), [join_key, "block"])
        .filter(
            F.col("event_timestamp").between(F.col("window_start"), F.col("window_end"))
        )
        .drop("block")
    )
