"""Change data capture (CDC) merges for subscriptions, and restatement of reported MRR.

A tracked subscriptions table has three extra columns: ``last_change_id`` and ``recorded_at`` from
the change that produced the row, and ``deleted``. Deleted rows are kept as tombstones, so a
late-arriving older change cannot restore the subscription.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, when

from runrate.functions.columns import sum_columns
from runrate.functions.dates import explode_range, last_completed_month, month_end
from runrate.functions.money import cents_to_dollars
from runrate.operators.frames import join_skewed, union_by_name
from runrate.operators.intervals import sum_overlapping_intervals
from runrate.operators.terms import with_active_month_range
from runrate.sources.schemas import TABLES

KEY = TABLES["subscriptions"].key
_COLUMNS = tuple(TABLES["subscriptions"].columns)


def is_applicable() -> Column:
    """Return a predicate that matches upserts and deletes."""
    return col("change_type").isin("upsert", "delete")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest upsert or delete per subscription, which supersedes all earlier ones."""
    return _get_latest_versions(changes.filter(is_applicable()), change_id="change_id")


def init_tracked_table(subscriptions: DataFrame) -> DataFrame:
    """Initialise a tracked table from subscriptions, with no changes applied."""
    return subscriptions.withColumns(
        {
            "last_change_id": lit(None).cast("bigint"),
            "recorded_at": lit(None).cast("timestamp_ntz"),
            "deleted": lit(False),
        }
    )


def merge_changes(tracked_table: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changes into a tracked table. Idempotent and independent of order and batching."""
    incoming = _changes_to_tracked_rows(changes)
    is_original = col("last_change_id").isNull()
    unchanged = join_skewed(
        tracked_table.filter(is_original),
        incoming.select(*KEY).distinct(),
        KEY,
        "left_anti",
    )
    return union_by_name(
        unchanged,
        _get_latest_versions(
            union_by_name(tracked_table.filter(~is_original), incoming)
        ),
    )


def get_current_subscriptions(tracked_table: DataFrame) -> DataFrame:
    """Return a tracked table's non-deleted subscriptions with their ``last_change_id``."""
    return tracked_table.filter(~col("deleted")).select(*_COLUMNS, "last_change_id")


def apply_subscription_changes(
    subscriptions: DataFrame, changes: DataFrame, *scenario_cols: str
) -> DataFrame:
    """Apply upserts and deletes to an untracked subscriptions table.

    If both inputs have ``scenario_cols``, a change applies only within its own scenario, so
    several sets of changes can be applied in one pass.
    """
    join_keys = [*KEY, *scenario_cols]
    incoming = _changes_to_tracked_rows(changes, *scenario_cols)
    unchanged = join_skewed(
        subscriptions, incoming.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    upserted = _get_latest_versions(incoming, *scenario_cols).filter(~col("deleted"))
    return union_by_name(unchanged, upserted).select(*_COLUMNS, *scenario_cols)


def restatement(
    subscriptions: DataFrame, changes: DataFrame, end_date: date
) -> DataFrame:
    """Compare total month-end MRR before and after the changes, and count affected accounts."""
    last_month = last_completed_month(end_date)
    latest_versions = _get_latest_versions(_changes_to_tracked_rows(changes))
    superseded = latest_versions.select(*KEY, lit(True).alias("superseded"))
    both_versions = union_by_name(
        join_skewed(subscriptions, superseded, KEY, "left"),
        latest_versions.filter(~col("deleted")),
    )
    amount = col("cents")
    terms = with_active_month_range(both_versions, last_month).withColumns(
        {
            "reported": when(col("last_change_id").isNull(), amount).otherwise(0),
            "restated": when(col("superseded").isNull(), amount).otherwise(0),
        }
    )
    reported = col("reported")
    restated = col("restated")
    # Keep inactive intervals so that every month since the earliest start has a row.
    totals = (
        sum_overlapping_intervals(
            terms, ["account_id"], ["reported", "restated"], last_month
        )
        .withColumn("month", explode_range())
        .groupBy("month")
        .agg(
            count_if(reported != restated).alias("accounts_changed"),
            *sum_columns("reported", "restated"),
        )
    )
    return totals.select(
        month_end(),
        cents_to_dollars(reported).alias("reported_mrr"),
        cents_to_dollars(restated).alias("restated_mrr"),
        cents_to_dollars(restated - reported).alias("difference_mrr"),
        "accounts_changed",
    )


def _changes_to_tracked_rows(changes: DataFrame, *extra_cols: str) -> DataFrame:
    return changes.filter(is_applicable()).select(
        *_COLUMNS,
        col("change_id").alias("last_change_id"),
        "recorded_at",
        (col("change_type") == "delete").alias("deleted"),
        *extra_cols,
    )


def _get_latest_versions(
    versions: DataFrame, *extra_keys: str, change_id: str = "last_change_id"
) -> DataFrame:
    """Return each subscription's latest version. Each task shuffles at most one row per key."""
    newest_first = (desc("recorded_at"), desc(change_id))
    row_number = F.row_number().over(
        Window.partitionBy(*KEY, *extra_keys).orderBy(*newest_first)
    )
    return (
        versions.withColumn("position", row_number)
        .filter(col("position") == 1)
        .drop("position")
    )
