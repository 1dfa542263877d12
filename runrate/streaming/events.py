"""Streaming validation, normalisation and deduplication of product events."""

from collections.abc import Callable
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lower, trim, when

from runrate.functions.columns import sum_columns
from runrate.functions.dates import to_utc_date
from runrate.operators.frames import union_by_name
from runrate.operators.table_checks import missing_value_reason
from runrate.session import run_concurrently
from runrate.sources.splits import Split
from runrate.sources.warehouse import Table, Warehouse
from runrate.streaming.base import StreamJob
from runrate.vocabulary import EVENT_NAMES

ROWS_PER_TASK = 500_000


class EventIngest(StreamJob):
    """Maintains three tables from a stream of raw events.

    ``accepted_events`` holds deduplicated valid events, with their names trimmed and lower-cased.
    ``rejected_events`` quarantines invalid rows unchanged, with a ``reason``. ``event_arrivals``
    counts the input rows per date for reconciliation.

    Each batch is deduplicated against the partitions it affects. Partitions are daily by default;
    set ``monthly`` for low volumes. Deduplication uses one task per ``ROWS_PER_TASK`` rows
    compared, so a larger batch or history takes more tasks rather than more memory per task.
    """

    name = "accepted_events"

    def __init__(self, warehouse: Warehouse, *, monthly: bool = False) -> None:
        super().__init__(warehouse)
        by_day = Split("event_date", to_utc_date("event_timestamp"))
        by_month = Split.by_month("event_month", "event_timestamp")
        self._accepted = warehouse.table(self.name, by_month if monthly else by_day)
        self._rejected = warehouse.table("rejected_events")
        self._arrivals = warehouse.table("event_arrivals")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        def append_if_pending(
            table: Table, transform: Callable[[DataFrame], DataFrame]
        ) -> None:
            if table.awaits(batch_id):
                table.append(transform(batch), batch_id, gather=True)

        run_concurrently(
            batch.sparkSession,
            partial(append_if_pending, self._rejected, _rejected),
            partial(
                append_if_pending,
                self._arrivals,
                partial(_count_by_date, name="rows_read"),
            ),
        )
        # Must run last: its shuffle is sized from the arrival counts written above.
        append_if_pending(self._accepted, self._unseen)

    def result(self) -> DataFrame:
        """Return daily counts of rows read, rejected, stored and dropped as duplicates."""
        counts = union_by_name(
            self._arrivals.read(),
            _count_by_date(self._rejected.read(), "rows_rejected"),
            _count_by_date(self._accepted.read(), "rows_stored"),
        )
        duplicate_count = col("rows_read") - col("rows_rejected") - col("rows_stored")
        return (
            counts.groupBy("event_date")
            .agg(*sum_columns("rows_read", "rows_rejected", "rows_stored"))
            .withColumn("repeats_dropped", duplicate_count)
        )

    def _unseen(self, batch: DataFrame) -> DataFrame:
        """Return the batch's distinct valid events that are not already stored."""
        valid_df = batch.filter(_rejection_reason().isNull()).withColumn(
            "event_name", _normalised_event_name()
        )
        input_count = (
            self._arrivals.read_last_write()
            .agg(*sum_columns("rows_read"))
            .first()
            .rows_read
        )
        if not self._accepted.exists():
            return _deduplicate_events(valid_df, input_count)
        existing_df = self._accepted.read(self._accepted.split.values_in(batch))
        # The joins reuse this partitioning, so size it for the existing rows too.
        valid_df = _deduplicate_events(valid_df, input_count + existing_df.count())
        # Semi-join first to avoid shuffling the existing rows when the batch is small.
        duplicates_df = existing_df.join(valid_df, valid_df.columns, "left_semi")
        return valid_df.join(duplicates_df, valid_df.columns, "left_anti")


def _deduplicate_events(events: DataFrame, row_count: int) -> DataFrame:
    """Deduplicate events, hash-partitioned on all columns and sized for ``row_count`` rows.

    Repartition first, or partial aggregation would make each task hold every distinct event in
    its input files.
    """
    min_partitions = events.sparkSession.sparkContext.defaultParallelism
    return events.repartition(
        max(ceil(row_count / ROWS_PER_TASK), min_partitions), *events.columns
    ).distinct()


def _normalised_event_name() -> Column:
    return lower(trim("event_name"))


def _rejection_reason() -> Column:
    """Return the rejection reason for a row, or null if it is valid."""
    unlisted_reason = when(
        ~_normalised_event_name().isin(*EVENT_NAMES), "unlisted event_name"
    )
    return coalesce(missing_value_reason("product_events"), unlisted_reason)


def _rejected(batch: DataFrame) -> DataFrame:
    return batch.withColumn("reason", _rejection_reason()).filter(
        col("reason").isNotNull()
    )


def _count_by_date(events: DataFrame, name: str) -> DataFrame:
    event_date = to_utc_date("event_timestamp").alias("event_date")
    return events.groupBy(event_date).agg(count("*").alias(name))
