"""Jobs that upsert subscription changes and report the resulting MRR restatements."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from runrate.functions.dates import to_utc_date, start_of_day
from runrate.operators import adjustments
from runrate.plans import REPORT_DATE
from runrate.session import run_concurrently
from runrate.sources.inputs import Inputs
from runrate.sources.splits import Split
from runrate.sources.warehouse import Table, Warehouse

COMPACT_AFTER_DAYS = 14


class SubscriptionStore:
    """Merge-on-read subscription store whose write cost scales with the number of changes.

    A batch only appends its latest applicable changes to ``pending_changes``, and other change
    types to ``ignored_changes``. Pending changes are merged on read and compacted into
    ``tracked_subscriptions`` once they cover ``compact_after_days`` date partitions. Applying a
    batch is idempotent, so an interrupted job can replay its last batch.
    """

    def __init__(
        self, warehouse: Warehouse, compact_after_days: int = COMPACT_AFTER_DAYS
    ) -> None:
        date_partitioning = Split("recorded_date", to_utc_date("recorded_at"))
        self._stored = warehouse.table("tracked_subscriptions")
        self._pending = warehouse.table("pending_changes", date_partitioning)
        self._ignored = warehouse.table("ignored_changes", date_partitioning)
        self._compact_after_days = compact_after_days

    def seed(self, subscriptions: DataFrame) -> None:
        """Write the initial subscriptions unless the store already exists."""
        self._stored.create_if_absent(adjustments.init_tracked_table(subscriptions))

    def apply(self, changes: DataFrame) -> None:
        """Append a batch of changes and compact if the threshold is reached."""
        ignored_changes = changes.filter(~adjustments.is_applicable()).distinct()
        run_concurrently(
            changes.sparkSession,
            partial(
                _append_new_changes,
                self._pending,
                adjustments.get_latest_changes(changes),
            ),
            partial(_append_new_changes, self._ignored, ignored_changes),
        )
        if len(self._pending.splits()) >= self._compact_after_days:
            self.compact()

    def compact(self) -> None:
        """Merge pending changes into the base table. Idempotent, so safe to retry after failure."""
        if self._pending.exists():
            self._stored.replace(self._merged())
            self._pending.replace(self._pending.read([]))

    def subscriptions(self) -> DataFrame:
        """Return the current subscriptions, each with the ``last_change_id`` applied to it."""
        return adjustments.get_current_subscriptions(self._merged())

    def _merged(self) -> DataFrame:
        if not self._pending.exists():
            return self._stored.read()
        return adjustments.merge_changes(self._stored.read(), self._pending.read())


def _append_new_changes(table: Table, changes: DataFrame) -> None:
    """Append changes whose ``change_id`` is not already in the table.

    A redelivered change keeps its original date, so only the batch's date partitions are read.
    """
    if table.exists():
        changes = changes.join(
            table.read(table.split.values_in(changes)), "change_id", "left_anti"
        )
    table.append(changes, gather=True)


def subscriptions_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
    weeks: int = 3,
    compact_after_days: int = COMPACT_AFTER_DAYS,
) -> DataFrame:
    """Upsert the recorded changes into a stored copy of the subscriptions in weekly batches.

    The batches cover ``weeks`` weeks after the report date. The first also includes any earlier
    changes and the last any later ones, so every change is applied.
    """
    inputs = Inputs(spark, data_dir, verify=True)
    changes = inputs["subscription_changes"]
    store = SubscriptionStore(Warehouse(spark, output_dir), compact_after_days)
    store.seed(inputs["subscriptions"])
    for week in range(1, weeks):
        batch_cutoff = start_of_day(lit(report_date + timedelta(weeks=week, days=1)))
        store.apply(changes.filter(col("recorded_at") < batch_cutoff))
        changes = changes.filter(col("recorded_at") >= batch_cutoff)
    store.apply(changes)
    return store.subscriptions()


def mrr_restatement(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compare previously reported monthly MRR with MRR restated for backdated changes."""
    inputs = Inputs(spark, data_dir)
    subscriptions = inputs["subscriptions"]
    changes = inputs["subscription_changes"]
    return adjustments.restatement(subscriptions, changes, report_date)
