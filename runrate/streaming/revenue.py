"""MRR by plan as of a given date, updated incrementally from a stream of subscription changes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit, when

from runrate.functions.columns import sum_columns
from runrate.functions.money import cents_or_zero, cents_to_dollars
from runrate.functions.revenue import MRR, is_active
from runrate.operators import adjustments
from runrate.operators.frames import join_skewed, union_by_name
from runrate.sources.splits import DEFAULT_BUCKETS, Split
from runrate.sources.warehouse import Warehouse
from runrate.streaming.base import StreamJob


class LiveMrr(StreamJob):
    """Maintains ``live_mrr``: active rows, accounts and MRR per plan on ``as_of_date``.

    ``live_mrr_base`` holds only the initial subscriptions that are active on that date, so ended
    ones add no overhead. Each batch's latest change per subscription is appended to
    ``live_mrr_log``, and no batch rewrites either table. The totals are updated by a delta: the
    affected accounts' contributions after the batch minus their contributions before it.
    """

    name = "live_mrr"

    def __init__(
        self, warehouse: Warehouse, day: date, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        super().__init__(warehouse)
        self._day = day
        self._split = Split.by_hash(["account_id"], buckets)
        self._base = warehouse.table(f"{self.name}_base", self._split)
        self._log = warehouse.table(f"{self.name}_log", self._split)
        self._totals = warehouse.table(self.name)

    def seed(self, subscriptions: DataFrame) -> None:
        """Initialise the totals for the as-of date unless already seeded. Call before each start.

        When the date changes, such as in a new month, the base and the totals are fully recomputed
        and the log is compacted to one change per subscription.
        """
        day_ordinal = self._day.toordinal()
        is_seeded = self._base.progress() == day_ordinal and self._totals.exists()
        if is_seeded and not self.result().isEmpty():
            return
        snapshot_df = self._base.replace(
            subscriptions.filter(is_active(self._day)), day_ordinal
        )
        last_batch_id = self._log.progress()
        if self._log.exists():
            snapshot_df = adjustments.apply_subscription_changes(
                snapshot_df, self._log.read()
            )
        self._publish(
            self._contributions(snapshot_df.withColumn("sign", lit(1))), last_batch_id
        )
        if self._log.exists():
            self._log.replace(
                adjustments.get_latest_changes(self._log.read()),
                last_batch_id,
                gather=True,
            )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._log.awaits(batch_id):
            changes = batch.withColumn("batch_id", lit(batch_id).cast("bigint"))
            self._log.append(
                adjustments.get_latest_changes(changes), batch_id, gather=True
            )
        if self._totals.awaits(batch_id):
            deltas = self._contributions(self._after_and_before(batch_id))
            self._publish(union_by_name(self._totals.read(), deltas), batch_id)

    def result(self) -> DataFrame:
        return (
            self._totals.read()
            .filter(col("as_of_date") == self._day)
            .drop("as_of_date")
        )

    def _after_and_before(self, batch_id: int) -> DataFrame:
        """Return affected accounts' subscriptions after (``sign`` 1) and before (-1) the batch."""
        affected_accounts = self._log.read_last_write().select("account_id").distinct()
        affected_buckets = self._split.values_in(affected_accounts)
        base_df, changes = (
            join_skewed(
                table.read(affected_buckets),
                affected_accounts,
                ["account_id"],
                "left_semi",
            )
            for table in (self._base, self._log)
        )
        both_signs = lit([1, -1])
        change_signs = when(col("batch_id") < batch_id, both_signs).otherwise(lit([1]))
        return adjustments.apply_subscription_changes(
            base_df.withColumn("sign", explode(both_signs)),
            changes.withColumn("sign", explode(change_signs)),
            "sign",
        )

    def _contributions(self, subscriptions: DataFrame) -> DataFrame:
        sign = col("sign")
        return (
            subscriptions.filter(is_active(self._day))
            .groupBy("plan_id", "sign")
            .agg(
                (sign * count("*")).alias("active_rows"),
                (sign * count_distinct("account_id")).alias("accounts"),
                cents_to_dollars(sign * F.sum(cents_or_zero(MRR))).alias("total_mrr"),
            )
        )

    def _publish(self, subtotals: DataFrame, batch_id: int | None) -> None:
        totals = subtotals.groupBy(lit(self._day).alias("as_of_date"), "plan_id").agg(
            *sum_columns("active_rows", "accounts"),
            cents_to_dollars(F.sum(cents_or_zero("total_mrr"))).alias("total_mrr"),
        )
        self._totals.replace(totals.filter(col("active_rows") > 0), batch_id)
