"""Month-to-date usage per account, updated incrementally from a stream of daily usage."""

from pyspark.sql import DataFrame

from runrate.operators.frames import join_skewed
from runrate.operators.usage import monthly_rollup
from runrate.sources.splits import Split
from runrate.sources.warehouse import Warehouse
from runrate.streaming.base import StreamJob

_KEY_COLUMNS = ["account_id", "usage_month"]


class MonthlyUsage(StreamJob):
    """Maintains one row per account and month. Late rows are included and duplicates count once.

    Each batch is appended to ``usage_monthly_log``, and the account-months with new rows are
    re-aggregated and upserted. Only the affected month partitions are read and rewritten.
    """

    name = "usage_monthly"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._log = warehouse.table(
            f"{self.name}_log", Split.by_month("usage_month", "usage_date")
        )
        self._table = warehouse.table(self.name, Split.by_column("usage_month"))

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._log.awaits(batch_id):
            self._log.append(batch, batch_id)
        if not self._table.awaits(batch_id):
            return
        affected_keys = self._log.read_last_write().select(*_KEY_COLUMNS).distinct()
        months = self._table.split.values_in(affected_keys)
        daily_df = join_skewed(
            self._log.read(months), affected_keys, _KEY_COLUMNS, "left_semi"
        )
        monthly_df = monthly_rollup(daily_df.drop("usage_month"))
        if self._table.exists():
            monthly_df = monthly_df.unionByName(
                self._table.read(months).join(affected_keys, _KEY_COLUMNS, "left_anti")
            )
        self._table.replace_splits(monthly_df, months, batch_id, gather=True)

    def result(self) -> DataFrame:
        return self._table.read()
