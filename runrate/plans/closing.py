"""Incremental month-end revenue close, persisted to a table without recomputing its history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from runrate.functions.dates import (
    last_day_of_month,
    last_completed_month,
    month_end,
    to_month_number,
)
from runrate.functions.money import cents_to_dollars
from runrate.operators.ledger import account_ledger, single_month_ledger
from runrate.plans import REPORT_DATE
from runrate.sources.inputs import Inputs
from runrate.sources.splits import Split
from runrate.sources.warehouse import Warehouse


class MonthGapError(ValueError):
    """Raised when closing a month would leave an earlier month unclosed."""


class MonthClose:
    """Manages ``closed_months``: each account's current and previous MRR per closed month end.

    The table is partitioned by month. The last closed month is committed together with its rows.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._table = warehouse.table(
            "closed_months", Split.by_column("month_end_date")
        )

    def close(self, subscriptions: DataFrame, month: date) -> None:
        """Close or re-close the month containing the given date, overwriting only its partition.

        The first close also backfills all earlier months. After that, :class:`MonthGapError` is
        raised if the previous month is not yet closed.
        """
        target_month = to_month_number(month)
        last_closed = self._table.progress()
        end_date = last_day_of_month(target_month)
        if last_closed is None:
            history = _select_close_columns(account_ledger(subscriptions, end_date))
            self._table.replace(history, progress=target_month, gather=True)
        elif target_month > last_closed + 1:
            raise MonthGapError(
                f"cannot close {end_date:%Y-%m} before {last_day_of_month(last_closed + 1):%Y-%m}"
            )
        else:
            month_df = _select_close_columns(
                single_month_ledger(
                    subscriptions, last_day_of_month(target_month - 1), end_date
                )
            )
            self._table.replace_splits(
                month_df, [str(end_date)], progress=max(target_month, last_closed)
            )

    def catch_up(self, subscriptions: DataFrame, end_date: date) -> None:
        """Close, in order, each open month that ends on or before ``end_date``."""
        target_month = last_completed_month(end_date)
        last_closed = self._table.progress()
        for month in range(
            target_month if last_closed is None else last_closed + 1, target_month + 1
        ):
            self.close(subscriptions, last_day_of_month(month))

    def rows(self) -> DataFrame:
        """Return all closed account-months."""
        return self._table.read()


def _select_close_columns(ledger: DataFrame) -> DataFrame:
    return ledger.select(
        month_end(),
        "account_id",
        cents_to_dollars("previous_cents").alias("previous_mrr"),
        cents_to_dollars("cents").alias("current_mrr"),
    )


def close_month(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    month: date = REPORT_DATE,
) -> DataFrame:
    """Close the month containing the given date, failing if that would leave a gap."""
    month_close = MonthClose(Warehouse(spark, output_dir))
    month_close.close(Inputs(spark, data_dir, verify=True)["subscriptions"], month)
    return month_close.rows()


def month_close_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
    single_months: int = 3,
) -> DataFrame:
    """Incrementally update the ``closed_months`` table through the report date.

    An empty table is first backfilled with all but the last ``single_months`` months in one batch.
    Each later month is committed separately, so a restart resumes after the last closed month.
    Finally, the latest month is closed again to pick up late-arriving corrections.
    """
    subscriptions = Inputs(spark, data_dir, verify=True)["subscriptions"]
    month_close = MonthClose(Warehouse(spark, output_dir))
    latest_month = last_completed_month(report_date)
    month_close.catch_up(subscriptions, last_day_of_month(latest_month - single_months))
    month_close.catch_up(subscriptions, report_date)
    month_close.close(subscriptions, last_day_of_month(latest_month))
    return month_close.rows()
