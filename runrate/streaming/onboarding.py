"""Streaming jobs for post-signup account activity: activation and lead alerts.

A late-arriving signup can move an account's window to any earlier time, so all earlier events must
be retained. The window never moves forward, so events after its current end are not logged, and an
account whose window has ended needs no further processing.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    datediff,
    explode,
    lower,
    when,
)

from runrate.functions.columns import fill_null
from runrate.functions.dates import (
    to_utc_date,
    add_days,
    truncate_to_month,
    start_of_day,
)
from runrate.operators import activation, leads
from runrate.operators.frames import join_skewed, union_by_name
from runrate.operators.signups import filter_events_by_name
from runrate.sources.scratch import stage
from runrate.sources.splits import Split
from runrate.sources.warehouse import Warehouse
from runrate.streaming.base import StreamJob
from runrate.vocabulary import ACCOUNT_ACTIONS, SIGNUP

_EVENT_COLUMNS = ["account_id", "event_timestamp", "event_name"]


class _SignupWindowJob(StreamJob):
    """Maintains at most one row per account, derived from the events in its signup window.

    Spark's state store tracks each account's first signup and emits it for the accounts in a batch.
    Candidate events are appended to ``<name>_log``, partitioned by event month, and the output is
    partitioned by signup month. A batch therefore reads only the months of the affected windows
    and rewrites only the cohorts in which a row changes, regardless of the size of the history.
    """

    #: The days from window start to window end, and the output column that holds the start.
    window_days: int
    signup_column: str

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        by_event_month = Split.by_month("event_month", "event_timestamp")
        self._log = warehouse.table(f"{self.name}_log", by_event_month)
        self._table = warehouse.table(
            self.name, Split.by_month("signup_month", self.signup_column)
        )

    @abstractmethod
    def relevant(self, events: DataFrame) -> DataFrame:
        """Filter to signups and qualifying events with a non-null account ID."""

    def condensed(self, events: DataFrame) -> DataFrame:
        """Drop redundant events from a batch without changing the result. A no-op by default."""
        return events

    @abstractmethod
    def derive(self, logged_events: DataFrame) -> DataFrame:
        """Compute the output rows from each account's first signup and subsequent events."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Union the relevant events with one state row for each account that has any."""
        events = self.relevant(stream_df)
        signup_ts = when(lower("event_name") == SIGNUP, col("event_timestamp"))
        accounts = events.groupBy("account_id").agg(
            F.min(signup_ts).alias("window_start"),
            collect_set(truncate_to_month(signup_ts)).alias("signup_months"),
        )
        return union_by_name(events, accounts)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Staging runs the stateful aggregation exactly once and enables AQE for the later steps.
        staged_df = stage(batch, self.warehouse.spark)
        event_ts = col("event_timestamp")
        window_end = add_days("window_start", self.window_days).alias("window_end")
        accounts = staged_df.filter(event_ts.isNull()).select(
            "account_id", "signup_months", "window_start", window_end
        )
        if self._log.awaits(batch_id):
            events = self.condensed(
                staged_df.filter(event_ts.isNotNull()).select(*_EVENT_COLUMNS)
            )
            is_candidate = fill_null(event_ts <= col("window_end"), True)
            candidates_df = events.join(accounts, "account_id").filter(is_candidate)
            self._log.append(
                candidates_df.select(*_EVENT_COLUMNS), batch_id, gather=True
            )
        if self._table.awaits(batch_id):
            new_by_account = self._log.read_last_write().groupBy("account_id")
            affected_df = accounts.join(
                new_by_account.agg(F.max(event_ts).alias("latest")), "account_id"
            )
            self._refresh(
                stage(affected_df.filter(col("latest") >= col("window_start"))),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self._table.read().drop(self._table.split.name)

    def _refresh(self, affected_df: DataFrame, batch_id: int) -> None:
        """Recompute the rows of accounts whose windows have moved or received new events."""
        # A window spans at most two calendar months, so its bounds identify all its partitions.
        window_bounds = explode(array("window_start", "window_end")).alias(
            "event_timestamp"
        )
        logged_events = self._log.read(
            self._log.split.values_in(affected_df.select(window_bounds))
        )
        account_ids = affected_df.select("account_id")
        new_df = self.derive(
            join_skewed(logged_events, account_ids, ["account_id"], "left_semi")
        )
        if not self._table.exists():
            self._table.replace(new_df, batch_id, gather=True)
            return
        # An account's existing row is in the partition for one of its signup months.
        split, new_df = self._table.split, stage(new_df)
        months = affected_df.select(explode("signup_months").alias(self.signup_column))
        existing_df = self._table.read(split.values_in(months)).select(*new_df.columns)
        old_df = existing_df.join(account_ids, "account_id", "left_semi")
        changed_months = split.values_in(
            new_df.subtract(old_df).union(old_df.subtract(new_df))
        )
        merged_df = existing_df.join(
            account_ids, "account_id", "left_anti"
        ).unionByName(new_df)
        in_changed_month = split.value.cast("string").isin(changed_months)
        self._table.replace_splits(
            merged_df.filter(in_changed_month), changed_months, batch_id, gather=True
        )


class LiveActivation(_SignupWindowJob):
    """Tracks each signed-up account's first core action and activation over seven calendar days."""

    name = "account_activation"
    window_days = activation.WINDOW_DAYS - 1
    signup_column = "signup_date"

    def relevant(self, events: DataFrame) -> DataFrame:
        """Filter by exact event name and truncate timestamps to midnight, as only dates matter."""
        matching_df = events.filter(col("event_name").isin(SIGNUP, *ACCOUNT_ACTIONS))
        day_start = start_of_day(to_utc_date("event_timestamp")).alias(
            "event_timestamp"
        )
        return matching_df.select("account_id", day_start, "event_name").dropna()

    def condensed(self, events: DataFrame) -> DataFrame:
        """Deduplicate by account, date and name, leaving few rows even for high-volume accounts."""
        return events.distinct()

    def derive(self, logged_events: DataFrame) -> DataFrame:
        event_date = to_utc_date("event_timestamp")
        is_signup = col("event_name") == SIGNUP
        signup_date = F.min(when(is_signup, event_date)).over(
            Window.partitionBy("account_id")
        )
        in_window = datediff(event_date, "signup_date").between(0, self.window_days)
        return (
            logged_events.distinct()
            .withColumn("signup_date", signup_date)
            .filter(col("signup_date").isNotNull())
            .groupBy("account_id", "signup_date")
            .agg(
                F.min(when(in_window & ~is_signup, event_date)).alias(
                    "first_activation_date"
                )
            )
            .withColumn("activated_7d_flag", col("first_activation_date").isNotNull())
        )


class LeadAlerts(_SignupWindowJob):
    """Tracks when and why accounts became product-qualified leads, deleting retracted alerts."""

    name = "lead_alerts"
    window_days = leads.WINDOW_DAYS
    signup_column = "first_signup_ts"

    def relevant(self, events: DataFrame) -> DataFrame:
        return (
            filter_events_by_name(events, "account_id", (SIGNUP, *leads.SIGNALS))
            .drop("name")
            .dropna()
        )

    def derive(self, logged_events: DataFrame) -> DataFrame:
        return leads.qualifications(logged_events)
