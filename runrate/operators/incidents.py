"""Systemic incident detection: days on which API errors affect far more accounts than usual."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    date_from_unix_date,
    row_number,
    unix_date,
    when,
)

from runrate.functions import daysets
from runrate.functions.columns import total
from runrate.functions.dates import explode_range
from runrate.functions.money import cents_or_zero, cents_to_dollars
from runrate.functions.revenue import MRR, is_active
from runrate.operators.frames import union_by_name
from runrate.sources.scratch import stage


@dataclass(frozen=True)
class AlarmRule:
    """Thresholds for raising an alarm on a day's API errors.

    The alarm fires when at least ``min_accounts`` accounts have errors and their share of the
    reporting accounts exceeds ``factor`` times the baseline. The baseline is the share over the
    preceding ``baseline_days``, at least ``min_baseline_days`` of which must have usage data.
    """

    min_accounts: int
    factor: float
    baseline_days: int
    min_baseline_days: int

    def fires(self) -> Column:
        """Return the alarm condition for a ``day`` and its ``reporting`` and ``failing`` counts."""
        # The window needs no partitioning: it runs over one row per date.
        baseline_window = Window.orderBy("day").rangeBetween(-self.baseline_days, -1)
        failing, reporting = (
            col(name).cast("decimal(18)") for name in ("failing", "reporting")
        )
        # Cross-multiply to compare the shares in exact arithmetic, so a tie never fires the alarm.
        factor = Fraction(str(self.factor))
        observed = failing * F.sum(reporting).over(baseline_window) * factor.denominator
        threshold = reporting * F.sum(failing).over(baseline_window) * factor.numerator
        has_baseline = count("*").over(baseline_window) >= self.min_baseline_days
        return (failing >= self.min_accounts) & has_baseline & (observed > threshold)


def incident_report(
    usage: DataFrame, subscriptions: DataFrame, tickets: DataFrame, rule: AlarmRule
) -> DataFrame:
    """Report the affected accounts, their MRR and bug tickets per run of consecutive alarm days.

    Usage is scanned once and shuffled as two day bitmasks per account and block of days.
    """
    day = unix_date("usage_date")
    usage_blocks = stage(
        usage.groupBy("account_id", daysets.block(day).alias("block")).agg(
            daysets.collect(day).alias("reported"),
            daysets.collect(when(col("api_error_flag"), day)).alias("failed"),
        )
    )
    incidents = stage(_detect_incidents(usage_blocks, rule))
    start = col("incident_start")
    end = col("incident_end")
    first_day = unix_date(start)
    last_day = unix_date(end)
    incident_blocks = incidents.select(
        start,
        end,
        explode_range(daysets.block(first_day), daysets.block(last_day)).alias("block"),
    )
    affected_accounts = stage(
        usage_blocks.join(
            broadcast(incident_blocks), "block"
        )  # At most one row per date.
        .filter(
            col("failed").bitwiseAND(daysets.between(first_day, last_day, "block")) != 0
        )
        .select(start, end, "account_id")
        .distinct()
    )
    affected_mrr = subscriptions.join(affected_accounts, "account_id").filter(
        is_active(start)
    )
    bugs = (
        tickets.filter(col("category") == "bug")
        .join(affected_accounts, "account_id")
        .filter(col("opened_date").between(start, end))
        .select(start, end, "ticket_id")
        .distinct()
    )
    return (
        union_by_name(
            incidents, affected_accounts, affected_mrr.select(start, end, MRR), bugs
        )
        .groupBy(start, end)
        .agg(
            F.max("peak_error_share").alias("peak_error_share"),
            count("account_id").alias("accounts_hit"),
            cents_to_dollars(total(cents_or_zero(MRR))).alias("mrr_hit"),
            count("ticket_id").alias("bug_tickets"),
        )
    )


def _detect_incidents(usage_blocks: DataFrame, rule: AlarmRule) -> DataFrame:
    day = col("day")
    first = daysets.block_start_day("block")
    last = daysets.last_day("block")
    return (
        usage_blocks.withColumn("day", explode_range(first, last))
        .filter(daysets.contains("reported", day))
        .groupBy(day)
        .agg(
            count("*").alias("reporting"),
            count_if(daysets.contains("failed", day)).alias("failing"),
        )
        .withColumn("alarms", rule.fires())
        .filter("alarms")
        .withColumn("run", day - row_number().over(Window.orderBy(day)))
        .groupBy("run")
        .agg(
            date_from_unix_date(F.min(day)).alias("incident_start"),
            date_from_unix_date(F.max(day)).alias("incident_end"),
            F.max(col("failing") / col("reporting")).alias("peak_error_share"),
        )
    )
