"""Account-level month-over-month MRR movements, derived from a ledger."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    row_number,
    try_divide,
    when,
)

from runrate.functions.columns import fill_null, total
from runrate.functions.dates import (
    explode_range,
    month_end,
    month_number,
    to_month_number,
    month_start,
)
from runrate.functions.money import cents, cents_to_dollars
from runrate.functions.revenue import movement_amounts, movement_type
from runrate.operators.ledger import account_spells, calendar_ledger, paying_spells
from runrate.operators.terms import with_active_month_range
from runrate.vocabulary import NO_PLAN


def account_movements(ledger: DataFrame) -> DataFrame:
    """Return the movement type and amounts for each account-month of a plan ledger."""
    previous = col("previous_cents")
    current = col("cents")
    amounts = movement_amounts(previous, current)
    amounts["flat"] = when((current > 0) & (current == previous), current).otherwise(0)
    return ledger.select(
        month_end(),
        "account_id",
        "plan_id",
        movement_type(previous, current).alias("movement_type"),
        cents_to_dollars(previous).alias("previous_month_mrr"),
        cents_to_dollars(current).alias("current_month_mrr"),
        *(
            cents_to_dollars(amounts[name]).alias(f"{name}_mrr")
            for name in ("new", "churned", "expansion", "contraction", "flat")
        ),
    )


def ledger_amounts(movements: DataFrame) -> DataFrame:
    """Reconstruct ledger months and amounts from stored :func:`account_movements` output."""
    return movements.select(
        month_number("month_end_date").alias("month"),
        cents("previous_month_mrr").alias("previous_cents"),
        cents("current_month_mrr").alias("cents"),
    )


def calendar_movements(
    subscriptions: DataFrame, calendar: DataFrame, end_date: date
) -> DataFrame:
    """Compute account movements from the calendar ledger for months with an active subscription."""
    active_months = (
        with_active_month_range(
            subscriptions, to_month_number(end_date), cancel_day_counts=True
        )
        .select(explode_range().alias("month"))
        .distinct()
    )
    ledger = calendar_ledger(subscriptions, calendar, end_date)
    previous = col("previous_cents")
    current = col("cents")
    amounts = movement_amounts(previous, current)
    # Safe to broadcast: one row per month.
    return ledger.join(broadcast(active_months), "month", "left_semi").select(
        month_start(),
        "account_id",
        cents_to_dollars(previous).alias("previous_monthly_revenue"),
        cents_to_dollars(current).alias("current_monthly_revenue"),
        *(
            cents_to_dollars(amount).alias(f"{name}_revenue")
            for name, amount in amounts.items()
        ),
    )


def totals_by_movement(ledger: DataFrame) -> DataFrame:
    """Aggregate account counts and MRR by month and movement type.

    ``share_of_starting_accounts`` divides the count by the number of paying accounts in the
    previous month; on the churn row it is the logo churn rate.
    """
    previous = col("previous_cents")
    current = col("cents")
    totals = ledger.groupBy(
        "month", movement_type(previous, current).alias("movement_type")
    ).agg(
        count("*").alias("accounts"),
        count_if(previous > 0).alias("starting_accounts"),
        F.sum(previous).alias("previous_cents"),
        F.sum(current).alias("cents"),
    )
    starting_accounts = F.sum("starting_accounts").over(Window.partitionBy("month"))
    return totals.select(
        month_end(),
        "movement_type",
        "accounts",
        cents_to_dollars(previous).alias("previous_mrr"),
        cents_to_dollars(current).alias("current_mrr"),
        cents_to_dollars(current - previous).alias("change_mrr"),
        try_divide("accounts", starting_accounts).alias("share_of_starting_accounts"),
    )


def plan_flows(ledger: DataFrame) -> DataFrame:
    """Aggregate a plan ledger's account counts and MRR by month and primary plan transition."""
    flows = ledger.groupBy(
        "month",
        fill_null("previous_plan", NO_PLAN).alias("from_plan"),
        fill_null("current_plan", NO_PLAN).alias("to_plan"),
    ).agg(
        count("*").alias("accounts"),
        cents_to_dollars(F.sum("previous_cents")).alias("previous_mrr"),
        cents_to_dollars(F.sum("cents")).alias("current_mrr"),
    )
    return flows.select(month_end(), "*").drop("month")


def new_and_returning(subscriptions: DataFrame, end_date: date) -> DataFrame:
    """Split each month's new MRR between first-time and reactivated accounts.

    Account movements compare only adjacent months, so they classify both groups as new.
    """
    is_returning = col("first") > col("entry")
    conditions = {"first_time": ~is_returning, "returning": is_returning}
    return (
        paying_spells(subscriptions, end_date)
        .filter(col("previous_cents") == 0)
        .groupBy(month_end("first"))
        .agg(
            *(
                count_if(cond).alias(f"{name}_accounts")
                for name, cond in conditions.items()
            ),
            *(
                cents_to_dollars(total(when(cond, col("cents")))).alias(f"{name}_mrr")
                for name, cond in conditions.items()
            ),
        )
    )


def top_movers(subscriptions: DataFrame, end_date: date, top_n: int) -> DataFrame:
    """Return each month's ``top_n`` accounts by MRR gain and ``top_n`` accounts by MRR loss.

    MRR only changes at the start of an interval, so intervals are not exploded into months. Spark
    applies the rank limit within each task before the shuffle, avoiding a full sort of any month.
    """
    change = col("cents") - col("previous_cents")
    rank_window = Window.partitionBy("first", "direction").orderBy(
        desc("size"), "account_id"
    )
    return (
        account_spells(subscriptions, end_date)
        .filter(change != 0)
        .withColumn("direction", when(change > 0, "gain").otherwise("loss"))
        .withColumn("size", F.abs(change))
        .withColumn("mover_rank", row_number().over(rank_window))
        .filter(col("mover_rank") <= top_n)
        .select(
            month_end("first"),
            "direction",
            "mover_rank",
            "account_id",
            cents_to_dollars("previous_cents").alias("previous_mrr"),
            cents_to_dollars("cents").alias("current_mrr"),
            cents_to_dollars(change).alias("change_mrr"),
        )
    )
