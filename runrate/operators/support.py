"""Support ticket keys, resolution time, CSAT, and retention by support experience."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    least,
    lit,
    percentile,
    pmod,
    try_divide,
    when,
)

from runrate.functions.columns import allowed_or_default, total
from runrate.functions.dates import (
    explode_range,
    truncate_to_month,
    month_end,
    month_number,
)
from runrate.functions.money import cents_to_dollars
from runrate.operators.keys import with_sequence_key
from runrate.operators.ledger import lagged_spells
from runrate.vocabulary import OTHER, TICKET_CATEGORIES

CSAT_COLUMN = "csat_score_1_5"
RESOLUTION_TARGET_DAYS = 14

_MONTHS_PER_QUARTER = 3


def score_in_range() -> Column:
    """Return whether a ticket's CSAT score is between 1 and 5, or null if it has no score."""
    return col(CSAT_COLUMN).between(1, 5)


def keyed_tickets(tickets: DataFrame) -> DataFrame:
    """Add a gapless surrogate ``ticket_key`` and null out the CSAT score of unresolved tickets."""
    cleaned = tickets.withColumn(
        CSAT_COLUMN, when(col("resolved_date").isNotNull(), col(CSAT_COLUMN))
    )
    sort_columns = (
        "account_id",
        "opened_date",
        "ticket_id",
        "resolved_date",
        CSAT_COLUMN,
        "category",
    )
    return with_sequence_key(cleaned, "ticket_key", sort_columns, prefix="T", digits=7)


def summarise_ticket_resolution(tickets: DataFrame) -> DataFrame:
    """Aggregate ticket volume, resolution time and CSAT by month opened and category.

    The median is exact. It is computed from ticket counts per duration, and the number of distinct
    durations is bounded by the number of days in the history.
    """
    duration = datediff("resolved_date", "opened_date")
    days = col("days")
    ticket_count = col("tickets")
    valid_score = when(days.isNotNull() & score_in_range(), col(CSAT_COLUMN))
    counts_by_duration = (
        tickets.withColumn("days", when(duration >= 0, duration))
        .groupBy(
            truncate_to_month("opened_date").alias("opened_month"),
            allowed_or_default("category", TICKET_CATEGORIES, OTHER).alias("category"),
            "days",
        )
        .agg(
            count("*").alias("tickets"),
            count(valid_score).alias("scored"),
            F.sum(valid_score).alias("points"),
        )
    )
    return counts_by_duration.groupBy("opened_month", "category").agg(
        F.sum(ticket_count).alias("opened_tickets"),
        total(when(days.isNotNull(), ticket_count)).alias("resolved_tickets"),
        total(when(days <= RESOLUTION_TARGET_DAYS, ticket_count)).alias(
            "resolved_within_14d"
        ),
        percentile(days, 0.5, ticket_count).alias("median_days"),
        try_divide(F.sum("points"), F.sum("scored")).alias("avg_csat"),
    )


def compute_retention_by_support_experience(
    subscriptions: DataFrame, tickets: DataFrame, end_date: date
) -> DataFrame:
    """Compute next-quarter retention of accounts paying at quarter end, by support experience.

    ``experience`` is the first match for the quarter: no tickets, unhappy (low CSAT on a resolved
    ticket), slow (resolution target missed), or fine. It uses only data known at the quarter end.
    """
    starting_cents = col("then")
    ending_cents = col("now")
    month = col("month")
    account_quarters = (
        lagged_spells(subscriptions, end_date, _MONTHS_PER_QUARTER)
        .withColumn(
            "month",
            explode_range(
                col("first") - _MONTHS_PER_QUARTER, col("last") - _MONTHS_PER_QUARTER
            ),
        )
        .filter(month == _quarter_end(month))
    )
    experience = (
        when(col("tickets").isNull(), "no_tickets")
        .when(col("unhappy"), "unhappy")
        .when(col("slow"), "slow")
        .otherwise("fine")
    )
    accounts = count("*")
    churned = count_if(ending_cents == 0)
    expanded = count_if(ending_cents > starting_cents)
    return (
        account_quarters.join(
            _aggregate_tickets_by_quarter(tickets), ["account_id", "month"], "left"
        )
        .groupBy(month_end().alias("quarter_end_date"), experience.alias("experience"))
        .agg(
            accounts.alias("accounts"),
            total("tickets").alias("ticket_count"),
            churned.alias("churned_accounts"),
            expanded.alias("expanded_accounts"),
            cents_to_dollars(F.sum(starting_cents)).alias("starting_mrr"),
            cents_to_dollars(F.sum(ending_cents)).alias("ending_mrr"),
            (churned / accounts).alias("churn_rate"),
            (expanded / accounts).alias("expansion_rate"),
            (F.sum(ending_cents) / F.sum(starting_cents)).alias("nrr"),
        )
    )


def _aggregate_tickets_by_quarter(tickets: DataFrame) -> DataFrame:
    """Deduplicate tickets and aggregate by account and quarter, keyed by its last ``month``."""
    resolved_date = col("resolved_date")
    days_open = datediff(least(resolved_date, month_end()), "opened_date")
    return (
        tickets.groupBy("account_id", "ticket_id")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("opened_date", "resolved_date", CSAT_COLUMN)
            )
        )
        .withColumn("month", _quarter_end(month_number("opened_date")))
        .groupBy("account_id", "month")
        .agg(
            count("*").alias("tickets"),
            bool_or((resolved_date <= month_end()) & col(CSAT_COLUMN).isin(1, 2)).alias(
                "unhappy"
            ),
            bool_or(days_open > RESOLUTION_TARGET_DAYS).alias("slow"),
        )
    )


def _quarter_end(month: Column) -> Column:
    return month - pmod(month, lit(_MONTHS_PER_QUARTER)) + _MONTHS_PER_QUARTER - 1
