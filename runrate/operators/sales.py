"""Sales opportunities: deduplication, conversion metrics and open pipeline."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    datediff,
    least,
    lit,
    struct,
    trunc,
    try_divide,
    when,
)

from runrate.functions.columns import fill_null, total
from runrate.functions.dates import (
    explode_range,
    last_completed_month,
    month_end,
    month_number,
)
from runrate.functions.money import cents_or_zero, cents_to_dollars
from runrate.vocabulary import CLOSED_STAGES, LOST, OPEN_STAGES, UNKNOWN, WON

# Stages ordered from least to most advanced. Unrecognised stages rank lowest.
STAGE_ORDER = (*OPEN_STAGES, LOST, WON)


def is_closed() -> Column:
    """Return whether an opportunity is won or lost; false for a null stage."""
    return fill_null(col("stage").isin(*CLOSED_STAGES), False)


def deduplicate_opportunities(opportunities: DataFrame) -> DataFrame:
    """Keep the row with the most advanced stage for each opportunity.

    The close date is set to null unless the opportunity is won or lost. The remaining columns
    break ties, so the result is deterministic regardless of row order.
    """
    stage_rank = fill_null(array_position(lit(list(STAGE_ORDER)), col("stage")), 0)
    tie_breakers = (
        "closed_date",
        "created_date",
        "amount_usd",
        "account_id",
        "source",
        "stage",
    )
    return (
        opportunities.withColumn("closed_date", when(is_closed(), col("closed_date")))
        .groupBy("opportunity_id")
        .agg(F.max(struct(stage_rank.alias("progress"), *tie_breakers)).alias("best"))
        .select("opportunity_id", "best.*")
        .select(*opportunities.columns)
    )


def compute_conversion_metrics(opportunities: DataFrame) -> DataFrame:
    """Compute win rate, won value and average days to win by creation quarter and source."""
    is_won = col("stage") == WON
    days_to_close = datediff("closed_date", "created_date")
    return opportunities.groupBy(
        trunc("created_date", "quarter").alias("created_quarter"),
        fill_null("source", UNKNOWN).alias("source"),
    ).agg(
        count("*").alias("deals"),
        count_if(is_won).alias("won_deals"),
        count_if(col("stage") == LOST).alias("lost_deals"),
        try_divide(count_if(is_won), count_if(is_closed())).alias("win_rate"),
        cents_to_dollars(total(when(is_won, cents_or_zero("amount_usd")))).alias(
            "won_usd"
        ),
        avg(when(is_won & (days_to_close >= 0), days_to_close)).alias(
            "avg_days_to_win"
        ),
    )


def summarise_open_pipeline(
    opportunities: DataFrame, end_date: date, stale_after_days: int
) -> DataFrame:
    """Summarise the count, value and age of open opportunities by month end and source.

    Won or lost opportunities with no close date are excluded, as their open period is unknown.
    """
    closed_month = when(is_closed(), month_number("closed_date"))
    last_open_month = least(closed_month - 1, lit(last_completed_month(end_date)))
    return (
        opportunities.filter(~is_closed() | col("closed_date").isNotNull())
        .withColumn("cents", cents_or_zero("amount_usd"))
        .withColumn(
            "month", explode_range(month_number("created_date"), last_open_month)
        )
        .withColumn("age", datediff(month_end(), "created_date"))
        .groupBy(month_end(), fill_null("source", UNKNOWN).alias("source"))
        .agg(
            count("*").alias("open_deals"),
            cents_to_dollars(F.sum("cents")).alias("open_usd"),
            avg("age").alias("avg_age_days"),
            count_if(col("age") > stale_after_days).alias("stale_deals"),
        )
    )
