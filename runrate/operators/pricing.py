"""List-price MRR from committed seats and usage units."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, count, initcap, when

from runrate.functions.columns import sum_columns
from runrate.functions.money import cents, cents_to_dollars, total_price_cents
from runrate.functions.revenue import MRR, is_active
from runrate.operators.frames import literal_table
from runrate.vocabulary import FREE_PLAN, SEAT_PLANS, USAGE_PLAN


@dataclass(frozen=True)
class PlanPrice:
    """A plan's price in dollars per seat per month ('seat') or per committed unit ('usage')."""

    plan_id: str
    pricing_model: str
    price: float


# The standard price list.
STANDARD_CATALOGUE = (
    PlanPrice("free", "seat", 0.00),
    PlanPrice("team", "seat", 20.00),
    PlanPrice("pro", "seat", 50.00),
    PlanPrice("usage", "usage", 0.02),
)


def price_list(spark: SparkSession, catalogue: Sequence[PlanPrice]) -> DataFrame:
    """Convert a catalogue to the ``dim_plan`` schema, deriving plan names from plan IDs."""
    is_usage_based = col("pricing_model") == "usage"
    price = col("price").cast("double")
    return literal_table(spark, map(asdict, catalogue)).select(
        "plan_id",
        initcap("plan_id").alias("plan_name"),
        "pricing_model",
        when(is_usage_based, 0.0).otherwise(price).alias("list_price_month"),
        when(is_usage_based, price).alias("unit_rate_usd"),
    )


def with_list_price(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Add the list price as ``list_cents`` and null out commitments the plan does not bill for.

    The free plan costs 0. An unrecognised plan, missing quantity or missing price yields null.
    """
    plan = col("plan_id")
    commitments = {
        "seats_committed": when(plan.isin(*SEAT_PLANS), col("seats_committed")),
        "monthly_commit_units": when(plan == USAGE_PLAN, col("monthly_commit_units")),
    }
    list_cents = coalesce(
        total_price_cents("seats_committed", "list_price_month"),
        total_price_cents("monthly_commit_units", "unit_rate_usd"),
        when(plan == FREE_PLAN, 0),
    )
    # Safe to broadcast: the price list has one row per plan and does not grow with data volume.
    priced = subscriptions.withColumns(commitments).join(
        broadcast(plans), "plan_id", "left"
    )
    return priced.select(*subscriptions.columns, list_cents.alias("list_cents"))


def apply_list_prices(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Recalculate each subscription's MRR from the price list."""
    priced = with_list_price(subscriptions, plans)
    return priced.withColumn(MRR, cents_to_dollars("list_cents")).drop("list_cents")


def compare_catalogue_mrr(
    subscriptions: DataFrame, catalogue: Sequence[PlanPrice], as_of_date: date
) -> DataFrame:
    """Compare contracted and catalogue-price MRR for each catalogue plan as of a date."""
    active_totals = (
        subscriptions.filter(is_active(as_of_date))
        .withColumn("stored", cents(MRR))
        .groupBy("plan_id")
        .agg(
            count("*").alias("active_rows"),
            *sum_columns("seats_committed", "monthly_commit_units", "stored"),
        )
    )
    prices = literal_table(subscriptions.sparkSession, map(asdict, catalogue))
    is_usage_based = col("pricing_model") == "usage"
    quantity = when(is_usage_based, col("monthly_commit_units")).otherwise(
        col("seats_committed")
    )
    list_cents = total_price_cents(quantity, "price")
    return (
        prices.join(active_totals, "plan_id", "left")
        .fillna(0)
        .select(
            "plan_id",
            "pricing_model",
            col("price").cast("double"),
            "active_rows",
            quantity.alias("quantity"),
            cents_to_dollars("stored").alias("stored_mrr"),
            cents_to_dollars(list_cents).alias("catalog_mrr"),
            cents_to_dollars(list_cents - col("stored")).alias("change_mrr"),
        )
    )
