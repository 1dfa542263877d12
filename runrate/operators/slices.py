"""Revenue by plan, segment and region."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    grouping,
    least,
    lit,
    try_divide,
    when,
)

from runrate.functions.columns import explode_rows, fill_null, sum_columns, total
from runrate.functions.dates import explode_range, last_completed_month, month_end
from runrate.functions.money import cents_or_zero, cents_to_dollars
from runrate.functions.revenue import MRR, is_active
from runrate.operators import bridge
from runrate.operators.ledger import account_spells
from runrate.operators.terms import with_active_month_range
from runrate.vocabulary import ALL, FREE_PLAN, UNKNOWN

PROFILE_COLUMNS = ("segment", "region")
SLICE_DIMENSIONS = ("plan_id", *PROFILE_COLUMNS)


def account_profiles(accounts: DataFrame) -> DataFrame:
    """Deduplicate accounts, taking the minimum ``segment`` and minimum ``region`` for each.

    Joining to this instead of the raw dimension prevents duplicate rows from inflating revenue.
    """
    return accounts.groupBy("account_id").agg(
        *(F.min(name).alias(name) for name in PROFILE_COLUMNS)
    )


def with_profile(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add segment and region, defaulting to 'unknown'. Assumes ``df`` is not skewed by account."""
    enriched = df.join(account_profiles(accounts), "account_id", "left")
    return enriched.fillna(UNKNOWN, list(PROFILE_COLUMNS))


def explode_slices(
    dimensions: Sequence[str] = SLICE_DIMENSIONS, *, company: bool = False
) -> Column:
    """Return a generator column that unpivots dimensions to ``slice_name`` and ``slice_value``."""
    values = {name: col(name) for name in dimensions}
    if company:
        values["company"] = lit(ALL)
    return explode_rows(
        {"slice_name": lit(name), "slice_value": value}
        for name, value in values.items()
    )


def plan_mix(subscriptions: DataFrame, plans: DataFrame, end_date: date) -> DataFrame:
    """Compute month-end MRR by plan name for plans in the price list.

    A plan reports 0 in the month its last subscription ends.
    """
    last_month = last_completed_month(end_date)
    month_after = least(col("last") + 1, lit(last_month))
    return (
        with_active_month_range(subscriptions, last_month)
        .filter(col("first") <= col("last"))
        .groupBy("plan_id", "first", "last")
        .agg(*sum_columns("cents"))
        .join(plans, "plan_id")
        .withColumn("month", explode_range("first", month_after))
        .groupBy("month", "plan_name")
        .agg(total(when(col("month") <= col("last"), col("cents"))).alias("cents"))
        .select(month_end(), "plan_name", cents_to_dollars("cents").alias("total_mrr"))
    )


def compute_plan_shares(subscriptions: DataFrame, end_date: date) -> DataFrame:
    """Compute each plan's account count, MRR and share of company MRR at each month end."""
    plan_totals = (
        account_spells(subscriptions, end_date, ["account_id", "plan_id"])
        .filter(col("terms") > 0)
        .withColumn("month", explode_range())
        .groupBy("month", "plan_id")
        .agg(count("*").alias("accounts"), *sum_columns("cents"))
        .withColumn("company", F.sum("cents").over(Window.partitionBy("month")))
    )
    return plan_totals.select(
        month_end(),
        "plan_id",
        "accounts",
        cents_to_dollars("cents").alias("plan_mrr"),
        cents_to_dollars("company").alias("company_mrr"),
        try_divide("cents", "company").alias("mrr_share"),
    )


def compute_plan_mix_as_of(
    subscriptions: DataFrame, plans: DataFrame, accounts: DataFrame, as_of_date: date
) -> DataFrame:
    """Compute MRR and shares per paid plan as of a date, company-wide and by segment and region.

    Plans missing from the price list are grouped as 'unknown'.
    """
    known_plans = broadcast(plans.select("plan_id", col("plan_id").alias("listed")))
    account_plan_mrr = (
        subscriptions.filter(is_active(as_of_date) & (col("plan_id") != FREE_PLAN))
        .join(known_plans, "plan_id", "left")
        .groupBy("account_id", fill_null("listed", UNKNOWN).alias("plan_id"))
        .agg(F.sum(cents_or_zero(MRR)).alias("cents"))
    )
    slice_totals = (
        with_profile(account_plan_mrr, accounts)
        .select("*", explode_slices(PROFILE_COLUMNS, company=True))
        .groupBy("slice_name", "slice_value", "plan_id")
        .agg(count("*").alias("accounts"), *sum_columns("cents"))
    )
    company_cents = F.sum("cents").over(Window.partitionBy("slice_name"))
    slice_cents = F.sum("cents").over(Window.partitionBy("slice_name", "slice_value"))
    return slice_totals.select(
        lit(as_of_date).alias("as_of_date"),
        "slice_name",
        "slice_value",
        "plan_id",
        "accounts",
        cents_to_dollars("cents").alias("plan_mrr"),
        cents_to_dollars(slice_cents).alias("slice_mrr"),
        cents_to_dollars(company_cents).alias("company_mrr"),
        try_divide("cents", slice_cents).alias("plan_share"),
        try_divide(slice_cents, company_cents).alias("slice_share"),
    )


def build_mrr_cube(
    subscriptions: DataFrame, accounts: DataFrame, end_date: date
) -> DataFrame:
    """Build a cube of month-end account counts and MRR over plan, segment and region.

    A rolled-up dimension shows 'all' and sets a bit in ``slice_level``: 4 for plan, 2 for segment
    and 1 for region. An account has one segment and region but may have several plans, so its
    intervals are computed both per plan and across all plans. This makes account counts additive
    and avoids a distinct count.
    """
    plan_levels = explode_rows(
        [
            {"plan_level": lit(0), "plan": col("plan_id")},
            {"plan_level": lit(4), "plan": lit(ALL)},
        ]
    )
    exploded = subscriptions.select("*", plan_levels)
    intervals = account_spells(exploded, end_date, ["account_id", "plan_level", "plan"])
    base_keys = ["month", "plan_level", "plan"]
    base_totals = (
        with_profile(intervals.filter(col("terms") > 0), accounts)
        .withColumn("month", explode_range())
        .groupBy(*base_keys, *PROFILE_COLUMNS)
        .agg(count("*").alias("accounts"), *sum_columns("cents"))
    )
    grouping_sets = [
        [*base_keys, *dims] for dims in (PROFILE_COLUMNS, ["segment"], ["region"], [])
    ]
    profile_level = 2 * grouping("segment") + grouping("region")
    cube = base_totals.groupingSets(grouping_sets, *base_keys, *PROFILE_COLUMNS).agg(
        profile_level.alias("profile_level"), *sum_columns("accounts", "cents")
    )
    return cube.select(
        month_end(),
        (col("plan_level") + col("profile_level")).alias("slice_level"),
        col("plan").alias("plan_id"),
        *(fill_null(name, ALL).alias(name) for name in PROFILE_COLUMNS),
        "accounts",
        cents_to_dollars("cents").alias("total_mrr"),
    )


def compute_arr_bridge_by_slice(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the ARR bridge from a plan ledger by primary plan, segment and region."""
    totals = bridge.monthly_totals(with_profile(ledger, accounts), *SLICE_DIMENSIONS)
    return totals.select(month_end(), *SLICE_DIMENSIONS, *bridge.arr_steps())


def compute_retention_by_slice(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute net and gross retention from a plan ledger, company-wide and by each dimension."""
    starting_accounts = with_profile(ledger.filter(col("previous_cents") > 0), accounts)
    totals = (
        bridge.monthly_totals(starting_accounts, *SLICE_DIMENSIONS)
        .select("*", explode_slices(company=True))
        .groupBy("month", "slice_name", "slice_value")
        .agg(*sum_columns("base", "expansion", "contraction", "churned"))
    )
    return totals.select(
        month_end(),
        "slice_name",
        "slice_value",
        cents_to_dollars("base").alias("starting_mrr"),
        cents_to_dollars("expansion").alias("expansion_mrr"),
        cents_to_dollars(bridge.lost()).alias("lost_mrr"),
        *bridge.retention_rates(),
    )
