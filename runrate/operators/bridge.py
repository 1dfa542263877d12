"""Monthly ledger totals, and the revenue bridges and retention rates derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, try_divide, when

from runrate.functions.columns import ColumnOrName
from runrate.functions.dates import month_end, month_start
from runrate.functions.labels import band
from runrate.functions.money import (
    MONTHS_PER_YEAR,
    annual_dollars,
    cents_to_dollars,
    rounded_ratio,
)
from runrate.functions.revenue import movement_amounts

MOVEMENTS = ("new", "expansion", "contraction", "churned")
STEPS = ("starting", *MOVEMENTS, "ending")


def monthly_totals(ledger: DataFrame, *dimensions: ColumnOrName) -> DataFrame:
    """Aggregate a ledger by ``month`` and ``dimensions``. Spark prunes any unused columns.

    Amounts are in cents: the bridge's :data:`STEPS` and ``base``, the starting MRR of paying
    accounts. Counts are ``accounts`` (all in the ledger), ``active_accounts``, ``paying_accounts``
    and ``negative_accounts`` (at month end), and ``unreconciled_accounts`` (MRR change not
    explained by the movements). ``active_accounts`` is included only if the ledger has ``terms``.
    """
    previous = col("previous_cents")
    current = col("cents")
    active_accounts = count_if(col("terms") > 0).alias("active_accounts")
    return (
        ledger.withColumns(movement_amounts(previous, current))
        .groupBy("month", *dimensions)
        .agg(
            F.sum(previous).alias("starting"),
            *(F.sum(name).alias(name) for name in MOVEMENTS),
            F.sum(current).alias("ending"),
            F.sum(greatest(previous, lit(0))).alias("base"),
            count("*").alias("accounts"),
            *([active_accounts] if "terms" in ledger.columns else []),
            count_if(current > 0).alias("paying_accounts"),
            count_if(current < 0).alias("negative_accounts"),
            count_if(current - previous != net_new()).alias("unreconciled_accounts"),
        )
    )


def net_new() -> Column:
    """Return net new MRR from the four movements, in cents."""
    return col("new") + col("expansion") - lost()


def unexplained() -> Column:
    """Return the MRR change not explained by the movements, in cents."""
    return col("ending") - col("starting") - net_new()


def lost() -> Column:
    """Return contraction plus churn, in cents."""
    return col("contraction") + col("churned")


def gross_retained() -> Column:
    """Return the starting MRR of paying accounts minus contraction and churn, in cents."""
    return col("base") - lost()


def net_retained() -> Column:
    """Return gross retained MRR plus expansion, in cents."""
    return gross_retained() + col("expansion")


def retention_rates() -> list[Column]:
    """Return net and gross revenue retention as unrounded ratios ``nrr`` and ``grr``."""
    return [
        try_divide(net_retained(), "base").alias("nrr"),
        try_divide(gross_retained(), "base").alias("grr"),
    ]


def nrr_percent() -> Column:
    """Compute NRR from totals alone: ending minus new MRR, as a percentage of starting MRR."""
    return rounded_ratio(col("ending") - col("new"), "starting", 2, percent=True)


def arr_steps(steps: Sequence[str] = STEPS) -> list[Column]:
    """Return the bridge steps in dollars per year, aliased as ``<step>_arr``."""
    return [annual_dollars(step).alias(f"{step}_arr") for step in steps]


def mrr_steps() -> list[Column]:
    """Return the bridge steps in dollars per month, aliased as ``<step>_mrr``."""
    return [cents_to_dollars(step).alias(f"{step}_mrr") for step in STEPS]


def arr_bridge(totals: DataFrame) -> DataFrame:
    """Build the ARR bridge, including net new ARR and the reconciliation difference."""
    return totals.select(
        month_end(),
        *arr_steps(),
        annual_dollars(net_new()).alias("net_new_arr"),
        annual_dollars(unexplained()).alias("recon_diff"),
    )


def annualised_movements(totals: DataFrame) -> DataFrame:
    """Return ARR movements and ending ARR for each month with active accounts."""
    active_months = totals.filter(col("active_accounts") > 0)
    return active_months.select(month_start(), *arr_steps((*MOVEMENTS, "ending")))


def monthly_nrr(totals: DataFrame) -> DataFrame:
    """Return monthly net revenue retention as a percentage, or null if starting MRR is zero."""
    return totals.select(month_end(), nrr_percent().alias("current_month_nrr"))


def nrr_waterfall(totals: DataFrame) -> DataFrame:
    """Return the net revenue retention ratio and its components for existing paying accounts."""
    return totals.filter((col("base") > 0) & (col("active_accounts") > 0)).select(
        month_start(),
        cents_to_dollars("base").alias("starting_mrr"),
        cents_to_dollars("expansion").alias("expansion_revenue"),
        cents_to_dollars("contraction").alias("contraction_revenue"),
        cents_to_dollars("churned").alias("churned_revenue"),
        rounded_ratio(net_retained(), "base", 4).alias("nrr"),
    )


def board_summary(totals: DataFrame) -> DataFrame:
    """Build the MRR bridge with paying accounts, net new ARR, NRR and GRR."""
    return totals.select(
        month_end(),
        "paying_accounts",
        *mrr_steps(),
        annual_dollars(net_new()).alias("net_new_arr"),
        *retention_rates(),
    )


def contract_value_bands(ledger: DataFrame, edges_usd: Sequence[float]) -> DataFrame:
    """Build the MRR bridge per annual contract value (ACV) band.

    ``acv_band`` is the number of edges at or below the ACV. An account whose MRR drops to zero
    stays in its previous band, so the churn is attributed to that band.
    """
    current = col("cents")
    acv_cents = (
        when(current == 0, col("previous_cents")).otherwise(current) * MONTHS_PER_YEAR
    )
    acv_band = band(acv_cents, [round(edge * 100) for edge in edges_usd]).alias(
        "acv_band"
    )
    totals = monthly_totals(ledger, acv_band)
    return totals.select(month_end(), "acv_band", "accounts", *mrr_steps())
