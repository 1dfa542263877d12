"""Data quality checks on computed metrics: snapshots, bridge, retention, slices and activation."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    grouping,
    lit,
    unix_date,
    when,
)

from runrate.functions.columns import explode_rows, fill_null, sum_columns, total
from runrate.functions.dates import explode_range, last_completed_month, month_end
from runrate.functions.money import (
    MONTHS_PER_YEAR,
    annual_dollars,
    cents,
    cents_or_zero,
    cents_to_dollars,
    rounded_ratio,
)
from runrate.operators import bridge
from runrate.operators.calendar import month_spine, join_to_spine
from runrate.operators.frames import join_skewed, union_by_name
from runrate.operators.intervals import sum_overlapping_intervals
from runrate.operators.ledger import account_ledger
from runrate.operators.slices import SLICE_DIMENSIONS, explode_slices, with_profile
from runrate.operators.table_checks import unpivot_check_counts
from runrate.operators.terms import (
    OPEN_END,
    with_active_date_range,
    with_active_month_range,
)
from runrate.vocabulary import REGIONS, SEGMENTS

_AMOUNT = "monthly_recurring_revenue"
_FINDINGS = ("checked", "negative_mrr", "active_rule")


def plan_reconciliation(snapshot: DataFrame) -> DataFrame:
    """Return the company total, the sum of the plan totals and their difference for each month end
    in a snapshot, sorted by date. The two totals are aggregated independently in one pass.
    """
    return _reconcile_totals(snapshot).orderBy("month_end_date")


def monthly_findings(snapshot: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Validate a month-end snapshot in one pass, returning its reconciliation and three row counts.

    The counts are rows ``checked``, rows with ``negative_mrr`` and ``active_rule`` violations:
    rows with no active subscription for their account and plan at their month end.
    """
    join_keys = ["account_id", "plan_id"]
    # Spells are disjoint, so a snapshot row matches at most one even if subscriptions overlap.
    spells = sum_overlapping_intervals(
        with_active_date_range(subscriptions), join_keys, ["terms"], OPEN_END
    )
    active_spells = spells.filter(col("terms") > 0).select(*join_keys, "first", "last")
    in_spell = unix_date("month_end_date").between(col("first"), col("last"))
    snapshot_rows = snapshot.select(*join_keys, "month_end_date", _AMOUNT)
    joined = join_skewed(snapshot_rows, active_spells, join_keys, "left", in_spell)
    conditions = (lit(True), col(_AMOUNT) < 0, col("first").isNull())
    flags = {name: flag.cast("int") for name, flag in zip(_FINDINGS, conditions)}
    return _reconcile_totals(joined.withColumns(flags), *_FINDINGS)


def snapshot_assertions(findings: DataFrame) -> DataFrame:
    """Aggregate :func:`monthly_findings` into one row per check, each reported independently.

    ``plan_vs_company`` counts the month ends that do not reconcile, and the other two count rows.
    """
    counts = {name: (total("checked"), total(name)) for name in _FINDINGS[1:]}
    counts["plan_vs_company"] = count("*"), count_if(col("difference_mrr") != 0)
    return findings.select(
        explode_rows(
            {"check_name": lit(name), "checked": checked, "violations": violations}
            for name, (checked, violations) in counts.items()
        )
    )


def _reconcile_totals(snapshot: DataFrame, *count_cols: str) -> DataFrame:
    plan_keys = ["month_end_date", "plan_id"]
    is_company = col("is_company")
    totals = (
        snapshot.withColumn("cents", cents_or_zero(_AMOUNT))
        .groupingSets([plan_keys, ["month_end_date"]], *plan_keys)
        .agg(
            (grouping("plan_id") == 1).alias("is_company"),
            *sum_columns("cents", *count_cols),
        )
    )
    company_mrr, plan_mrr = (
        total(when(cond, col("cents"))) for cond in (is_company, ~is_company)
    )
    return totals.groupBy("month_end_date").agg(
        cents_to_dollars(company_mrr).alias("company_total_mrr"),
        cents_to_dollars(plan_mrr).alias("plan_total_mrr"),
        cents_to_dollars(company_mrr - plan_mrr).alias("difference_mrr"),
        *(total(when(is_company, col(name))).alias(name) for name in count_cols),
    )


def bridge_guardrails(totals: DataFrame) -> DataFrame:
    """Check that each month of gap-filled totals has data, reconciles and has no negative MRR."""
    is_missing = col("accounts") == 0
    is_valid = (col("unreconciled_accounts") == 0) & (col("negative_accounts") == 0)
    return totals.select(
        month_end(),
        col("accounts").alias("accounts_checked"),
        is_missing.alias("month_missing"),
        "unreconciled_accounts",
        annual_dollars(bridge.unexplained()).alias("recon_diff_arr"),
        "negative_accounts",
        (~is_missing & is_valid).alias("passed"),
    )


def nrr_guardrails(
    totals: DataFrame, lowest_percent: float, highest_percent: float
) -> DataFrame:
    """Check that NRR computed from totals is within bounds and matches NRR from its components."""
    totals_nrr = col("nrr_totals_pct")
    components_nrr = col("nrr_components_pct")
    rates = totals.filter(col("base") > 0).select(
        month_end(),
        bridge.nrr_percent().alias("nrr_totals_pct"),
        rounded_ratio(bridge.net_retained(), "base", 2, percent=True).alias(
            "nrr_components_pct"
        ),
    )
    return rates.withColumns(
        {
            "formulas_agree": fill_null(totals_nrr == components_nrr, False),
            "within_bounds": fill_null(
                totals_nrr.between(lowest_percent, highest_percent), False
            ),
        }
    )


def slice_totals(
    subscriptions: DataFrame, plans: DataFrame, accounts: DataFrame, end_date: date
) -> DataFrame:
    """Check that MRR across each dimension's valid values sums to company MRR per month end."""
    terms = (
        with_active_month_range(subscriptions, last_completed_month(end_date))
        .groupBy("account_id", "plan_id", "first", "last")
        .agg(*sum_columns("cents"))
    )
    valid_dimensions = {
        "plan_id": when(col("listed"), col("plan_id")),
        "segment": when(col("segment").isin(*SEGMENTS), col("segment")),
        "region": when(col("region").isin(*REGIONS), col("region")),
    }
    slice_mrr = (
        with_profile(terms, accounts)
        .groupBy(*SLICE_DIMENSIONS, "first", "last")
        .agg(*sum_columns("cents"))
        .join(plans.select("plan_id", lit(True).alias("listed")), "plan_id", "left")
        .withColumns(valid_dimensions)
        .select("cents", "first", "last", explode_slices())
        .withColumn("month", explode_range())
        .groupBy("month", "slice_name", "slice_value")
        .agg(*sum_columns("cents"))
    )
    valid_cents = when(col("slice_value").isNotNull(), col("cents"))
    difference = F.sum("cents") - total(valid_cents)
    n_negative = count_if(valid_cents < 0)
    return slice_mrr.groupBy(month_end(), "slice_name").agg(
        cents_to_dollars(F.sum("cents")).alias("company_mrr"),
        cents_to_dollars(total(valid_cents)).alias("sliced_mrr"),
        cents_to_dollars(difference).alias("difference_mrr"),
        n_negative.alias("negative_slices"),
        ((difference == 0) & (n_negative == 0)).alias("passed"),
    )


def slice_movements(
    bridge_by_slice: DataFrame,
    retention_by_slice: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
    end_date: date,
) -> DataFrame:
    """Reconcile the per-slice bridge and retention reports against the company totals.

    Each report is summed over the valid values of each dimension. The company totals come from
    the account ledger, which is computed independently of plans and slices.
    """

    def unpivot(
        amounts: dict[str, Column], name: str, factor: int = MONTHS_PER_YEAR
    ) -> Column:
        return explode_rows(
            {"measure": lit(key), name: amounts[key] * factor} for key in amounts
        )

    totals = bridge.monthly_totals(account_ledger(subscriptions, end_date))
    company_measures = {step: col(step) for step in bridge.STEPS}
    company_measures |= {"nrr_base": col("base"), "nrr_kept": bridge.net_retained()}
    company_rows = (
        join_to_spine(totals, month_spine(subscriptions, end_date))
        .select(month_end(), unpivot(company_measures, "company"))
        .withColumn("slice_name", explode(lit(list(SLICE_DIMENSIONS))))
    )

    steps = {step: cents(f"{step}_arr") for step in bridge.STEPS}
    net_retained = cents("starting_mrr") + cents("expansion_mrr") - cents("lost_mrr")
    retention_measures = {"nrr_base": cents("starting_mrr"), "nrr_kept": net_retained}
    slice_rows = union_by_name(
        bridge_by_slice.select("*", explode_slices()).select(
            "*", unpivot(steps, "sliced", factor=1)
        ),
        retention_by_slice.select("*", unpivot(retention_measures, "sliced")),
    )
    slice_name = col("slice_name")
    slice_value = col("slice_value")
    plan_lookup = plans.select(
        col("plan_id").alias("slice_value"), lit(True).alias("listed")
    )
    valid_slice_rows = slice_rows.join(plan_lookup, "slice_value", "left").filter(
        when(slice_name == "plan_id", col("listed"))
        .when(slice_name == "segment", slice_value.isin(*SEGMENTS))
        .when(slice_name == "region", slice_value.isin(*REGIONS))
    )
    difference = total("company") - total("sliced")
    return (
        union_by_name(company_rows, valid_slice_rows)
        .groupBy("month_end_date", "slice_name", "measure")
        .agg(
            cents_to_dollars(total("company")).alias("company_arr"),
            cents_to_dollars(total("sliced")).alias("sliced_arr"),
            cents_to_dollars(difference).alias("difference_arr"),
            (difference == 0).alias("passed"),
        )
    )


def repeated_account_months(subscriptions: DataFrame, end_date: date) -> DataFrame:
    """Find account-months with multiple active rows, distinguishing duplicates from add-ons."""
    last_month = last_completed_month(end_date)
    deduped = subscriptions.groupBy(*subscriptions.columns).agg(
        count("*").alias("active_rows")
    )
    terms = with_active_month_range(deduped, last_month).withColumns(
        {"distinct_rows": lit(1), "cents": col("cents") * col("active_rows")}
    )
    measures = ["active_rows", "distinct_rows", "cents"]
    plan_spells = (
        sum_overlapping_intervals(
            terms, ["account_id", "plan_id"], measures, last_month
        )
        .filter(col("active_rows") > 0)
        .withColumn("distinct_plans", lit(1))
    )
    return (
        sum_overlapping_intervals(
            plan_spells, ["account_id"], [*measures, "distinct_plans"], last_month
        )
        .filter(col("active_rows") > 1)
        .withColumn("month", explode_range())
        .select(
            month_end(),
            "account_id",
            "active_rows",
            "distinct_plans",
            "distinct_rows",
            cents_to_dollars("cents").alias("total_mrr"),
        )
    )


def activation_guardrails(flags: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count data quality violations in the account activation flags.

    Checks for duplicate ``(account_id, signup_date)`` pairs, null flags, multiple rows per
    account, and signup dates that are missing or earlier than the first-seen date.
    """
    first_seen = accounts.groupBy("account_id").agg(
        F.min("first_seen_date").alias("first_seen")
    )
    n_rows = col("rows")
    signup_date = col("signup_date")
    account_counts = (
        flags.groupBy("account_id", "signup_date")
        .agg(
            count("*").alias("rows"), count_if(col("activated").isNull()).alias("unset")
        )
        .join(first_seen, "account_id", "left")
        .groupBy("account_id")
        .agg(
            count("*").alias("pairs"),
            total(when(signup_date.isNull(), n_rows)).alias("undated"),
            total(when(signup_date < col("first_seen"), n_rows)).alias("early"),
            *sum_columns("rows", "unset"),
        )
    )
    return unpivot_check_counts(
        account_counts.agg(
            total(n_rows).alias("checked"),
            total(n_rows - col("pairs")).alias("repeated_pair"),
            total("unset").alias("null_flag"),
            total(when(n_rows > 1, n_rows)).alias("several_signup_dates"),
            total("undated").alias("no_signup_date"),
            total("early").alias("signup_before_first_seen"),
        )
    )
