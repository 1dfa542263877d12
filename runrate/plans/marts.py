"""Build the two metric marts. Each table is fully overwritten, so reruns are idempotent."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from runrate.functions.columns import sum_columns
from runrate.functions.dates import to_utc_date, month_start
from runrate.functions.money import annual_dollars
from runrate.operators import activation, bridge, leads, movements, slices, snapshots
from runrate.operators.calendar import calendar_months, month_spine, join_to_spine
from runrate.operators.frames import union_by_name
from runrate.operators.ledger import calendar_ledger, plan_ledger
from runrate.operators.metric_checks import bridge_guardrails
from runrate.plans import REPORT_DATE
from runrate.session import run_concurrently
from runrate.sources.inputs import Inputs
from runrate.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


def revenue_mart_build(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Publish the revenue mart and return the monthly board summary.

    The tables are ``mrr_month_end_account``, ``mrr_movements``, ``arr_bridge``, ``nrr_monthly``,
    ``plan_mix`` and ``board_summary``. Rows that fail data quality checks are retained and also
    reported separately: ``negative_mrr`` lists snapshot rows with negative MRR and
    ``revenue_checks`` shows which months do not reconcile. A warning is logged if any month fails.
    The snapshot and movements are partitioned by month, and monthly totals are aggregated from
    the published movements.
    """
    inputs = Inputs(spark, data_dir, verify=True)
    warehouse = Warehouse(spark, output_dir)
    subscriptions, plans = inputs.tables(["subscriptions", "dim_plan"]).values()

    def publish_snapshot() -> None:
        df = snapshots.build_month_end_snapshot(subscriptions, report_date)
        snapshot = warehouse.publish(
            "mrr_month_end_account", df, split_by="month_end_date"
        )
        warehouse.publish(
            "negative_mrr", snapshot.filter(col("monthly_recurring_revenue") < 0)
        )

    def publish_plan_mix() -> None:
        warehouse.publish(
            "plan_mix", slices.plan_mix(subscriptions, plans, report_date)
        )

    def publish_monthly() -> dict[str, DataFrame]:
        movements_df = movements.account_movements(
            plan_ledger(subscriptions, report_date)
        )
        published_df = warehouse.publish(
            "mrr_movements", movements_df, split_by="month_end_date"
        )
        aggregated_df = bridge.monthly_totals(movements.ledger_amounts(published_df))
        spine = month_spine(subscriptions, report_date)
        totals = warehouse.publish(
            "monthly_totals", join_to_spine(aggregated_df, spine)
        )
        non_empty_months = totals.filter(col("accounts") > 0)
        return warehouse.publish_all(
            {
                "arr_bridge": bridge.arr_bridge(non_empty_months),
                "nrr_monthly": bridge.monthly_nrr(non_empty_months),
                "revenue_checks": bridge_guardrails(totals),
                "board_summary": bridge.board_summary(totals),
            }
        )

    monthly_dfs, *_ = run_concurrently(
        spark, publish_monthly, publish_snapshot, publish_plan_mix
    )
    if failed_count := monthly_dfs["revenue_checks"].filter(~col("passed")).count():
        _log.warning(
            "%d months fail a check; see revenue_checks in %s",
            failed_count,
            warehouse.location,
        )
    return monthly_dfs["board_summary"]


def closed_mart_build(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Publish the mart using the calendar rule and return monthly control totals.

    The tables are ``mrr_month_end_closed``, ``mrr_movements_account``, ``arr_bridge_annualised``,
    ``nrr_waterfall``, ``activation_7d_user`` and ``pql_accounts``. Control totals are computed
    from the published tables.
    """
    inputs = Inputs(spark, data_dir, verify=True)
    warehouse = Warehouse(spark, output_dir)
    events = inputs["product_events"]
    calendar = inputs["calendar_day"]
    mrr_args = (inputs["subscriptions"], calendar, report_date)
    publish_by_month = partial(warehouse.publish, split_by="month_start_date")
    activation_rates = activation.cohort_rates(activation.user_flags(events), digits=4)

    def publish_monthly() -> DataFrame:
        aggregated_df = bridge.monthly_totals(calendar_ledger(*mrr_args))
        totals = warehouse.publish("calendar_totals", aggregated_df)
        warehouse.publish_all(
            {
                "arr_bridge_annualised": bridge.annualised_movements(totals),
                "nrr_waterfall": bridge.nrr_waterfall(totals),
            }
        )
        return totals

    def publish_leads() -> None:
        warehouse.publish("pql_accounts", leads.single_feature_leads(events))

    snapshot, cohorts, totals, *_ = run_concurrently(
        spark,
        partial(
            publish_by_month,
            "mrr_month_end_closed",
            snapshots.build_calendar_snapshot(*mrr_args),
        ),
        partial(warehouse.publish, "activation_7d_user", activation_rates),
        publish_monthly,
        partial(
            publish_by_month,
            "mrr_movements_account",
            movements.calendar_movements(*mrr_args),
        ),
        publish_leads,
    )
    metrics_df = union_by_name(
        calendar_months(calendar, report_date).select(
            month_start(), lit(1).alias("listed")
        ),
        totals.select(
            month_start(), col("active_accounts").alias("accounts"), "ending"
        ),
        snapshot.withColumn("snapshot_rows", lit(1)),
        cohorts.withColumn("month_start_date", to_utc_date("signup_month")),
    )
    return (
        metrics_df.groupBy("month_start_date")
        .agg(
            *sum_columns(
                "snapshot_rows",
                "accounts",
                "ending",
                "signups",
                "activated_7d",
                "listed",
            )
        )
        .filter(col("listed") > 0)
        .withColumn("ending", annual_dollars("ending"))
        .withColumnRenamed("ending", "ending_arr")
        .drop("listed")
    )
