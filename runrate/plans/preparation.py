"""Data preparation: pricing, keys, date spines, daily expansion and deterministic sampling."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from runrate.functions.labels import LabelBins
from runrate.operators import calendar, keys, pricing, sales, support
from runrate.plans import REPORT_DATE
from runrate.sources.inputs import Inputs
from runrate.sources.warehouse import Warehouse
from runrate.vocabulary import DEAL_SOURCES

# Default bins: percentile buckets map to paid plans, and scores map to deal sources.
PLAN_SPLIT = LabelBins(labels=("usage", "pro", "team"), cuts=(15, 35))
SOURCE_SPLIT = LabelBins(labels=DEAL_SOURCES, cuts=(0.33, 0.66))


def subscriptions_build(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish ``priced_subscriptions``: seats or units by plan, and their MRR at list price."""
    inputs = Inputs(spark, data_dir, verify=True)
    priced_df = pricing.apply_list_prices(inputs["subscriptions"], inputs["dim_plan"])
    return Warehouse(spark, output_dir).publish("priced_subscriptions", priced_df)


def opportunities_build(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish ``deals``: one row per opportunity, with a close date only if won or lost."""
    deals = sales.deduplicate_opportunities(
        Inputs(spark, data_dir, verify=True)["opportunities"]
    )
    return Warehouse(spark, output_dir).publish("deals", deals)


def tickets_build(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish ``keyed_tickets``: deterministic sequential keys, with CSAT only if resolved."""
    keyed_df = support.keyed_tickets(Inputs(spark, data_dir, verify=True)["tickets"])
    return Warehouse(spark, output_dir).publish("keyed_tickets", keyed_df)


def date_spine(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Publish a daily date spine covering the subscription history, unless it already exists."""
    spine = calendar.day_spine(
        Inputs(spark, data_dir, verify=True)["subscriptions"], report_date
    )
    return Warehouse(spark, output_dir).table("date_spine").create_if_absent(spine)


def subscription_days(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return one row per subscription and calendar day of service, including the cancel date."""
    inputs = Inputs(spark, data_dir)
    return calendar.subscription_days(
        inputs["subscriptions"], inputs["calendar_day"], report_date
    )


def user_days(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    lookback_days: int = 365,
) -> DataFrame:
    """Return one row per user and day since creation, limited to the lookback window.

    These rows are the denominator for engagement rates.
    """
    inputs = Inputs(spark, data_dir)
    users = inputs["dim_user"]
    calendar_days = inputs["calendar_day"]
    return calendar.user_days(users, calendar_days, report_date, lookback_days)


def clamped_term_dates(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    grace_days: int = 30,
) -> DataFrame:
    """Shift subscription dates by a grace period, capped at the report date."""
    return calendar.shift_subscription_dates(
        Inputs(spark, data_dir)["subscriptions"], grace_days, report_date
    )


def hash_bucket_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    bucket_salt: str | None = "plan",
    bucket_scale: LabelBins = PLAN_SPLIT,
    score_salt: str | None = None,
    score_scale: LabelBins = SOURCE_SPLIT,
) -> DataFrame:
    """Assign labelled hash buckets and scores to accounts for reproducible splits."""
    accounts = Inputs(spark, data_dir)["dim_account"]
    return keys.account_assignments(
        accounts, bucket_salt, bucket_scale, score_salt, score_scale
    )


def hash_sample_user_days(
    spark: SparkSession, data_dir: str, *, rate: float = 0.10
) -> DataFrame:
    """Sample user-days deterministically and return all of their product events."""
    return keys.sample_user_days(Inputs(spark, data_dir)["product_events"], rate)


def usage_day_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic timestamps to daily usage for replay alongside timestamped events."""
    return keys.usage_instants(Inputs(spark, data_dir)["usage_daily"])
