"""Product-led growth metrics: activation, qualified leads, funnels and engagement."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from runrate.operators import activation, engagement, funnels, leads, sessions
from runrate.plans import REPORT_DATE
from runrate.sources.inputs import Inputs
from runrate.sources.splits import Split
from runrate.sources.warehouse import Warehouse


def activation_7d_account(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish the share of accounts with a core action within seven calendar days of signup."""
    inputs = Inputs(spark, data_dir, verify=True)
    flags = activation.account_flags(inputs["dim_account"], inputs["product_events"])
    activation_rates = activation.cohort_rates(flags, digits=2)
    return Warehouse(spark, output_dir).publish(
        "activation_7d_account", activation_rates
    )


def activation_7d_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of users who take a core action within 168 hours of their first signup."""
    flags = activation.user_flags(Inputs(spark, data_dir)["product_events"])
    return activation.cohort_rates(flags, digits=4)


def activation_7d_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each account's activation relative to its first-seen date, including invitations."""
    inputs = Inputs(spark, data_dir)
    return activation.onboarding_flags(inputs["dim_account"], inputs["product_events"])


def activation_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account activation rates per signup month by segment, region and first plan."""
    inputs = Inputs(spark, data_dir)
    accounts = inputs["dim_account"]
    flags = activation.account_flags(accounts, inputs["product_events"])
    return activation.sliced_rates(flags, accounts, inputs["subscriptions"])


def activation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lead qualification and paid conversion rates by account activation status."""
    inputs = Inputs(spark, data_dir)
    accounts = inputs["dim_account"]
    events = inputs["product_events"]
    return leads.outcomes_by_activation(accounts, events, inputs["subscriptions"])


def user_retention_cohorts(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute monthly user retention per signup cohort to show whether activation predicts it."""
    events = Inputs(spark, data_dir)["product_events"]
    return activation.retention_by_activation(events, report_date)


def pql_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that click subscribe or use one feature three times within 28 days of signup."""
    return leads.single_feature_leads(Inputs(spark, data_dir)["product_events"])


def pql_accounts_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return qualified accounts and qualification dates, counting all metered usage together."""
    return leads.combined_use_leads(Inputs(spark, data_dir)["product_events"])


def pql_to_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare paid conversion rate and time to convert for qualified and unqualified accounts."""
    inputs = Inputs(spark, data_dir)
    return leads.conversion_to_paid(inputs["product_events"], inputs["subscriptions"])


def pql_sales_follow_up(
    spark: SparkSession, data_dir: str, *, days: int = 30
) -> DataFrame:
    """Summarise sales follow-up on qualified accounts: coverage, time to open a deal and wins."""
    inputs = Inputs(spark, data_dir)
    return leads.sales_follow_up(
        inputs["product_events"], inputs["opportunities"], days
    )


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ordered user funnel: signup, project, paywall, subscribe click."""
    return funnels.signup_funnel(Inputs(spark, data_dir)["product_events"])


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact 1-, 7- and 28-day active user counts and stickiness for each calendar day."""
    inputs = Inputs(spark, data_dir)
    return engagement.rolling_active_users(
        inputs["product_events"], inputs["calendar_day"]
    )


def seat_utilisation(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    active_days: int = 28
) -> DataFrame:
    """Compare committed seats with registered and active users to spot upsell and contraction."""
    inputs = Inputs(spark, data_dir)
    start_date = report_date - timedelta(days=active_days - 1)
    users = inputs["dim_user"]
    events = inputs.covering("product_events", start_date, report_date)
    return engagement.seat_use(
        inputs["subscriptions"], users, events, start_date, report_date
    )


def feature_use_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise monthly feature usage by the account's plan as of the event date."""
    inputs = Inputs(spark, data_dir)
    return engagement.feature_usage(inputs["product_events"], inputs["subscriptions"])


def user_sessions_build(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    gap_minutes: int = 30
) -> DataFrame:
    """Sessionise product events and publish ``user_sessions``, partitioned by month."""
    events = Inputs(spark, data_dir, verify=True)["product_events"]
    partitioning = Split.by_month("session_month", "session_start")
    table = Warehouse(spark, output_dir).table("user_sessions", partitioning)
    sessions_df = sessions.user_sessions(events, gap_minutes)
    return table.replace(sessions_df, gather=True).drop(partitioning.name)
