"""Product-qualified leads (PQLs): accounts that show intent to buy within 28 days of signing up.

Intent is a subscribe click or repeated metered use. Event names are matched case-insensitively.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lower,
    when,
)

from runrate.functions.dates import to_utc_date, truncate_to_month, start_of_day
from runrate.operators.activation import account_flags
from runrate.operators.ledger import paid_dates
from runrate.operators.signups import filter_signup_window_events
from runrate.vocabulary import METERED_EVENTS, SIGNUP, SUBSCRIBE_CLICK, WON

WINDOW_DAYS = 28
USES_TO_QUALIFY = 3
CONVERSION_DAYS = 90
SIGNALS = (SUBSCRIBE_CLICK, *METERED_EVENTS)


def single_feature_leads(events: DataFrame) -> DataFrame:
    """Return accounts that clicked subscribe or used one feature at least three times.

    Leads are dated by signup month. Uses are counted per raw, case-sensitive event name.
    """
    return (
        filter_signup_window_events(events, "account_id", SIGNALS, WINDOW_DAYS)
        .groupBy("account_id", "window_start", "event_name")
        .count()
        .filter(
            (lower("event_name") == SUBSCRIBE_CLICK) | (col("count") >= USES_TO_QUALIFY)
        )
        .select(
            "account_id",
            start_of_day(truncate_to_month("window_start")).alias("pql_month"),
        )
        .distinct()
    )


def qualifications(events: DataFrame) -> DataFrame:
    """Return each lead's qualification timestamp and reason, counting all metered uses together.

    Spark applies the rank limit within each task before the shuffle, so even a high-volume
    account shuffles only a few rows per task.
    """
    event_ts = col("event_timestamp")
    is_click = col("clicked")
    row_number = col("position")
    signal_window = Window.partitionBy("account_id", "clicked").orderBy(event_ts)
    leads = (
        filter_signup_window_events(events, "account_id", SIGNALS, WINDOW_DAYS)
        .withColumn("clicked", col("name") == SUBSCRIBE_CLICK)
        .withColumn("position", F.row_number().over(signal_window))
        .filter(row_number <= USES_TO_QUALIFY)
        .filter(is_click | (row_number == USES_TO_QUALIFY))
        .groupBy("account_id", col("window_start").alias("first_signup_ts"))
        .agg(
            F.min(event_ts).alias("qualified_ts"),
            F.min(when(is_click, event_ts)).alias("click"),
        )
    )
    reason = when(col("click") == col("qualified_ts"), SUBSCRIBE_CLICK).otherwise(
        "usage"
    )
    return leads.withColumn("reason", reason).drop("click")


def combined_use_leads(events: DataFrame) -> DataFrame:
    """Return the accounts from :func:`qualifications` with the month in which they qualified."""
    pql_month = start_of_day(truncate_to_month("qualified_ts")).alias("pql_month")
    return qualifications(events).select("account_id", pql_month)


def conversion_to_paid(events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Compute the 90-day conversion rate and average days to paid by signup month and PQL status.

    Accounts that were already paying before signup are excluded.
    """
    days_to_paid = col("days_to_paid")
    return (
        _with_conversion(_lead_flags(events), subscriptions)
        .groupBy(truncate_to_month("signup_date").alias("cohort_month"), "is_pql")
        .agg(
            count("*").alias("accounts"),
            count(days_to_paid).alias("converted_90d"),
            (count(days_to_paid) / count("*")).alias("conversion_rate"),
            avg(days_to_paid).alias("avg_days_to_paid"),
        )
    )


def outcomes_by_activation(
    accounts: DataFrame, events: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Compute the PQL rate and 90-day conversion rate by signup month and activation status.

    Accounts that have no signup or first-seen date, or were paying before it, are excluded.
    """
    deduped = accounts.groupBy("account_id").agg(
        F.min("first_seen_date").alias("first_seen_date")
    )
    flags = (
        account_flags(deduped, events)
        .filter(col("signup_date").isNotNull())
        .join(_lead_flags(events).drop("signup_date"), "account_id", "left")
    )
    n_accounts = count("*")
    n_pqls = count_if("is_pql")
    n_converted = count("days_to_paid")
    return (
        _with_conversion(flags, subscriptions)
        .groupBy(truncate_to_month("signup_date").alias("signup_month"), "activated")
        .agg(
            n_accounts.alias("accounts"),
            n_pqls.alias("pql_accounts"),
            n_converted.alias("converted_90d"),
            (n_pqls / n_accounts).alias("pql_rate"),
            (n_converted / n_accounts).alias("conversion_rate"),
        )
    )


def sales_follow_up(
    events: DataFrame, opportunities: DataFrame, days: int
) -> DataFrame:
    """Count leads with a deal opened within ``days``, and those won, by qualification month.

    Deals are pre-aggregated to one row per account and date to avoid skew in the join.
    """
    deals = opportunities.groupBy(col("account_id").alias("buyer"), "created_date").agg(
        bool_or(col("stage") == WON).alias("won")
    )
    lag_days = datediff("created_date", to_utc_date("qualified_ts"))
    return (
        qualifications(events)
        .join(
            deals,
            (col("buyer") == col("account_id")) & lag_days.between(0, days),
            "left",
        )
        .groupBy("account_id", truncate_to_month("qualified_ts").alias("pql_month"))
        .agg(F.min(lag_days).alias("wait"), bool_or("won").alias("won"))
        .groupBy("pql_month")
        .agg(
            count("*").alias("leads"),
            count("wait").alias("followed_up"),
            count_if("won").alias("won"),
            (count("wait") / count("*")).alias("follow_up_rate"),
            avg("wait").alias("avg_days_to_deal"),
        )
    )


def _lead_flags(events: DataFrame) -> DataFrame:
    """Return the ``signup_date`` and ``is_pql`` flag for each account that has signed up."""
    name = col("name")
    n_clicks = count_if(name == SUBSCRIBE_CLICK)
    n_uses = count_if(name.isin(*METERED_EVENTS))
    # A signup falls within its own window, so including it retains accounts with no intent signal.
    return (
        filter_signup_window_events(
            events, "account_id", (SIGNUP, *SIGNALS), WINDOW_DAYS
        )
        .groupBy("account_id")
        .agg(
            to_utc_date(F.min("window_start")).alias("signup_date"),
            ((n_clicks > 0) | (n_uses >= USES_TO_QUALIFY)).alias("is_pql"),
        )
    )


def _with_conversion(accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Add ``days_to_paid`` for converted accounts and drop any that paid before ``signup_date``."""
    days_to_paid = datediff("paid_date", "signup_date")
    return (
        accounts.join(paid_dates(subscriptions), "account_id", "left")
        .filter(days_to_paid.isNull() | (days_to_paid >= 0))
        .withColumn("days_to_paid", when(days_to_paid <= CONVERSION_DAYS, days_to_paid))
    )
