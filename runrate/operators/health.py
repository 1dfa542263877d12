"""Account health scorecard: revenue, usage, engagement, billing, support and open deals."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, bool_or, col, count, count_if, lit, when

from runrate.functions import daysets
from runrate.functions.columns import sum_columns, total
from runrate.functions.dates import in_date_range
from runrate.functions.money import cents_or_zero, cents_to_dollars
from runrate.functions.revenue import MRR, is_active
from runrate.operators.frames import union_by_name
from runrate.operators.support import CSAT_COLUMN, score_in_range
from runrate.vocabulary import OPEN_STAGES


def scorecard(
    *,
    accounts: DataFrame,
    subscriptions: DataFrame,
    usage: DataFrame,
    events: DataFrame,
    invoices: DataFrame,
    tickets: DataFrame,
    opportunities: DataFrame,
    day: date,
) -> DataFrame:
    """Return one row of health metrics for each account in ``accounts`` as of ``day``.

    Usage, users and billing are month to date; tickets and deals cover all dates. The seven
    tables are unioned and aggregated once, which avoids double counting from join fan-out.
    """
    month_start = day.replace(day=1)
    is_resolved = col("resolved_date").isNotNull()
    net_billed = cents_or_zero("invoice_amount_usd") - cents_or_zero(
        "credit_amount_usd"
    )
    facts = union_by_name(
        accounts.select("account_id", lit(True).alias("listed")),
        subscriptions.filter(is_active(day)).select(
            "account_id", cents_or_zero(MRR).alias("mrr")
        ),
        usage.filter(col("usage_date").between(month_start, day)).select(
            "account_id",
            "billable_units",
            when(col("api_error_flag"), col("usage_date")).alias("error_date"),
        ),
        events.filter(in_date_range("event_timestamp", month_start, day))
        .select("account_id", "user_id")
        .distinct(),
        invoices.filter(col("invoice_month").between(month_start, day)).select(
            "account_id", net_billed.alias("net_billed")
        ),
        tickets.select(
            "account_id",
            (~is_resolved).alias("open_ticket"),
            when(is_resolved & score_in_range(), col(CSAT_COLUMN)).alias("score"),
        ),
        opportunities.filter(col("stage").isin(*OPEN_STAGES)).select(
            "account_id", cents_or_zero("amount_usd").alias("open_deal")
        ),
    )
    account_metrics = facts.groupBy("account_id").agg(
        cents_to_dollars(total("mrr")).alias("mrr"),
        *sum_columns("billable_units"),
        daysets.count_distinct_dates("error_date").alias("error_days"),
        count("user_id").alias("active_users"),
        cents_to_dollars(total("net_billed")).alias("net_billed_usd"),
        count_if("open_ticket").alias("open_tickets"),
        avg("score").alias("avg_csat"),
        cents_to_dollars(total("open_deal")).alias("open_deals_usd"),
        bool_or("listed").alias("listed"),
    )
    return account_metrics.filter("listed").drop("listed")
