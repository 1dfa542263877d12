"""Linear multi-touch attribution of new customers to deal sources."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, trunc, when

from runrate.functions.columns import fill_null, total
from runrate.functions.money import annual_dollars, cents_to_dollars
from runrate.operators.frames import join_skewed, union_by_name
from runrate.operators.payback import first_payments, deduplicate_postings
from runrate.sources.scratch import stage
from runrate.vocabulary import SELF_SERVE, UNKNOWN


def source_returns(
    subscriptions: DataFrame, opportunities: DataFrame, spend: DataFrame, end_date: date
) -> DataFrame:
    """Compute attributed new customers, their initial ARR and spend per quarter and source.

    Each customer is attributed equally to the deals created on or before its first payment date,
    regardless of their outcome. Customers with no such deal are attributed to self-serve.
    """
    customers = stage(first_payments(subscriptions, end_date))
    deals = opportunities.groupBy(
        "account_id", "opportunity_id", fill_null("source", UNKNOWN).alias("source")
    ).agg(F.min("created_date").alias("created_date"))
    touches = stage(
        join_skewed(deals, customers, ["account_id"], "inner")
        .filter(col("created_date") <= col("paid_date"))
        .groupBy(*customers.columns, "source")
        .count()
    )
    touch_totals = touches.groupBy("account_id").agg(F.sum("count").alias("touches"))
    attributed = join_skewed(touches, touch_totals, ["account_id"], "inner")
    self_serve = customers.join(touch_totals, "account_id", "left_anti")
    facts = union_by_name(
        attributed.withColumn("share", col("count") / col("touches")),
        self_serve.withColumns({"source": lit(SELF_SERVE), "share": lit(1.0)}),
        deduplicate_postings(spend, end_date).withColumnRenamed("cents", "spent"),
    )
    new_arr = annual_dollars(total(col("share") * col("cents")))
    spend_usd = cents_to_dollars(total("spent"))
    return facts.groupBy(
        trunc(coalesce("paid_date", "spend_date"), "quarter").alias("quarter_start"),
        fill_null("source", UNKNOWN).alias("source"),
    ).agg(
        total("share").alias("new_customers"),
        new_arr.alias("new_arr"),
        spend_usd.alias("spend_usd"),
        when(spend_usd > 0, new_arr / spend_usd).alias("arr_per_dollar"),
    )
