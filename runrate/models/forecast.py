"""Forecast each plan's MRR from its own history."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, regr_slope, when

from runrate.functions.columns import fill_null, sum_columns
from runrate.functions.dates import explode_range, last_completed_month, month_end
from runrate.functions.money import cents_to_dollars
from runrate.operators.frames import union_by_name
from runrate.operators.terms import with_active_month_range

# Fraction of the trend retained each month, so the forecast levels off instead of diverging.
_DAMPING = 0.95


def plan_mrr_forecast(
    subscriptions: DataFrame,
    plans: DataFrame,
    cutoff: date,
    today: date,
    *,
    months_ahead: int,
    history_months: int = 12,
) -> DataFrame:
    """Forecast MRR for each plan in ``plans`` from the last month end up to ``cutoff``.

    Extrapolates the damped least-squares trend of the preceding month ends, flooring the forecast
    at 0. ``actual_mrr`` is populated for month ends up to ``today`` for backtesting.
    """
    cutoff_month = last_completed_month(cutoff)
    first_month = cutoff_month - history_months
    last_month = cutoff_month + months_ahead
    month, mrr_cents = col("month"), col("cents")
    revenue = (
        with_active_month_range(subscriptions, last_month)
        .groupBy("plan_id", "first", "last")
        .agg(*sum_columns("cents"))
        .withColumn("month", explode_range(greatest("first", lit(first_month))))
    )
    month_spine = explode_range(lit(first_month), lit(last_month)).alias("month")
    plan_months = plans.select("plan_id", month_spine, lit(1).alias("listed"))
    plan_window = Window.partitionBy("plan_id")
    series = (
        union_by_name(revenue, plan_months)
        .groupBy("plan_id", "month")
        .agg(*sum_columns("cents", "listed"))
        .filter(col("listed") > 0)
        .withColumn(
            "level", F.max(when(month == cutoff_month, mrr_cents)).over(plan_window)
        )
        .withColumn(
            "trend",
            regr_slope(when(month <= cutoff_month, mrr_cents), month).over(plan_window),
        )
    )
    damped_months = (
        _DAMPING * (1 - F.pow(lit(_DAMPING), month - cutoff_month)) / (1 - _DAMPING)
    )
    forecast = F.round(col("level") + fill_null("trend", 0) * damped_months)
    return series.filter(month > cutoff_month).select(
        "plan_id",
        month_end(),
        cents_to_dollars("level").alias("cutoff_mrr"),
        when(month <= last_completed_month(today), cents_to_dollars(mrr_cents)).alias(
            "actual_mrr"
        ),
        cents_to_dollars(greatest(forecast, lit(0))).alias("forecast_mrr"),
    )
