"""Model scores and forecasts. Each model is trained on historical data only and returns actual
outcomes, where known, alongside its predictions for backtesting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from runrate.models import churn, conversion, deals, forecast, projection, segments
from runrate.plans import REPORT_DATE
from runrate.sources.inputs import Inputs

# One quarter before the default report date, leaving a three-month holdout period.
BACKTEST_CUTOFF = date(2025, 6, 30)


def churn_risk_model(
    spark: SparkSession, data_dir: str, *, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Predict next-quarter churn probability per paying account from usage and support history."""
    inputs = Inputs(spark, data_dir)
    return churn.churn_risk(
        inputs["subscriptions"],
        inputs["usage_daily"],
        inputs["tickets"],
        inputs["dim_account"],
        cutoff,
    )


def paid_conversion_model(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2025, 1, 1),
    last_day: date = BACKTEST_CUTOFF,
) -> DataFrame:
    """Predict each new account's paid conversion probability from its first two weeks of usage."""
    inputs = Inputs(spark, data_dir)
    accounts = inputs["dim_account"]
    events = inputs["product_events"]
    return conversion.conversion_scores(
        accounts, events, inputs["subscriptions"], first_day, last_day
    )


def opportunity_win_model(
    spark: SparkSession, data_dir: str, *, cutoff: date = date(2025, 4, 1)
) -> DataFrame:
    """Predict each deal's win probability and expected value for revenue forecasting."""
    inputs = Inputs(spark, data_dir)
    return deals.win_probabilities(
        inputs["opportunities"], inputs["dim_account"], cutoff
    )


def mrr_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = BACKTEST_CUTOFF,
    report_date: date = REPORT_DATE,
    months_ahead: int = 6,
) -> DataFrame:
    """Forecast month-end MRR per plan by extrapolating the trend observed up to the cutoff."""
    inputs = Inputs(spark, data_dir)
    return forecast.plan_mrr_forecast(
        inputs["subscriptions"],
        inputs["dim_plan"],
        cutoff,
        report_date,
        months_ahead=months_ahead,
    )


def plan_mix_projection(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    history_months: int = 12,
    months_ahead: int = 24,
) -> DataFrame:
    """Project monthly account counts per plan, assuming historical transition rates continue."""
    subscriptions = Inputs(spark, data_dir)["subscriptions"]
    transitions = projection.plan_moves(subscriptions, report_date, history_months)
    return projection.project_states(transitions, months_ahead)


def usage_segments(
    spark: SparkSession, data_dir: str, *, count: int = 4, min_events: int = 20
) -> DataFrame:
    """Cluster accounts into behavioural segments by their distribution of product events."""
    return segments.usage_clusters(
        Inputs(spark, data_dir)["product_events"], count, min_events
    )
