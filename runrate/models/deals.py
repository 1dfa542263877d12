"""Predict the probability that a deal is won rather than lost, to weight the open pipeline."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when

from runrate.functions.columns import fill_null
from runrate.models.logistic import fit_probability, indicators, log_scale
from runrate.operators.frames import join_skewed
from runrate.operators.sales import is_closed
from runrate.operators.slices import account_profiles
from runrate.sources.scratch import stage
from runrate.vocabulary import DEAL_SOURCES, LOST, SEGMENTS, WON


def win_probabilities(
    opportunities: DataFrame, accounts: DataFrame, cutoff: date
) -> DataFrame:
    """Predict ``win_probability`` and ``expected_usd`` for deals not closed before ``cutoff``.

    The model trains on deals closed before the cutoff, using source, size and account segment as
    features. ``outcome`` is a scored deal's current status; it does not affect the score.
    """
    is_won = col("stage") == WON
    amount = col("amount_usd")
    closed_before_cutoff = fill_null(is_closed() & (col("closed_date") < cutoff), False)
    outcome = (
        when(bool_or(is_won), WON).when(bool_or(is_closed()), LOST).otherwise("open")
    )
    per_deal = opportunities.groupBy("opportunity_id").agg(
        bool_or(when(closed_before_cutoff, is_won)).alias("won_in_time"),
        outcome.alias("outcome"),
        F.max(amount).alias("amount_usd"),
        F.min("source").alias("source"),
        F.min("account_id").alias("account_id"),
    )
    deals = stage(
        join_skewed(per_deal, account_profiles(accounts), ["account_id"], "left")
    )
    features = {
        "size": log_scale(amount),
        "size_unknown": amount.isNull(),
        **indicators("source", DEAL_SOURCES),
        **indicators("segment", SEGMENTS),
    }
    label = col("won_in_time")
    probability = fit_probability(deals.filter(label.isNotNull()), features, label)
    return deals.filter(label.isNull()).select(
        "opportunity_id",
        "outcome",
        "amount_usd",
        probability.alias("win_probability"),
        (amount * probability).alias("expected_usd"),
    )
