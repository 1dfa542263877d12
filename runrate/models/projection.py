"""Project account counts per plan with a Markov chain of observed monthly transitions."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lead, lit, struct, when

from runrate.functions.columns import explode_rows, total
from runrate.functions.dates import explode_range, last_completed_month
from runrate.operators.frames import join_skewed, union_by_name
from runrate.operators.terms import with_active_month_range
from runrate.sources.scratch import stage
from runrate.vocabulary import NO_PLAN


def plan_moves(
    subscriptions: DataFrame, end_date: date, history_months: int
) -> DataFrame:
    """Count monthly ``state`` to ``next_state`` transitions over the last ``history_months``.

    An account's state is the plan of its highest-value paid subscription, or 'none'. Rows with a
    null ``next_state`` hold the account count per state at the last month end.
    """
    last_month = last_completed_month(end_date)
    interval_start = greatest("first", lit(last_month - history_months))
    interval_end = col("last")
    # Each subscription emits its plan, plus a lowest-priority 'none' fallback from its start on.
    candidate_states = explode_rows(
        [
            {"state": col("plan_id"), "rank": -col("cents"), "last": interval_end},
            {"state": lit(NO_PLAN), "rank": lit(0), "last": lit(last_month)},
        ]
    )
    # Deduplicate intervals before exploding, which bounds rows per account by plans x month pairs.
    states = (
        with_active_month_range(subscriptions, last_month)
        .withColumn("last", when(col("cents") > 0, interval_end))
        .select("account_id", interval_start.alias("first"), candidate_states)
        .filter(col("first") <= interval_end)
        .groupBy("account_id", "state", "first", "last")
        .agg(F.min("rank").alias("rank"))
        .repartition("account_id")
        .withColumn("month", explode_range())
        .groupBy("account_id", "month")
        .agg(F.min(struct("rank", "state"))["state"].alias("state"))
    )
    next_state = lead("state").over(Window.partitionBy("account_id").orderBy("month"))
    return (
        states.withColumn("next_state", next_state)
        .groupBy("state", "next_state")
        .count()
    )


def project_states(transitions: DataFrame, months_ahead: int) -> DataFrame:
    """Project expected accounts per state and month from :func:`plan_moves` transition counts.

    Each iteration multiplies all months computed so far by the transition matrix and squares the
    matrix in the same join. The horizon doubles each time, so two years take five iterations.
    """
    transitions = stage(transitions)
    is_transition = col("next_state").isNotNull()
    count = col("count")
    state_totals = transitions.groupBy("state").agg(
        total(when(is_transition, count)).alias("leaving"),
        total(when(~is_transition, count)).cast("double").alias("start"),
    )
    transition_probs = join_skewed(
        transitions.filter(is_transition), state_totals, ["state"], "inner"
    ).select("state", "next_state", (count / col("leaving")).alias("share"))
    # Add a self-loop per state: probability 1 if it has no outgoing transitions, otherwise 0.
    self_loops = state_totals.select(
        "state", "state", (col("leaving") == 0).cast("double")
    )
    # Each row is either a matrix entry (origin set) or a state's account count (month set).
    matrix = transition_probs.union(self_loops).toDF("origin", "state", "weight")
    initial_counts = state_totals.select(
        lit(0).alias("month"), "state", col("start").alias("weight")
    )
    chain = stage(union_by_name(matrix, initial_counts))
    month = col("month")
    for iteration in range(months_ahead.bit_length()):
        step_matrix = (
            chain.filter(month.isNull())
            .drop("month")
            .toDF("state", "next_state", "share")
        )
        matrix_product = (
            chain.join(step_matrix, "state")
            .groupBy("origin", (month + 2**iteration).alias("month"), "next_state")
            .agg(F.sum(col("weight") * col("share")).alias("weight"))
            .withColumnRenamed("next_state", "state")
        )
        chain = stage(union_by_name(chain.filter(month.isNotNull()), matrix_product))
    return chain.filter(month <= months_ahead).select(
        month.alias("months_ahead"), "state", col("weight").alias("expected_accounts")
    )
