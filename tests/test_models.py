"""Model tests covering accuracy on holdout periods, data leakage and degenerate input."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, lit, to_date, when

from runrate.models import churn, conversion, deals, forecast, segments
from runrate.models.logistic import fit_probability
from runrate.plans import REPORT_DATE, predictions
from runrate.plans.shared_sql import BALANCES, SNAPSHOT
from runrate.sources.inputs import Inputs
from runrate.vocabulary import EVENT_NAMES
from tests.support import (
    assert_same_table,
    event,
    make_df,
    collect_sorted_rows,
    run_sql,
    subscription,
    write_tables,
)

CUTOFF = predictions.BACKTEST_CUTOFF

# Per classifier: score column, label expression, minimum AUC and reference SQL for other columns.
CLASSIFIERS = {
    predictions.churn_risk_model: (
        "churn_probability",
        "churned",
        0.62,
        f"""
        WITH {BALANCES}
        SELECT account_id, sum(amount) FILTER (m = '{CUTOFF}') / 100 AS mrr,
               coalesce(sum(amount) FILTER (m = '{REPORT_DATE}'), 0) <= 0 AS churned
        FROM balances GROUP BY 1 HAVING mrr > 0
        """,
    ),
    predictions.paid_conversion_model: (
        "conversion_probability",
        "converted",
        0.57,
        f"""
        WITH waits AS (
            SELECT account_id, min(first_seen_date) AS seen,
                   min(start_date) FILTER (estimated_monthly_mrr_usd > 0) - seen AS wait
            FROM dim_account LEFT JOIN subscriptions USING (account_id) GROUP BY 1)
        SELECT account_id, seen AS first_seen_date, (wait < 90) IS TRUE AS converted FROM waits
        WHERE seen BETWEEN '2025-01-01' AND '{CUTOFF}' AND (wait < 14) IS NOT TRUE
        """,
    ),
    predictions.opportunity_win_model: (
        "win_probability",
        "CASE outcome WHEN 'won' THEN true WHEN 'lost' THEN false END",
        0.62,
        """
        SELECT opportunity_id,
               coalesce(max(stage) FILTER (stage IN ('won', 'lost')), 'open') AS outcome,
               max(amount_usd) AS amount_usd
        FROM opportunities GROUP BY 1
        HAVING count(*) FILTER (stage IN ('won', 'lost') AND closed_date < '2025-04-01') = 0
        """,
    ),
}


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def sample(spark, sample_dir):
    return Inputs(spark, sample_dir)


def area_under_curve(scored):
    """Return ROC AUC: the probability that a positive outscores a negative, with ties as half."""
    num_positives = scored.hit.sum()
    u_statistic = (
        scored.score.rank()[scored.hit].sum() - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / num_positives / (len(scored) - num_positives)


def filter_as_of(df, as_of, start_col, end_col=None):
    """Drop rows created after ``as_of`` and set any later end dates to null."""
    filtered = df.where(coalesce(col(start_col) <= as_of, lit(True)))
    return (
        filtered.withColumn(end_col, when(col(end_col) <= as_of, col(end_col)))
        if end_col
        else filtered
    )


def assert_same_scores(left, right, *columns):
    tables = [df.select(*columns).toArrow() for df in (left, right)]
    assert len(set(tables[0][columns[-1]].to_pylist())) > 10
    assert_same_table(*tables, tolerance=0)


@pytest.mark.parametrize("job", CLASSIFIERS)
def test_classifier_scores_expected_rows_and_meets_min_auc(
    spark, data_dir, large_dir, job
):
    score_col, label_expr, min_auc, reference_sql = CLASSIFIERS[job]
    result = job(spark, data_dir)
    expected = run_sql(data_dir, reference_sql)
    assert_same_table(result.select(*expected.column_names).toArrow(), expected)
    assert result.where(f"({score_col} BETWEEN 0 AND 1) IS NOT TRUE").isEmpty()
    if data_dir == large_dir:
        scored = (
            result.selectExpr(f"{score_col} AS score", f"{label_expr} AS hit")
            .dropna()
            .toPandas()
        )
        assert area_under_curve(scored) >= min_auc


def test_fit_recovers_known_rates_and_treats_null_as_zero(spark):
    rows = [(1.0, n < 80) for n in range(100)] + [(None, n < 20) for n in range(100)]
    train_df = spark.createDataFrame(rows, "x double, hit boolean")
    probability = fit_probability(
        train_df, {"x": col("x"), "constant": lit(1)}, col("hit")
    )
    scores = [
        score
        for (score,) in collect_sorted_rows(train_df.select(probability).distinct())
    ]
    assert scores == pytest.approx([0.2, 0.8], abs=0.03)


def test_single_class_fit_falls_back_to_smoothed_base_rate(spark):
    train_df = spark.range(8)
    probability = fit_probability(train_df, {"id": col("id")}, lit(True))
    assert collect_sorted_rows(train_df.select(probability).distinct()) == [(0.9,)]


def test_churn_scores_ignore_data_after_cutoff(spark, sample_dir, sample):
    as_of_scores = churn.churn_risk(
        filter_as_of(sample["subscriptions"], CUTOFF, "start_date", "cancel_date"),
        filter_as_of(sample["usage_daily"], CUTOFF, "usage_date"),
        filter_as_of(sample["tickets"], CUTOFF, "opened_date", "resolved_date"),
        filter_as_of(sample["dim_account"], CUTOFF, "first_seen_date"),
        CUTOFF,
    )
    full_data_scores = predictions.churn_risk_model(spark, sample_dir)
    assert_same_scores(
        as_of_scores, full_data_scores, "account_id", "churn_probability"
    )


def test_lead_scores_are_final_after_two_weeks(sample):
    first_day = date(2025, 1, 1)
    last_day = date(2025, 2, 28)
    as_of = date(2025, 3, 13)
    accounts = sample["dim_account"]
    events = sample["product_events"]
    subscriptions = sample["subscriptions"]
    as_of_scores = conversion.conversion_scores(
        filter_as_of(accounts, as_of, "first_seen_date"),
        events.where(to_date("event_timestamp") <= as_of),
        filter_as_of(subscriptions, as_of, "start_date", "cancel_date"),
        first_day,
        last_day,
    )
    full_data_scores = conversion.conversion_scores(
        accounts, events, subscriptions, first_day, last_day
    )
    assert_same_scores(
        as_of_scores, full_data_scores, "account_id", "conversion_probability"
    )


def test_deal_scores_have_no_target_leakage(sample):
    cutoff = date(2025, 4, 1)
    opportunities = sample["opportunities"]
    closed_before_cutoff = col("closed_date") < cutoff
    masked_opportunities = opportunities.withColumns(
        {
            name: when(closed_before_cutoff, col(name))
            for name in ("stage", "closed_date")
        }
    )
    as_of_scores = deals.win_probabilities(
        masked_opportunities, sample["dim_account"], cutoff
    )
    full_data_scores = deals.win_probabilities(
        opportunities, sample["dim_account"], cutoff
    )
    assert_same_scores(
        as_of_scores, full_data_scores, "opportunity_id", "win_probability"
    )
    assert full_data_scores.where(
        "NOT expected_usd <=> amount_usd * win_probability"
    ).isEmpty()


def test_forecast_reports_actuals_and_beats_naive_baseline(spark, data_dir, large_dir):
    result = predictions.mrr_forecast(spark, data_dir)
    expected = run_sql(
        data_dir,
        f"""
        WITH {SNAPSHOT},
        ahead AS (
            SELECT plan_id, last_day(make_date(2025, unnest(range(7, 13)), 1)) AS month_end_date
            FROM dim_plan)
        SELECT plan_id, month_end_date,
               coalesce(sum(amount) FILTER (m = '{CUTOFF}'), 0) / 100 AS cutoff_mrr,
               if(month_end_date > '{REPORT_DATE}', NULL,
                  coalesce(sum(amount) FILTER (m = month_end_date), 0) / 100) AS actual_mrr
        FROM ahead LEFT JOIN snapshot USING (plan_id) GROUP BY 1, 2
        """,
    )
    assert_same_table(
        result.where("forecast_mrr >= 0").drop("forecast_mrr").toArrow(), expected
    )
    if data_dir == large_dir:
        errors = (
            f"sum(abs({name} - actual_mrr))" for name in ("forecast_mrr", "cutoff_mrr")
        )
        model_error, baseline_error = result.selectExpr(*errors).first()
        assert model_error < baseline_error


def test_forecast_ignores_data_after_cutoff(spark, sample_dir, sample):
    subscriptions = filter_as_of(
        sample["subscriptions"], CUTOFF, "start_date", "cancel_date"
    )
    plans = sample["dim_plan"]
    as_of_forecast = forecast.plan_mrr_forecast(
        subscriptions, plans, CUTOFF, CUTOFF, months_ahead=6
    )
    full_data_forecast = predictions.mrr_forecast(spark, sample_dir)
    assert_same_scores(
        as_of_forecast, full_data_forecast, "plan_id", "month_end_date", "forecast_mrr"
    )


def test_projection_halves_team_accounts_monthly_for_24_months(spark, tmp_path):
    rows = [
        subscription("stays", "2025-08-01"),
        subscription("upgrades", "2025-08-01", "2025-09-10"),
        subscription("upgrades", "2025-09-10", plan="pro"),
        subscription("leaves", "2025-08-01", "2025-09-10", plan="usage"),
    ]
    data_dir = write_tables(tmp_path, subscriptions=rows)
    projected = collect_sorted_rows(predictions.plan_mix_projection(spark, data_dir))
    expected_counts = [(1, 2 - 0.5**month, 0.5**month, 0) for month in range(25)]
    assert projected == [
        (month, state, accounts)
        for month, counts in enumerate(expected_counts)
        for state, accounts in zip(("none", "pro", "team", "usage"), counts)
    ]


def test_fewer_distinct_profiles_than_segments(spark):
    event_by_account = {
        "A": "job_run",
        "B": "JOB_RUN",
        "C": "api_call",
        "D": "api_error",
    }
    rows = [
        event("2024-01-01", name, account) for account, name in event_by_account.items()
    ]
    clusters = segments.usage_clusters(
        make_df(spark, "product_events", rows * 2), 4, min_events=2
    )
    assert collect_sorted_rows(clusters) == [
        ("A", 2, 1, 0),
        ("B", 2, 1, 0),
        ("C", 2, 0, 0),
    ]


def test_segments_are_compact_and_report_distance_to_centroid(
    spark, data_dir, large_dir
):
    shares = ", ".join(
        f"avg((lower(event_name) = '{name}')::INT) {name}" for name in EVENT_NAMES
    )
    expected = run_sql(
        data_dir,
        f"""SELECT account_id, count(*) AS event_count, {shares} FROM product_events
            WHERE account_id IS NOT NULL AND lower(event_name) IN {EVENT_NAMES}
            GROUP BY 1 HAVING event_count >= 20""",
    )
    result = predictions.usage_segments(spark, data_dir).toArrow()
    assert_same_table(result.select([0, 1]), expected.select([0, 1]))

    accounts = result.to_pandas().merge(expected.to_pandas())
    profiles = accounts[list(EVENT_NAMES)]
    centroids = profiles.groupby(accounts.cluster_id).mean()
    assert set(centroids.index) <= {0, 1, 2, 3}
    distances = np.linalg.norm(
        profiles.to_numpy() - centroids.loc[accounts.cluster_id].to_numpy(), axis=1
    )
    assert accounts.distance.to_numpy() == pytest.approx(distances)
    if data_dir == large_dir:
        distance_matrix = np.linalg.norm(
            profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        )
        assert np.mean(distances <= distance_matrix.min(axis=1) + 1e-12) >= 0.95
        assert (
            np.sum(distances**2)
            <= np.sum((profiles - profiles.mean()).to_numpy() ** 2) / 2
        )
