"""Tests that approximate reports match exact results within their error bounds."""

import numpy as np
import pytest

from runrate.plans import estimates
from tests.support import run_sql


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_results(data_dir, query):
    """Run a SQL query and return its rows keyed by the first two columns."""
    rows = (tuple(row.values()) for row in run_sql(data_dir, query).to_pylist())
    return {row[:2]: row[2:] for row in rows}


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        """
        WITH periods AS (
            SELECT *, event_timestamp::DATE AS day, date_trunc('month', day)::DATE AS month,
                   min(day) OVER () AS "all"
            FROM product_events)
        SELECT name, value, count(*), count(DISTINCT user_id), count(DISTINCT account_id)
        FROM (UNPIVOT periods ON day, month, "all") GROUP BY 1, 2
        """,
    )
    rows = estimates.approx_active_users(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for row in rows:
        event_count, user_count, account_count = expected[row[:2]]
        assert row.event_count == event_count
        assert row.approx_users == pytest.approx(user_count, rel=0.05, abs=2)
        assert row.approx_accounts == pytest.approx(account_count, rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        """
        SELECT date_trunc('month', usage_date)::DATE, coalesce(plan_id, 'unknown'),
               list(billable_units ORDER BY billable_units)
        FROM usage_daily WHERE billable_units IS NOT NULL GROUP BY 1, 2
        """,
    )
    rows = estimates.approx_usage_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for row in rows:
        units = np.array(expected[row[:2]][0])
        assert (row.row_count, row.max_units) == (len(units), units[-1])
        for q, estimate in (
            (0.5, row.p50_units),
            (0.9, row.p90_units),
            (0.99, row.p99_units),
        ):
            ranks = np.flatnonzero(units == estimate) + 1
            assert np.abs(ranks - q * len(units)).min() <= len(units) / 200 + 1


def test_heavy_hitters_are_complete_and_exclude_low_volume_accounts(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        """
        SELECT date_trunc('month', event_timestamp)::DATE AS month, account_id, count(*),
               (sum(count(*)) OVER (PARTITION BY month))::BIGINT
        FROM product_events WHERE account_id IS NOT NULL GROUP BY 1, 2
        """,
    )
    rows = estimates.approx_heavy_accounts(spark, data_dir).collect()
    heavy_hitters = {
        key for key, (count, total) in expected.items() if count * 100 >= total
    }
    assert heavy_hitters <= {row[:2] for row in rows}
    for row in rows:
        count, total = expected[row[:2]]
        assert row.month_events == total
        assert count <= row.approx_events <= count + total / 1000
        assert count * 200 >= total
