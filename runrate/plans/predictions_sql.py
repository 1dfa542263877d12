"""The results of :mod:`runrate.plans.predictions` that have a closed form, stated in SQL."""

from runrate.plans.shared_sql import SNAPSHOT

_LATEST_MONTH = "(SELECT max(m) FROM months)"

PLAN_MIX_PROJECTION = f"""
WITH RECURSIVE {SNAPSHOT},
existing AS (
    SELECT DISTINCT m, account_id FROM months JOIN subscriptions ON start_date <= m
    WHERE date_diff('month', m, {_LATEST_MONTH}) <= 12),
states AS (
    SELECT m, account_id,
           coalesce(first(plan_id ORDER BY amount DESC, plan_id) FILTER (amount > 0), 'none')
               AS state
    FROM existing LEFT JOIN snapshot USING (m, account_id) GROUP BY ALL),
counted AS (
    SELECT a.state AS origin, b.state AS target, count(*) AS n
    FROM states a JOIN states b ON a.account_id = b.account_id AND b.m = last_day(a.m + 1)
    GROUP BY ALL),
chances AS (
    SELECT origin, target, n / sum(n) OVER (PARTITION BY origin) AS chance FROM counted
    UNION ALL
    SELECT DISTINCT state, state, if(state IN (SELECT origin FROM counted), 0, 1) FROM states),
projected(months_ahead, state, expected_accounts) AS (
    SELECT 0, state, (count(*) FILTER (m = {_LATEST_MONTH}))::DOUBLE FROM states GROUP BY state
    UNION ALL
    SELECT months_ahead + 1, target, sum(expected_accounts * chance)
    FROM projected JOIN chances ON origin = state WHERE months_ahead < 24 GROUP BY ALL)
SELECT * FROM projected
"""
