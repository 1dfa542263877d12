"""Reference SQL for the jobs in :mod:`runrate.plans.changes`."""

from runrate.plans.shared_sql import (
    MERGED_SUBSCRIPTIONS,
    active,
    cents,
    month_ends,
    usd,
)

SUBSCRIPTIONS_UPSERT = f"WITH {MERGED_SUBSCRIPTIONS} SELECT * FROM adjusted"

_AMOUNT = cents("estimated_monthly_mrr_usd")

MRR_RESTATEMENT = f"""
WITH {MERGED_SUBSCRIPTIONS},
versions AS (
    SELECT *, false AS is_new FROM subscriptions
    UNION ALL BY NAME SELECT *, true AS is_new FROM adjusted),
months AS ({month_ends("(SELECT min(start_date) FROM versions)")}),
compared AS (
    SELECT m, account_id, coalesce(sum({_AMOUNT}) FILTER (NOT is_new), 0) AS reported,
           coalesce(sum({_AMOUNT}) FILTER (is_new), 0) AS restated
    FROM months JOIN versions ON {active("m")} GROUP BY ALL)
SELECT m AS month_end_date, {usd("sum(reported)")} AS reported_mrr,
       {usd("sum(restated)")} AS restated_mrr, {usd("sum(restated - reported)")} AS difference_mrr,
       count(*) FILTER (reported <> restated) AS accounts_changed
FROM months LEFT JOIN compared USING (m) GROUP BY m
"""
