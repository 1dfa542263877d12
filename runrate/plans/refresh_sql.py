"""SQL equivalent of the plan in :mod:`runrate.plans.refresh`."""

from runrate.plans.shared_sql import (
    MERGED_SUBSCRIPTIONS,
    active,
    cents,
    month_ends,
    usd,
)

WAREHOUSE_REFRESH = f"""
WITH {MERGED_SUBSCRIPTIONS},
kept AS (
    SELECT *, {cents("estimated_monthly_mrr_usd")} AS amount FROM adjusted
    WHERE estimated_monthly_mrr_usd IS NOT NULL OR last_change_id IS NOT NULL),
months AS ({month_ends("(SELECT min(start_date) FROM kept)")}),
people AS (
    SELECT last_day(min(event_timestamp)) AS joined FROM product_events
    WHERE lower(event_name) = 'signup' AND account_id IS NOT NULL AND user_id IS NOT NULL
    GROUP BY user_id)
SELECT m AS month_end_date, count(account_id) AS snapshot_rows,
       count(*) FILTER (estimated_monthly_mrr_usd < 0) AS negative_rows,
       {usd("12 * sum(amount)")} AS ending_arr,
       (SELECT count(*) FROM people WHERE joined = m) AS signups
FROM months LEFT JOIN kept ON {active("m")} GROUP BY m
"""
