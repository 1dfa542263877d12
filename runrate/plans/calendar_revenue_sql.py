"""Reference SQL for the jobs in :mod:`runrate.plans.calendar_revenue`."""

from runrate.plans.shared_sql import (
    MOVEMENT_COLUMNS,
    TERMS,
    REPORT_DATE_SQL,
    month_start,
    rounded_ratio,
)

# Subscriptions active at each calendar month end, keyed by the first day of the month.
CALENDAR_SNAPSHOT = f"""{TERMS},
months AS (SELECT DISTINCT {month_start("day")} AS m FROM calendar_day WHERE day <= {REPORT_DATE_SQL}),
snapshot AS (
    FROM months
    JOIN terms ON start_date <= last_day(m) AND coalesce(last_day(m) <= cancel_date, true))
"""

_MOVEMENTS = f"""{CALENDAR_SNAPSHOT},
pairs AS (
    SELECT live.m, account_id, coalesce(sum(amount) FILTER (s.m < live.m), 0) AS p,
           coalesce(sum(amount) FILTER (s.m = live.m), 0) AS c
    FROM (SELECT DISTINCT m FROM snapshot) live
    JOIN snapshot s ON date_diff('month', s.m, live.m) IN (0, 1) GROUP BY ALL),
moves AS (SELECT *, {MOVEMENT_COLUMNS} FROM pairs)
"""

MRR_MONTH_END_CLOSED = f"""
WITH {CALENDAR_SNAPSHOT}
SELECT m AS month_start_date, last_day(m) AS month_end_date, account_id, plan_id,
       estimated_monthly_mrr_usd AS monthly_recurring_revenue
FROM snapshot
"""

MRR_MOVEMENTS_ACCOUNT = f"""
WITH {_MOVEMENTS}
SELECT m AS month_start_date, account_id, p / 100 AS previous_monthly_revenue,
       c / 100 AS current_monthly_revenue, gained / 100 AS new_revenue,
       expanded / 100 AS expansion_revenue, contracted / 100 AS contraction_revenue,
       churned / 100 AS churned_revenue
FROM moves
"""

ARR_BRIDGE_ANNUALISED = f"""
WITH {_MOVEMENTS}
SELECT m AS month_start_date, 12 * sum(gained) / 100 AS new_arr,
       12 * sum(expanded) / 100 AS expansion_arr, 12 * sum(contracted) / 100 AS contraction_arr,
       12 * sum(churned) / 100 AS churned_arr, 12 * sum(c) / 100 AS ending_arr
FROM moves GROUP BY m
"""

NRR_WATERFALL = f"""
WITH {_MOVEMENTS}
SELECT m AS month_start_date, sum(p) / 100 AS starting_mrr,
       sum(expanded) / 100 AS expansion_revenue, sum(contracted) / 100 AS contraction_revenue,
       sum(churned) / 100 AS churned_revenue,
       {rounded_ratio("sum(p + expanded - contracted - churned)", "sum(p)", 4)} AS nrr
FROM moves WHERE p > 0 GROUP BY m
"""
