"""SQL equivalents of the summaries returned by :mod:`runrate.plans.marts`."""

from runrate.plans.calendar_revenue_sql import CALENDAR_SNAPSHOT
from runrate.plans.shared_sql import MOVEMENTS, USER_FLAGS, month_start, usd

REVENUE_MART_BUILD = f"""
WITH {MOVEMENTS}
SELECT m AS month_end_date, count(*) FILTER (c > 0) AS paying_accounts,
       {usd("sum(p)")} AS starting_mrr, {usd("sum(gained)")} AS new_mrr,
       {usd("sum(expanded)")} AS expansion_mrr, {usd("sum(contracted)")} AS contraction_mrr,
       {usd("sum(churned)")} AS churned_mrr, {usd("sum(c)")} AS ending_mrr,
       {usd("12 * sum(gained + expanded - contracted - churned)")} AS net_new_arr,
       sum(p + expanded - contracted - churned) FILTER (p > 0) / sum(p) FILTER (p > 0) AS nrr,
       sum(p - contracted - churned) FILTER (p > 0) / sum(p) FILTER (p > 0) AS grr
FROM months LEFT JOIN moves USING (m) GROUP BY m
"""

CLOSED_MART_BUILD = f"""
WITH {CALENDAR_SNAPSHOT}, {USER_FLAGS},
revenue AS (
    SELECT m AS month_start_date, count(account_id) AS snapshot_rows,
           count(DISTINCT account_id) AS accounts, {usd("12 * sum(amount)")} AS ending_arr
    FROM months LEFT JOIN snapshot USING (m) GROUP BY m),
people AS (
    SELECT m AS month_start_date, count(user_id) AS signups,
           count(*) FILTER (activated) AS activated_7d
    FROM months LEFT JOIN user_flags ON m = {month_start("signup")} GROUP BY m)
SELECT * FROM revenue JOIN people USING (month_start_date)
"""
