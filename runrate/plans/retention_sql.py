"""SQL equivalents of the plans in :mod:`runrate.plans.retention`."""

from runrate.plans.shared_sql import (
    BALANCES,
    MOVEMENTS,
    PROFILES,
    month_start,
    rounded_ratio,
    usd,
)

NRR_MONTHLY = f"""
WITH {MOVEMENTS}
SELECT m AS month_end_date, {rounded_ratio("100 * sum(c - gained)", "sum(p)", 2)} AS current_month_nrr
FROM moves GROUP BY m
"""

NRR_GRR_BY_SLICE = f"""
WITH {MOVEMENTS}, {PROFILES},
sliced AS (
    UNPIVOT (SELECT *, 'all' AS company FROM moves JOIN profiles USING (account_id) WHERE p > 0)
    ON plan_id, segment, region, company INTO NAME slice_name VALUE slice_value)
SELECT m AS month_end_date, slice_name, slice_value, sum(p) / 100 AS starting_mrr,
       sum(expanded) / 100 AS expansion_mrr, sum(contracted + churned) / 100 AS lost_mrr,
       sum(p + expanded - contracted - churned) / sum(p) AS nrr,
       sum(p - contracted - churned) / sum(p) AS grr
FROM sliced GROUP BY ALL
"""

NRR_TRAILING_12M = f"""
WITH {BALANCES},
compared AS (
    SELECT months.m, past.amount AS p, greatest(present.amount, 0) AS c
    FROM months JOIN balances past ON date_diff('month', past.m, months.m) = 12 AND past.amount > 0
    LEFT JOIN balances present ON present.m = months.m AND present.account_id = past.account_id)
SELECT m AS month_end_date, count(*) AS base_accounts, count(*) FILTER (c > 0) AS retained_accounts,
       sum(p) / 100 AS starting_mrr, sum(c) / 100 AS ending_mrr, sum(c) / sum(p) AS nrr,
       sum(least(p, c)) / sum(p) AS grr
FROM compared GROUP BY m
"""

REVENUE_COHORT_RETENTION = f"""
WITH {BALANCES},
paying AS (SELECT *, min(m) OVER (PARTITION BY account_id) AS entry FROM balances WHERE amount > 0),
cohorts AS (
    SELECT entry, count(*) AS size, sum(amount) AS initial FROM paying WHERE m = entry GROUP BY 1),
grid AS (FROM cohorts JOIN months ON m >= entry)
SELECT {month_start("entry")} AS cohort_month, date_diff('month', entry, m)::INT AS months_since,
       size AS cohort_accounts, count(account_id) AS paying_accounts, {usd("sum(amount)")} AS mrr,
       count(account_id) / size AS logo_retention,
       coalesce(sum(amount), 0) / initial AS revenue_retention
FROM grid LEFT JOIN paying USING (entry, m) GROUP BY entry, m, size, initial
"""

ACCOUNT_SURVIVAL = f"""
WITH {BALANCES}, {PROFILES},
entries AS (SELECT account_id, min(m) AS entry FROM balances WHERE amount > 0 GROUP BY 1),
followed AS (
    SELECT account_id, date_diff('month', entry, m)::INT AS tenure_months,
           coalesce(amount, 0) <= 0 AS gone
    FROM (FROM entries JOIN months ON m > entry) LEFT JOIN balances USING (account_id, m)
    QUALIFY coalesce(m <= min(m) FILTER (gone) OVER (PARTITION BY account_id), true)),
counted AS (
    SELECT segment, tenure_months, count(*) AS at_risk, count(*) FILTER (gone) AS churned
    FROM followed JOIN profiles USING (account_id) GROUP BY ALL)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY segment ORDER BY tenure_months)
              AS survival
FROM counted
"""
