"""SQL equivalents of the reports in :mod:`runrate.plans.revenue`."""

from runrate.plans.shared_sql import (
    BALANCES,
    MOVEMENTS,
    PROFILES,
    SNAPSHOT,
    TERMS,
    REPORT_DATE_SQL,
    active,
    cents,
    usd,
)

_AMOUNT = cents("estimated_monthly_mrr_usd")
_ARR_STEPS = """
    12 * sum(p) / 100 AS starting_arr, 12 * sum(gained) / 100 AS new_arr,
    12 * sum(expanded) / 100 AS expansion_arr, 12 * sum(contracted) / 100 AS contraction_arr,
    12 * sum(churned) / 100 AS churned_arr, 12 * sum(c) / 100 AS ending_arr
"""
_MOVEMENT_TYPE = """
    CASE WHEN churned > 0 THEN 'churn' WHEN gained > 0 THEN 'new'
         ELSE ['contraction', 'flat', 'expansion'][sign(c - p) + 2] END AS movement_type
"""

MRR_AS_OF_COMPANY = f"""
SELECT as_of_date, count(*) AS active_rows, count(DISTINCT account_id) AS distinct_accounts,
       sum({_AMOUNT}) / 100 AS total_mrr
FROM (SELECT *, DATE '2025-08-30' AS as_of_date FROM subscriptions)
WHERE {active("as_of_date")} GROUP BY as_of_date
"""

MRR_AS_OF_BY_PLAN = f"""
SELECT plan_id, count(*) AS active_rows_per_plan,
       count(DISTINCT account_id) AS distinct_accounts_per_plan,
       sum({_AMOUNT}) / 100 AS total_mrr_per_plan,
       avg({_AMOUNT}) / 100 AS avg_mrr_per_active_account_per_plan
FROM subscriptions WHERE {active("DATE '2025-08-30'")} GROUP BY plan_id
"""

ACTIVE_ON = f"""
SELECT account_id, plan_id, start_date, cancel_date,
       start_date <= d AND coalesce(d <= cancel_date, true) AS active_closed,
       {active("d")} AS active_half_open
FROM (SELECT *, DATE '2025-08-31' AS d FROM subscriptions)
"""

MRR_MONTH_END_ACCOUNT = f"""
WITH {SNAPSHOT}
SELECT date_trunc('month', m)::DATE AS month_start_date, m AS month_end_date, account_id, plan_id,
       estimated_monthly_mrr_usd AS monthly_recurring_revenue
FROM snapshot
"""

MRR_DAILY_RUN_RATE = f"""
WITH {TERMS},
eves AS (
    SELECT day, coalesce(sum(amount), 0) AS eve
    FROM calendar_day LEFT JOIN terms ON {active("day - 1")} GROUP BY day)
SELECT day AS as_of_date, count(account_id) AS active_rows,
       count(DISTINCT account_id) AS distinct_accounts, {usd("sum(amount)")} AS total_mrr,
       {usd("12 * sum(amount)")} AS arr, (coalesce(sum(amount), 0) - eve) / 100 AS change_mrr
FROM eves LEFT JOIN terms ON {active("day")} GROUP BY day, eve
"""

MRR_MOVEMENTS = f"""
WITH {MOVEMENTS}
SELECT m AS month_end_date, account_id, plan_id, {_MOVEMENT_TYPE},
       p / 100 AS previous_month_mrr, c / 100 AS current_month_mrr, gained / 100 AS new_mrr,
       churned / 100 AS churned_mrr, expanded / 100 AS expansion_mrr,
       contracted / 100 AS contraction_mrr, if(c = p, greatest(c, 0), 0) / 100 AS flat_mrr
FROM moves
"""

MOVEMENTS_COMPANY = f"""
WITH {MOVEMENTS}
SELECT m AS month_end_date, {_MOVEMENT_TYPE}, count(*) AS accounts, sum(p) / 100 AS previous_mrr,
       sum(c) / 100 AS current_mrr, sum(c - p) / 100 AS change_mrr,
       count(*) / (SELECT nullif(count(*), 0) FROM moves o WHERE o.m = moves.m AND o.p > 0)
           AS share_of_starting_accounts
FROM moves GROUP BY m, movement_type
"""

MRR_REACTIVATIONS = f"""
WITH {MOVEMENTS},
arrivals AS (
    SELECT m, c, EXISTS (FROM moves o WHERE o.account_id = a.account_id AND o.m < a.m AND o.c > 0)
                     AS known
    FROM moves a WHERE gained > 0)
SELECT m AS month_end_date, count(*) FILTER (NOT known) AS first_time_accounts,
       count(*) FILTER (known) AS returning_accounts,
       {usd("sum(c) FILTER (NOT known)")} AS first_time_mrr,
       {usd("sum(c) FILTER (known)")} AS returning_mrr
FROM arrivals GROUP BY m
"""

TOP_MRR_MOVERS = f"""
WITH {MOVEMENTS}
SELECT m AS month_end_date, if(c > p, 'gain', 'loss') AS direction,
       row_number() OVER (PARTITION BY m, c > p ORDER BY abs(c - p) DESC, account_id)::INT
           AS mover_rank,
       account_id, p / 100 AS previous_mrr, c / 100 AS current_mrr, (c - p) / 100 AS change_mrr
FROM moves WHERE c <> p QUALIFY mover_rank <= 10
"""

PLAN_MIGRATIONS = f"""
WITH {MOVEMENTS}
SELECT m AS month_end_date, coalesce(plan_before, 'none') AS from_plan,
       coalesce(plan_now, 'none') AS to_plan, count(*) AS accounts,
       sum(p) / 100 AS previous_mrr, sum(c) / 100 AS current_mrr
FROM moves GROUP BY ALL
"""

ARR_BRIDGE = f"""
WITH {MOVEMENTS}
SELECT m AS month_end_date, {_ARR_STEPS},
       12 * sum(gained + expanded - contracted - churned) / 100 AS net_new_arr,
       12 * sum(c - p - gained - expanded + contracted + churned) / 100 AS recon_diff
FROM moves GROUP BY m
"""

ARR_BRIDGE_BY_SLICE = f"""
WITH {MOVEMENTS}, {PROFILES}
SELECT m AS month_end_date, plan_id, segment, region, {_ARR_STEPS}
FROM moves JOIN profiles USING (account_id) GROUP BY ALL
"""

ACV_BAND_MOVEMENTS = f"""
WITH {MOVEMENTS},
edges(usd) AS (VALUES (1000), (5000), (25000), (100000)),
banded AS (
    SELECT *, (SELECT count(*) FROM edges WHERE 100 * usd <= 12 * if(c = 0, p, c))::INT AS acv_band
    FROM moves)
SELECT m AS month_end_date, acv_band, count(*) AS accounts, sum(p) / 100 AS starting_mrr,
       sum(gained) / 100 AS new_mrr, sum(expanded) / 100 AS expansion_mrr,
       sum(contracted) / 100 AS contraction_mrr, sum(churned) / 100 AS churned_mrr,
       sum(c) / 100 AS ending_mrr
FROM banded GROUP BY ALL
"""

PLAN_MIX = f"""
WITH {SNAPSHOT}
SELECT months.m AS month_end_date, plan_name,
       {usd("sum(amount) FILTER (s.m = months.m)")} AS total_mrr
FROM months JOIN snapshot s ON date_diff('month', s.m, months.m) IN (0, 1)
JOIN dim_plan USING (plan_id) GROUP BY ALL
"""

PLAN_MIX_SHARE = f"""
WITH {SNAPSHOT}, company AS (SELECT m, sum(amount) AS whole FROM snapshot GROUP BY m)
SELECT m AS month_end_date, plan_id, count(DISTINCT account_id) AS accounts,
       sum(amount) / 100 AS plan_mrr, whole / 100 AS company_mrr,
       sum(amount) / nullif(whole, 0) AS mrr_share
FROM snapshot JOIN company USING (m) GROUP BY m, plan_id, whole
"""

MRR_BY_SLICE = f"""
WITH {SNAPSHOT}, {PROFILES}
SELECT m AS month_end_date, grouping(s.plan_id, a.segment, a.region)::INT AS slice_level,
       coalesce(s.plan_id, 'all') AS plan_id, coalesce(a.segment, 'all') AS segment,
       coalesce(a.region, 'all') AS region, count(DISTINCT account_id) AS accounts,
       sum(amount) / 100 AS total_mrr
FROM snapshot s JOIN profiles a USING (account_id)
GROUP BY m, CUBE (s.plan_id, a.segment, a.region)
"""

MRR_CONCENTRATION = f"""
WITH {BALANCES},
ranked AS (
    SELECT m, amount, row_number() OVER largest AS place,
           sum(amount) OVER largest - amount AS above, sum(amount) OVER (PARTITION BY m) AS whole
    FROM balances WHERE amount > 0
    WINDOW largest AS (PARTITION BY m ORDER BY amount DESC, account_id))
SELECT m AS month_end_date, count(*) AS paying_accounts, whole / 100 AS total_mrr,
       sum(amount) FILTER (place <= 10) / whole AS top10_share,
       count(*) FILTER (5 * above < 4 * whole) AS accounts_for_80_pct,
       sum((amount / whole) ** 2) AS hhi
FROM ranked GROUP BY m, whole
"""

PLAN_CATALOG_REPRICING = f"""
WITH {TERMS},
catalogue(plan_id, pricing_model, price_cents) AS (
    VALUES ('free', 'seat', 0), ('team', 'seat', 2000), ('pro', 'seat', 5000),
           ('usage', 'usage', 2)),
summed AS (
    SELECT catalogue.*, count(account_id) AS active_rows, coalesce(sum(amount), 0) AS agreed,
           coalesce(sum(if(plan_id = 'usage', monthly_commit_units, seats_committed)), 0) AS units
    FROM catalogue LEFT JOIN (FROM terms WHERE {active(REPORT_DATE_SQL)}) USING (plan_id) GROUP BY ALL)
SELECT plan_id, pricing_model, price_cents / 100 AS price, active_rows, units::BIGINT AS quantity,
       agreed / 100 AS stored_mrr, units * price_cents / 100 AS catalog_mrr,
       (units * price_cents - agreed) / 100 AS change_mrr
FROM summed
"""

MRR_MIX_AS_OF = f"""
WITH {TERMS}, {PROFILES},
held AS (
    SELECT account_id, if(plan_id IN (SELECT plan_id FROM dim_plan), plan_id, 'unknown') AS plan_id,
           amount, 'all' AS company, segment, region
    FROM terms JOIN profiles USING (account_id)
    WHERE plan_id <> 'free' AND {active("DATE '2025-08-30'")}),
cells AS (
    SELECT slice_name, slice_value, plan_id, count(DISTINCT account_id) AS accounts,
           sum(amount) AS own, sum(own) OVER (PARTITION BY slice_name, slice_value) AS in_slice,
           (SELECT sum(amount) FROM held) AS overall
    FROM (UNPIVOT held ON company, segment, region INTO NAME slice_name VALUE slice_value)
    GROUP BY 1, 2, 3)
SELECT DATE '2025-08-30' AS as_of_date, slice_name, slice_value, plan_id, accounts,
       own / 100 AS plan_mrr, in_slice / 100 AS slice_mrr, overall / 100 AS company_mrr,
       own / nullif(in_slice, 0) AS plan_share, in_slice / nullif(overall, 0) AS slice_share
FROM cells
"""
