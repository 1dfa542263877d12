"""SQL equivalents of the reports in :mod:`runrate.plans.store`."""

from runrate.plans.shared_sql import month_start

_VISIT_WINDOW = "OVER (PARTITION BY user_id, ts::DATE)"

STORE_EVENT_FUNNEL = f"""
WITH typed AS (
    SELECT *, lower(event_type) AS kind FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
seen AS (SELECT *, min(ts) FILTER (kind = 'view') {_VISIT_WINDOW} AS viewed FROM typed),
tried AS (SELECT *, min(ts) FILTER (kind = 'click' AND ts >= viewed) {_VISIT_WINDOW} AS clicked FROM seen)
SELECT ts::DATE AS event_date, count(DISTINCT user_id) AS visitors,
       count(DISTINCT user_id) FILTER (viewed IS NOT NULL) AS viewers,
       count(DISTINCT user_id) FILTER (clicked IS NOT NULL) AS clickers,
       count(DISTINCT user_id) FILTER (kind = 'purchase' AND ts >= clicked) AS buyers,
       buyers / nullif(viewers, 0) AS conversion_rate
FROM tried GROUP BY 1
"""

STORE_ORDER_COHORTS = f"""
WITH placed AS (
    SELECT *, {month_start("min(o_orderdate) OVER (PARTITION BY o_custkey)")} AS cohort_month
    FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
sizes AS (SELECT cohort_month, count(DISTINCT o_custkey) AS cohort_customers FROM placed GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, o_orderdate::DATE)::INT AS months_since,
       cohort_customers, count(DISTINCT o_custkey) AS buyers, count(*) AS order_count,
       coalesce(sum(o_totalprice), 0) AS revenue, buyers / cohort_customers AS retention
FROM placed JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3
"""
