"""Batch SQL equivalents of the final results of :mod:`runrate.plans.streams`."""

from runrate.plans.shared_sql import (
    MERGED_SUBSCRIPTIONS,
    PQL_TIMESTAMPS,
    active,
    cents,
    month_start,
)
from runrate.vocabulary import ACCOUNT_ACTIONS, EVENT_NAMES

STREAM_EVENTS_INGEST = f"""
WITH judged AS (
    SELECT *, lower(trim(event_name, ' ')) AS name,
           (account_id NOTNULL AND user_id NOTNULL AND name IN {EVENT_NAMES}) IS TRUE AS accepted
    FROM product_events)
SELECT event_timestamp::DATE AS event_date, count(*) AS rows_read,
       count(*) FILTER (NOT accepted) AS rows_rejected,
       count(DISTINCT (event_timestamp, account_id, user_id, name)) FILTER (accepted)
           AS rows_stored,
       rows_read - rows_rejected - rows_stored AS repeats_dropped
FROM judged GROUP BY 1
"""

STREAM_USAGE_MONTHLY = f"""
SELECT account_id, {month_start("usage_date")} AS usage_month,
       coalesce(sum(billable_units), 0)::BIGINT AS billable_units,
       coalesce(sum(feature_events), 0)::BIGINT AS feature_events,
       count(DISTINCT usage_date) AS active_days,
       count(DISTINCT usage_date) FILTER (api_error_flag) AS error_days,
       max(usage_date) AS last_usage_date
FROM (SELECT DISTINCT * FROM usage_daily) GROUP BY 1, 2
"""

STREAM_ACTIVATION_7D = f"""
WITH dated AS (
    SELECT *, event_timestamp::DATE AS d,
           min(d) FILTER (event_name = 'signup') OVER (PARTITION BY account_id) AS signup_date
    FROM product_events WHERE account_id IS NOT NULL)
SELECT account_id, signup_date,
       min(d) FILTER (event_name IN {ACCOUNT_ACTIONS} AND d - signup_date BETWEEN 0 AND 6)
           AS first_activation_date,
       first_activation_date IS NOT NULL AS activated_7d_flag
FROM dated WHERE signup_date IS NOT NULL GROUP BY 1, 2
"""

STREAM_PQL_ALERTS = f"""
WITH {PQL_TIMESTAMPS}
SELECT account_id, signup AS first_signup_ts, qualified AS qualified_ts,
       if(click = qualified, 'subscribe_click', 'usage') AS reason
FROM moments WHERE qualified IS NOT NULL
"""

STREAM_LIVE_MRR = f"""
WITH {MERGED_SUBSCRIPTIONS}
SELECT plan_id, count(*) AS active_rows, count(DISTINCT account_id) AS accounts,
       coalesce(sum({cents("estimated_monthly_mrr_usd")}), 0) / 100 AS total_mrr
FROM adjusted WHERE {active("DATE '2025-10-31'")} GROUP BY plan_id
"""
