"""SQL equivalents of the queries in :mod:`runrate.plans.preparation`."""

from runrate.plans.shared_sql import LIST_PRICED, REPORT_DATE_SQL, month_start


def _hash_expr(key_expr: str) -> str:
    return f"('0x' || md5({key_expr})[:8])::BIGINT"


SUBSCRIPTIONS_BUILD = f"""
WITH {LIST_PRICED}
SELECT account_id, plan_id, start_date, cancel_date,
       if(plan_id IN ('team', 'pro'), seats_committed, NULL) AS seats_committed,
       if(plan_id = 'usage', monthly_commit_units, NULL) AS monthly_commit_units,
       list_amount / 100 AS estimated_monthly_mrr_usd
FROM list_priced
"""

OPPORTUNITIES_BUILD = """
SELECT DISTINCT ON (opportunity_id) *
FROM (SELECT * REPLACE (if(stage IN ('won', 'lost'), closed_date, NULL) AS closed_date)
      FROM opportunities)
ORDER BY list_position(['discovery', 'evaluation', 'procurement', 'lost', 'won'], stage) DESC,
         closed_date DESC, created_date DESC, amount_usd DESC, account_id DESC, source DESC,
         stage DESC
"""

TICKETS_BUILD = """
SELECT printf('T%07d', row_number() OVER (
           ORDER BY account_id, opened_date, ticket_id, resolved_date NULLS FIRST,
                    csat_score_1_5 NULLS FIRST, category NULLS FIRST)) AS ticket_key, *
FROM (SELECT * REPLACE (if(resolved_date IS NULL, NULL, csat_score_1_5) AS csat_score_1_5)
      FROM tickets)
"""

DATE_SPINE = f"""
SELECT day, {month_start("day")} AS month_start_date, last_day(day) AS month_end_date,
       day = last_day(day) AS is_month_end
FROM (SELECT unnest(generate_series(min(start_date), {REPORT_DATE_SQL}, INTERVAL 1 DAY))::DATE AS day
      FROM subscriptions)
"""

SUBSCRIPTION_DAYS = f"""
SELECT account_id, plan_id, day AS usage_date
FROM subscriptions JOIN calendar_day ON start_date <= day AND day <= ifnull(cancel_date, {REPORT_DATE_SQL})
"""

USER_DAYS = f"""
SELECT account_id, user_id, day AS event_date
FROM dim_user JOIN calendar_day ON created_date <= day WHERE {REPORT_DATE_SQL} - day BETWEEN 0 AND 365
"""

CLAMPED_TERM_DATES = f"""
SELECT account_id, plan_id, start_date, cancel_date,
       least(start_date + 30, {REPORT_DATE_SQL}) AS effective_start_date,
       if(cancel_date IS NULL, NULL, least(greatest(start_date, cancel_date) + 30, {REPORT_DATE_SQL}))
           AS effective_cancel_date
FROM subscriptions
"""

HASH_BUCKET_LABELS = f"""
SELECT DISTINCT account_id, ({_hash_expr("account_id || ':plan'")} % 100)::INT AS bucket,
       if(bucket < 15, 'usage', if(bucket < 35, 'pro', 'team')) AS bucket_label,
       {_hash_expr("account_id")} % 10000 / 10000 AS score,
       if(score < 0.33, 'inbound', if(score < 0.66, 'outbound', 'partner')) AS score_label
FROM dim_account
"""

HASH_SAMPLE_USER_DAYS = f"""
SELECT * FROM product_events
WHERE {_hash_expr("user_id || ':' || event_timestamp::DATE")} % 10000 < 1000
"""

USAGE_DAY_TIMESTAMPS = f"""
SELECT DISTINCT account_id, usage_date,
       {_hash_expr("account_id || ':' || usage_date")} % 10000 / 10000 AS score,
       usage_date + to_seconds(round(score * 86400)) AS usage_timestamp
FROM usage_daily
"""
