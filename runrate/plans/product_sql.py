"""SQL equivalents of the plans in :mod:`runrate.plans.product`."""

from runrate.plans.shared_sql import (
    ACCOUNT_FLAGS,
    NORMALISED_EVENTS,
    PQL_TIMESTAMPS,
    PROFILES,
    REPORT_DATE_SQL,
    USER_FLAGS,
    active,
    month_start,
    rounded_ratio,
)
from runrate.vocabulary import EVENT_NAMES, FEATURES


def _activation_rate_columns(digits: int) -> str:
    rate = rounded_ratio("count(*) FILTER (activated)", "count(*)", digits)
    return f"""count(*) AS signups, count(*) FILTER (activated) AS activated_7d,
               {rate} AS activation_rate_7d"""


def _funnel_step_subquery(name: str, previous_step_col: str) -> str:
    return f"""(SELECT min(t) FROM folded e WHERE e.user_id = u.user_id AND name = '{name}'
                AND t BETWEEN {previous_step_col} AND signup + INTERVAL 672 HOUR)"""


ACTIVATION_7D_ACCOUNT = f"""
WITH {ACCOUNT_FLAGS}
SELECT {month_start("signup_date")}::TIMESTAMP AS signup_month, {_activation_rate_columns(2)}
FROM account_flags GROUP BY 1
"""

ACTIVATION_7D_USER = f"""
WITH {USER_FLAGS}
SELECT {month_start("signup")}::TIMESTAMP AS signup_month, {_activation_rate_columns(4)}
FROM user_flags GROUP BY 1
"""

ACTIVATION_7D_CARD = f"""
WITH flags AS (
    SELECT DISTINCT account_id, first_seen_date AS signup_date, EXISTS (
        FROM product_events e
        WHERE e.account_id = a.account_id
          AND event_name IN ('project_create', 'invite_sent', 'file_upload')
          AND event_timestamp BETWEEN first_seen_date AND first_seen_date + INTERVAL 168 HOUR
        )::INT AS activation_flag
    FROM dim_account a WHERE first_seen_date IS NOT NULL)
SELECT *, avg(activation_flag) OVER (PARTITION BY {month_start("signup_date")}) AS cohort_rate
FROM flags
"""

ACTIVATION_BY_SLICE = f"""
WITH {ACCOUNT_FLAGS}, {PROFILES},
described AS (
    SELECT *, coalesce((SELECT first(plan_id ORDER BY start_date, plan_id) FROM subscriptions s
                        WHERE s.account_id = f.account_id), 'unknown') AS plan_id
    FROM account_flags f JOIN profiles USING (account_id) WHERE signup_date IS NOT NULL),
sliced AS (UNPIVOT described ON plan_id, segment, region INTO NAME slice_name VALUE slice_value)
SELECT {month_start("signup_date")}::TIMESTAMP AS signup_month, slice_name, slice_value,
       {_activation_rate_columns(2)}
FROM sliced GROUP BY 1, 2, 3
"""

USER_RETENTION_COHORTS = f"""
WITH {USER_FLAGS},
followed AS (
    SELECT *, unnest(generate_series(0, date_diff('month', signup::DATE, {REPORT_DATE_SQL})))::INT
                  AS months_since
    FROM user_flags),
seen AS (
    SELECT *, EXISTS (FROM folded e WHERE e.user_id = f.user_id
                      AND date_diff('month', signup::DATE, t::DATE) = months_since) AS present
    FROM followed f)
SELECT {month_start("signup")} AS cohort_month, activated, months_since, count(*) AS cohort_users,
       count(*) FILTER (present) AS active_users, active_users / cohort_users AS retention
FROM seen GROUP BY 1, 2, 3
"""

PQL_ACCOUNTS = f"""
WITH {PQL_TIMESTAMPS}
SELECT DISTINCT account_id, {month_start("signup")}::TIMESTAMP AS pql_month
FROM early GROUP BY account_id, signup, name, event_name
HAVING name = 'subscribe_click' OR (name IN ('job_run', 'api_call') AND count(*) >= 3)
"""

PQL_ACCOUNTS_TOTAL = f"""
WITH {PQL_TIMESTAMPS}
SELECT account_id, {month_start("qualified")}::TIMESTAMP AS pql_month
FROM moments WHERE qualified IS NOT NULL
"""

PQL_TO_PAID = f"""
WITH {PQL_TIMESTAMPS},
timed AS (
    SELECT *, (SELECT min(start_date) FROM subscriptions s WHERE s.account_id = moments.account_id
               AND estimated_monthly_mrr_usd > 0) - signup::DATE AS wait
    FROM moments)
SELECT {month_start("signup")} AS cohort_month, qualified IS NOT NULL AS is_pql,
       count(*) AS accounts, count(*) FILTER (wait <= 90) AS converted_90d,
       converted_90d / accounts AS conversion_rate,
       avg(wait) FILTER (wait <= 90) AS avg_days_to_paid
FROM timed WHERE coalesce(wait >= 0, true) GROUP BY 1, 2
"""

PQL_SALES_FOLLOW_UP = f"""
WITH {PQL_TIMESTAMPS},
pursued AS (
    SELECT qualified, min(created_date - qualified::DATE) AS wait, bool_or(stage = 'won') AS sold
    FROM moments q LEFT JOIN opportunities o
        ON o.account_id = q.account_id AND created_date - qualified::DATE BETWEEN 0 AND 30
    WHERE qualified IS NOT NULL GROUP BY q.account_id, qualified)
SELECT {month_start("qualified")} AS pql_month, count(*) AS leads, count(wait) AS followed_up,
       count(*) FILTER (sold) AS won, followed_up / leads AS follow_up_rate,
       avg(wait) AS avg_days_to_deal
FROM pursued GROUP BY 1
"""

PRODUCT_FUNNEL = f"""
WITH {USER_FLAGS},
projects AS (SELECT *, {_funnel_step_subquery("project_create", "signup")} AS project FROM user_signups u),
paywalls AS (SELECT *, {_funnel_step_subquery("paywall_view", "project")} AS paywall FROM projects u),
clicks AS (SELECT *, {_funnel_step_subquery("subscribe_click", "paywall")} AS click FROM paywalls u)
SELECT {month_start("signup")} AS cohort_month, count(*) AS signups,
       count(project) AS created_project, count(paywall) AS viewed_paywall,
       count(click) AS clicked_subscribe, count(click) / count(*) AS conversion_rate
FROM clicks GROUP BY 1
"""

ACTIVE_USERS_ROLLING = """
WITH visits AS (SELECT DISTINCT user_id, event_timestamp::DATE AS seen FROM product_events)
SELECT day AS activity_date, count(DISTINCT user_id) FILTER (seen = day) AS users_1d,
       count(DISTINCT user_id) FILTER (seen >= day - 6) AS users_7d,
       count(DISTINCT user_id) AS users_28d, users_1d / nullif(users_28d, 0) AS stickiness
FROM calendar_day LEFT JOIN visits ON seen BETWEEN day - 27 AND day GROUP BY day
"""

SEAT_UTILISATION = f"""
WITH held AS (
    SELECT account_id, coalesce(sum(seats_committed), 0)::BIGINT AS seats FROM subscriptions
    WHERE plan_id IN ('team', 'pro') AND {active(REPORT_DATE_SQL)} GROUP BY 1),
counted AS (
    SELECT *,
        (SELECT count(DISTINCT user_id) FROM dim_user u WHERE u.account_id = held.account_id)
            AS registered_users,
        (SELECT count(DISTINCT user_id) FROM product_events e WHERE e.account_id = held.account_id
         AND {REPORT_DATE_SQL} - event_timestamp::DATE BETWEEN 0 AND 27) AS active_users
    FROM held)
SELECT *, active_users / nullif(seats, 0) AS utilisation FROM counted
"""

FEATURE_USE_BY_PLAN = f"""
WITH {NORMALISED_EVENTS},
attributed AS (
    SELECT *, (SELECT first(plan_id ORDER BY start_date DESC, plan_id) FROM subscriptions s
               WHERE s.account_id = e.account_id AND {active("e.d")}) AS held
    FROM (SELECT *, t::DATE AS d FROM folded) e)
SELECT {month_start("d")} AS event_month, coalesce(held, 'none') AS plan_id,
       if(name IN {EVENT_NAMES}, name, 'other') AS event_name, count(*) AS event_count,
       count(DISTINCT account_id) AS accounts
FROM attributed GROUP BY 1, 2, 3
"""

ACTIVATION_OUTCOMES = f"""
WITH {ACCOUNT_FLAGS}, {PQL_TIMESTAMPS},
earliest AS (SELECT DISTINCT ON (account_id) * FROM account_flags ORDER BY signup_date NULLS LAST),
payers AS (
    SELECT account_id, min(start_date) AS paid_date FROM subscriptions
    WHERE estimated_monthly_mrr_usd > 0 GROUP BY 1)
SELECT {month_start("signup_date")} AS signup_month, activated, count(*) AS accounts,
       count(qualified) AS pql_accounts,
       count(*) FILTER (paid_date - signup_date <= 90) AS converted_90d,
       pql_accounts / accounts AS pql_rate, converted_90d / accounts AS conversion_rate
FROM earliest LEFT JOIN moments USING (account_id) LEFT JOIN payers USING (account_id)
WHERE signup_date <= coalesce(paid_date, signup_date) GROUP BY 1, 2
"""

USER_SESSIONS_BUILD = f"""
WITH {NORMALISED_EVENTS},
marked AS (
    SELECT *, coalesce(t > lag(t) OVER timeline + INTERVAL 30 MINUTE, true) AS opens
    FROM folded WHERE user_id IS NOT NULL WINDOW timeline AS (PARTITION BY user_id ORDER BY t)),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY t)::INT AS session_number
    FROM marked)
SELECT user_id, session_number, min(t) AS session_start, max(t) AS session_end,
       min(account_id) AS account_id, count(*) AS event_count,
       (count(DISTINCT name) FILTER (name IN {FEATURES}))::INT AS features_used
FROM numbered GROUP BY 1, 2
"""
