"""Shared SQL fragments for the reference queries, using DuckDB syntax and default job settings.

Each definition is expressed as directly as possible with range joins and subqueries, which keeps
the implementation independent of the Spark jobs tested against it.
"""

from runrate.plans import REPORT_DATE

REPORT_DATE_SQL = f"DATE '{REPORT_DATE}'"


def cents(amount: str) -> str:
    """Return SQL converting dollars to integer cents, rounding the string form and keeping nulls."""
    return f"(({amount})::VARCHAR::DECIMAL(30, 2) * 100)::BIGINT"


def usd(amount: str) -> str:
    """Return SQL converting cents to dollars, treating null as 0."""
    return f"(coalesce({amount}, 0) / 100)"


def rounded_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL for the exact quotient of two integers, rounded half away from zero."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    magnitude = (
        f"(2 * {10**scale} * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))"
    )
    return f"(sign({dividend}) * sign({divisor}) * ({magnitude}) / {10**scale})"


def active(as_of: str) -> str:
    """Return a SQL predicate matching subscriptions that are active on ``as_of``."""
    return f"(start_date <= {as_of} AND coalesce({as_of} < cancel_date, true))"


def month_start(date_expr: str) -> str:
    """Return SQL truncating a date or timestamp to the first day of its month."""
    return f"date_trunc('month', {date_expr})::DATE"


def month_ends(start_date: str) -> str:
    """Return a query for every month end ``m`` from ``start_date`` through the report date."""
    days_sql = f"SELECT unnest(generate_series({start_date}, {REPORT_DATE_SQL}, INTERVAL 1 DAY))::DATE AS m"
    return f"SELECT m FROM ({days_sql}) WHERE m = last_day(m)"


TERMS = f"""
terms AS (SELECT *, coalesce({cents("estimated_monthly_mrr_usd")}, 0) AS amount FROM subscriptions)
"""

# One row per subscription and month end (m) on which it is active.
SNAPSHOT = f"""{TERMS},
months AS ({month_ends("(SELECT min(start_date) FROM subscriptions)")}),
snapshot AS (SELECT * FROM months JOIN terms ON {active("m")})
"""

BALANCES = f"""{SNAPSHOT},
balances AS (
    SELECT m, account_id, sum(amount) AS amount,
           first(plan_id ORDER BY snapshot.amount DESC, plan_id) AS main_plan
    FROM snapshot GROUP BY m, account_id)
"""

MOVEMENT_COLUMNS = """
    if(p = 0 AND c > 0, c, 0) AS gained, if(p > 0 AND c > p, c - p, 0) AS expanded,
    if(c > 0 AND p > c, p - c, 0) AS contracted, if(c = 0 AND p > 0, p, 0) AS churned
"""

# Previous MRR (p), current MRR (c) and MRR movements per account and month end (m).
MOVEMENTS = f"""{BALANCES},
pairs AS (
    SELECT months.m, account_id,
           coalesce(sum(amount) FILTER (b.m < months.m), 0) AS p,
           coalesce(sum(amount) FILTER (b.m = months.m), 0) AS c,
           min(main_plan) FILTER (b.m < months.m) AS plan_before,
           min(main_plan) FILTER (b.m = months.m) AS plan_now
    FROM months JOIN balances b ON date_diff('month', b.m, months.m) IN (0, 1) GROUP BY ALL),
moves AS (SELECT *, coalesce(plan_now, plan_before) AS plan_id, {MOVEMENT_COLUMNS} FROM pairs)
"""

# Segment and region for every account in subscriptions or dim_account.
PROFILES = """
profiles AS (
    SELECT account_id, coalesce(min(segment), 'unknown') AS segment,
           coalesce(min(region), 'unknown') AS region
    FROM (FROM dim_account UNION ALL BY NAME SELECT account_id FROM subscriptions) GROUP BY ALL)
"""

CURRENT_MRR = f"""{TERMS},
mrr_today AS (SELECT account_id, sum(amount) AS amount FROM terms WHERE {active(REPORT_DATE_SQL)} GROUP BY 1)
"""

# Product events with short aliases for the timestamp and the lowercased event name.
NORMALISED_EVENTS = """
folded AS (SELECT *, event_timestamp AS t, lower(event_name) AS name FROM product_events)
"""

ACCOUNT_FLAGS = """
dated_accounts AS (
    SELECT DISTINCT account_id, coalesce(
        (SELECT min(event_timestamp)::DATE FROM product_events e
         WHERE e.account_id = a.account_id AND event_name = 'signup'),
        first_seen_date) AS signup_date
    FROM dim_account a),
account_flags AS (
    SELECT *, EXISTS (
        FROM product_events e
        WHERE e.account_id = a.account_id AND event_timestamp::DATE - signup_date BETWEEN 0 AND 6
          AND event_name IN ('project_create', 'file_upload', 'job_run', 'api_call')) AS activated
    FROM dated_accounts a)
"""

USER_FLAGS = f"""{NORMALISED_EVENTS},
user_signups AS (
    SELECT user_id, min(t) AS signup FROM folded
    WHERE name = 'signup' AND user_id IS NOT NULL GROUP BY 1),
user_flags AS (
    SELECT *, EXISTS (
        FROM folded e
        WHERE e.user_id = u.user_id AND t BETWEEN signup AND signup + INTERVAL 168 HOUR
          AND name IN ('project_create', 'file_upload', 'job_run')) AS activated
    FROM user_signups u)
"""

# Per signed-up account: events in the 28 days after signup, and the timestamps of the first
# subscribe click and the third usage event.
PQL_TIMESTAMPS = f"""{NORMALISED_EVENTS},
early AS (
    SELECT *, min(t) FILTER (name = 'signup') OVER (PARTITION BY account_id) AS signup
    FROM folded WHERE account_id IS NOT NULL
    QUALIFY t BETWEEN signup AND signup + INTERVAL 672 HOUR),
moments AS (
    SELECT account_id, signup, min(t) FILTER (name = 'subscribe_click') AS click,
           (list(t ORDER BY t) FILTER (name IN ('job_run', 'api_call')))[3] AS third_use,
           least(click, third_use) AS qualified
    FROM early GROUP BY account_id, signup)
"""

# Subscriptions with all recorded upserts and deletes applied.
MERGED_SUBSCRIPTIONS = """
winners AS (
    SELECT DISTINCT ON (account_id, plan_id, start_date) * FROM subscription_changes
    WHERE change_type IN ('upsert', 'delete') ORDER BY recorded_at DESC, change_id DESC),
adjusted AS (
    FROM subscriptions ANTI JOIN winners USING (account_id, plan_id, start_date)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, recorded_at, change_type), change_id AS last_change_id
    FROM winners WHERE change_type = 'upsert')
"""

LIST_PRICED = f"""
list_priced AS (
    SELECT s.*, CASE
        WHEN plan_id = 'free' THEN 0
        WHEN plan_id = 'usage'
            THEN {cents("monthly_commit_units::HUGEINT * unit_rate_usd::DECIMAL(18, 10)")}
        WHEN plan_id IN ('team', 'pro')
            THEN {cents("seats_committed::HUGEINT * list_price_month::DECIMAL(18, 10)")}
        END AS list_amount
    FROM subscriptions s LEFT JOIN dim_plan USING (plan_id))
"""
