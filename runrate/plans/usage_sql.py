"""SQL equivalents of the reports in :mod:`runrate.plans.usage`."""

from runrate.plans.shared_sql import (
    NORMALISED_EVENTS,
    CURRENT_MRR,
    TERMS,
    REPORT_DATE_SQL,
    active,
    cents,
)

USAGE_ROLLUP_DAILY = f"""
WITH {NORMALISED_EVENTS}
SELECT account_id, t::DATE AS usage_date,
       count(*) FILTER (name IN ('job_run', 'api_call')) AS billable_units,
       count(*) AS feature_events, count(DISTINCT user_id) AS active_users,
       count(*) FILTER (starts_with(name, 'api_error')) > 0 AS api_error_flag
FROM folded WHERE account_id IS NOT NULL GROUP BY 1, 2
"""

USAGE_ZERO_FILL = """
WITH starts AS (SELECT account_id, min(first_seen_date) AS seen FROM dim_account GROUP BY 1),
grid AS (
    SELECT account_id, day AS usage_date
    FROM starts JOIN calendar_day ON seen IS NULL OR day >= seen)
SELECT account_id, usage_date, coalesce(sum(billable_units), 0)::BIGINT AS billable_units,
       coalesce(sum(feature_events), 0)::BIGINT AS feature_events,
       count(*) FILTER (api_error_flag) > 0 AS api_error_flag, count(u.account_id) > 0 AS has_usage
FROM grid LEFT JOIN usage_daily u USING (account_id, usage_date) GROUP BY 1, 2
"""

USAGE_VS_COMMIT = f"""
WITH promised AS (
    SELECT day AS month_end_date, account_id,
           coalesce(sum(monthly_commit_units), 0)::BIGINT AS committed_units
    FROM calendar_day JOIN subscriptions ON {active("day")}
    WHERE day = last_day(day) AND plan_id = 'usage' GROUP BY 1, 2),
consumed AS (
    SELECT last_day(usage_date) AS month_end_date, account_id, sum(billable_units) AS units
    FROM (SELECT DISTINCT * FROM usage_daily WHERE plan_id = 'usage') GROUP BY 1, 2),
compared AS (
    SELECT promised.*, coalesce(units, 0)::BIGINT AS used_units,
           used_units / nullif(committed_units, 0) AS utilisation,
           greatest(used_units - committed_units, 0) AS overage_units
    FROM promised LEFT JOIN consumed USING (month_end_date, account_id))
SELECT compared.*,
       {cents("overage_units::HUGEINT * unit_rate_usd::DECIMAL(18, 10)")} / 100 AS overage_usd
FROM compared LEFT JOIN dim_plan ON plan_id = 'usage'
"""

PRE_CHURN_SIGNALS = f"""
WITH {CURRENT_MRR},
aged AS (SELECT *, {REPORT_DATE_SQL} - usage_date AS age FROM usage_daily WHERE usage_date <= {REPORT_DATE_SQL})
SELECT account_id, amount / 100 AS mrr,
       coalesce(sum(feature_events) FILTER (age < 28), 0)::BIGINT AS recent_events,
       coalesce(sum(feature_events) FILTER (age BETWEEN 28 AND 55), 0)::BIGINT AS prior_events,
       min(age)::INT AS days_silent,
       2 * recent_events < prior_events OR days_silent IS NULL OR days_silent >= 14 AS at_risk
FROM mrr_today LEFT JOIN aged USING (account_id) WHERE amount > 0 GROUP BY account_id, amount
"""

API_ERROR_STREAKS = """
WITH error_dates AS (
    SELECT account_id, usage_date, coalesce(sum(billable_units), 0) AS units
    FROM usage_daily GROUP BY 1, 2 HAVING bool_or(api_error_flag)),
starts AS (
    SELECT account_id, usage_date AS streak_start FROM error_dates
    EXCEPT SELECT account_id, usage_date + 1 FROM error_dates)
SELECT d.account_id, streak_start, max(usage_date) AS streak_end, count(*) AS error_days,
       sum(units)::BIGINT AS billable_units
FROM error_dates d ASOF JOIN starts s ON d.account_id = s.account_id AND usage_date >= streak_start
GROUP BY 1, 2 HAVING count(*) >= 3
"""

SERVICE_INCIDENTS = f"""
WITH {TERMS},
daily AS (
    SELECT usage_date AS d, count(DISTINCT account_id) AS reporting,
           count(DISTINCT account_id) FILTER (api_error_flag) AS failing
    FROM usage_daily GROUP BY 1),
alarms AS (
    SELECT a.d, a.failing / a.reporting AS share
    FROM daily a JOIN daily b ON a.d - b.d BETWEEN 1 AND 28
    WHERE a.failing >= 5 GROUP BY a.d, a.failing, a.reporting
    HAVING count(*) >= 7 AND a.failing * sum(b.reporting) > 3 * sum(b.failing) * a.reporting),
incidents AS (
    SELECT min(d) AS incident_start, max(d) AS incident_end, max(share) AS peak_error_share
    FROM (SELECT *, d - row_number() OVER (ORDER BY d)::INT AS run FROM alarms) GROUP BY run),
hit AS (
    SELECT DISTINCT incident_start AS began, account_id FROM incidents
    JOIN usage_daily ON api_error_flag AND usage_date BETWEEN incident_start AND incident_end)
SELECT *, (SELECT count(*) FROM hit WHERE began = incident_start) AS accounts_hit,
       (SELECT coalesce(sum(amount), 0) / 100 FROM hit JOIN terms USING (account_id)
        WHERE began = incident_start AND {active("began")}) AS mrr_hit,
       (SELECT count(DISTINCT ticket_id) FROM hit JOIN tickets USING (account_id)
        WHERE began = incident_start AND category = 'bug'
          AND opened_date BETWEEN began AND incident_end) AS bug_tickets
FROM incidents
"""
