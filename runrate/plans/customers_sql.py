"""SQL equivalents of the queries in :mod:`runrate.plans.customers`."""

from runrate.plans.shared_sql import (
    BALANCES,
    CURRENT_MRR,
    SNAPSHOT,
    TERMS,
    REPORT_DATE_SQL,
    active,
    cents,
    month_ends,
    month_start,
    usd,
)
from runrate.vocabulary import OPEN_STAGES, TICKET_CATEGORIES

_DEAL_CENTS = cents("amount_usd")


def _account_subquery(agg_expr: str, table: str, condition: str) -> str:
    return f"(SELECT {agg_expr} FROM {table} f WHERE f.account_id = a.account_id AND {condition})"


def _in_month_to_date(date_col: str) -> str:
    return (
        f"{date_col}::DATE BETWEEN {month_start(REPORT_DATE_SQL)} AND {REPORT_DATE_SQL}"
    )


OPPORTUNITY_CONVERSION = f"""
SELECT date_trunc('quarter', created_date)::DATE AS created_quarter,
       coalesce(source, 'unknown') AS source, count(*) AS deals,
       count(*) FILTER (stage = 'won') AS won_deals, count(*) FILTER (stage = 'lost') AS lost_deals,
       won_deals / nullif(won_deals + lost_deals, 0) AS win_rate,
       coalesce(sum({_DEAL_CENTS}) FILTER (stage = 'won'), 0) / 100 AS won_usd,
       avg(closed_date - created_date) FILTER (stage = 'won' AND closed_date >= created_date)
           AS avg_days_to_win
FROM opportunities GROUP BY 1, 2
"""

OPEN_DEALS_MONTH_END = f"""
WITH months AS ({month_ends("(SELECT min(created_date) FROM opportunities)")})
SELECT m AS month_end_date, coalesce(source, 'unknown') AS source, count(*) AS open_deals,
       coalesce(sum({_DEAL_CENTS}), 0) / 100 AS open_usd, avg(m - created_date) AS avg_age_days,
       count(*) FILTER (m - created_date > 120) AS stale_deals
FROM months JOIN opportunities ON created_date <= m
WHERE coalesce(stage, '') NOT IN ('won', 'lost') OR closed_date > m GROUP BY 1, 2
"""

_ACQUISITION = f"""
posted AS (
    SELECT DISTINCT *, coalesce({_DEAL_CENTS}, 0) AS spent FROM acquisition_spend
    WHERE spend_date <= {REPORT_DATE_SQL}),
acquired AS (
    SELECT DISTINCT ON (account_id) account_id, start_date AS paid_date, sum(amount) AS first_mrr
    FROM terms
    WHERE estimated_monthly_mrr_usd > 0 AND start_date <= {REPORT_DATE_SQL} AND {active("start_date")}
    GROUP BY account_id, start_date ORDER BY start_date)
"""

CAC_PAYBACK = f"""
WITH {SNAPSHOT}, {_ACQUISITION},
members AS (
    SELECT account_id, {month_start("min(first_seen_date)")} AS cohort_month
    FROM dim_account GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS listed FROM members GROUP BY 1),
costs AS (
    SELECT coalesce(members.cohort_month, {month_start("spend_date")}) AS cohort_month,
           sum(spent) FILTER (members.cohort_month IS NULL) AS shared,
           sum(spent) FILTER (spend_date > paid_date) AS later, sum(spent) AS everything
    FROM posted LEFT JOIN members USING (account_id) LEFT JOIN acquired USING (account_id)
    WHERE members.cohort_month IS NOT NULL OR coalesce(spend_date <= paid_date, true) GROUP BY 1),
cohorts AS (
    SELECT *, coalesce(everything, 0) - coalesce(later, 0) AS outlay
    FROM sizes FULL JOIN costs USING (cohort_month) WHERE last_day(cohort_month) <= {REPORT_DATE_SQL}),
paying AS (
    SELECT account_id, m, sum(amount) AS mrr,
           sum(round(amount * coalesce(gross_margin, 0)::DECIMAL(7, 6))::BIGINT) AS margin
    FROM snapshot LEFT JOIN plan_margin USING (plan_id) GROUP BY ALL HAVING mrr > 0),
earnings AS (
    SELECT cohort_month, mrr, margin, m = min(m) OVER (PARTITION BY account_id) AS entering,
           greatest(date_diff('month', cohort_month, m), 0)::INT AS age
    FROM members JOIN paying USING (account_id)),
accumulated AS (
    SELECT *, sum(margin) OVER (PARTITION BY cohort_month ORDER BY age) AS so_far FROM earnings)
SELECT cohort_month, coalesce(listed, 0) AS accounts, count(*) FILTER (entering) AS customers,
       (outlay - coalesce(shared, 0)) / 100 AS direct_cost_usd, {usd("shared")} AS shared_cost_usd,
       outlay / 100 AS acquisition_cost_usd, outlay / 100 / nullif(customers, 0) AS cac_usd,
       {usd("sum(mrr) FILTER (entering)")} AS new_mrr,
       outlay / nullif(sum(margin) FILTER (entering), 0) AS payback_months,
       coalesce(sum(margin), 0) / nullif(outlay, 0) AS recovered_share,
       if(outlay <= 0, 0, min(age) FILTER (so_far >= outlay)) AS months_to_recover,
       {usd("later")} AS later_spend_usd
FROM cohorts LEFT JOIN accumulated USING (cohort_month)
GROUP BY cohort_month, listed, outlay, shared, later
"""

SOURCE_ATTRIBUTION = f"""
WITH {TERMS}, {_ACQUISITION},
touches AS (
    SELECT DISTINCT a.*, opportunity_id,
           if(opportunity_id IS NULL, 'self_serve', coalesce(source, 'unknown')) AS source
    FROM acquired a
    LEFT JOIN opportunities o ON o.account_id = a.account_id AND created_date <= paid_date),
facts AS (
    SELECT paid_date AS d, source, first_mrr, 1 / count(*) OVER (PARTITION BY account_id) AS share
    FROM touches
    UNION ALL BY NAME
    SELECT spend_date AS d, coalesce(source, 'unknown') AS source, spent FROM posted)
SELECT date_trunc('quarter', d)::DATE AS quarter_start, source,
       coalesce(sum(share), 0) AS new_customers, {usd("12 * sum(share * first_mrr)")} AS new_arr,
       {usd("sum(spent)")} AS spend_usd,
       if(spend_usd > 0, new_arr / spend_usd, NULL) AS arr_per_dollar
FROM facts GROUP BY 1, 2
"""

SUPPORT_VS_RETENTION = f"""
WITH {BALANCES},
requests AS (
    SELECT account_id, ticket_id, min(opened_date) AS opened, min(resolved_date) AS resolved,
           min(csat_score_1_5) AS score
    FROM tickets GROUP BY ALL),
followed AS (
    SELECT m, b.account_id, amount AS p, count(ticket_id) AS raised,
           CASE WHEN raised = 0 THEN 'no_tickets'
                WHEN bool_or(resolved <= m AND score IN (1, 2)) THEN 'unhappy'
                WHEN max(least(resolved, m) - opened) > 14 THEN 'slow' ELSE 'fine' END AS experience
    FROM balances b LEFT JOIN requests r
        ON r.account_id = b.account_id AND date_trunc('quarter', opened) = date_trunc('quarter', m)
    WHERE amount > 0 AND month(m) % 3 = 0 AND last_day(m + INTERVAL 3 MONTH) <= {REPORT_DATE_SQL}
    GROUP BY m, b.account_id, amount),
outcomes AS (
    SELECT f.*, greatest(amount, 0) AS c FROM followed f
    LEFT JOIN balances b ON b.account_id = f.account_id AND date_diff('month', f.m, b.m) = 3)
SELECT m AS quarter_end_date, experience, count(*) AS accounts, sum(raised)::BIGINT AS ticket_count,
       count(*) FILTER (c = 0) AS churned_accounts, count(*) FILTER (c > p) AS expanded_accounts,
       sum(p) / 100 AS starting_mrr, sum(c) / 100 AS ending_mrr,
       churned_accounts / accounts AS churn_rate, expanded_accounts / accounts AS expansion_rate,
       sum(c) / sum(p) AS nrr
FROM outcomes GROUP BY 1, 2
"""

TICKET_RESOLUTION_CSAT = f"""
SELECT {month_start("opened_date")} AS opened_month,
       if(category IN {TICKET_CATEGORIES}, category, 'other') AS category,
       count(*) AS opened_tickets, count(*) FILTER (took >= 0) AS resolved_tickets,
       count(*) FILTER (took BETWEEN 0 AND 14) AS resolved_within_14d,
       median(took) FILTER (took >= 0) AS median_days,
       avg(csat_score_1_5) FILTER (took >= 0 AND csat_score_1_5 BETWEEN 1 AND 5) AS avg_csat
FROM (SELECT *, resolved_date - opened_date AS took FROM tickets) GROUP BY 1, 2
"""

_UNITS = _account_subquery(
    "sum(billable_units)", "usage_daily", _in_month_to_date("usage_date")
)
_ERROR_DAYS = _account_subquery(
    "count(DISTINCT usage_date) FILTER (api_error_flag)",
    "usage_daily",
    _in_month_to_date("usage_date"),
)
_USERS = _account_subquery(
    "count(DISTINCT user_id)", "product_events", _in_month_to_date("event_timestamp")
)
_BILLED, _CREDITED = (
    _account_subquery(
        f"sum({cents(amount_col)})", "invoices", _in_month_to_date("invoice_month")
    )
    for amount_col in ("invoice_amount_usd", "credit_amount_usd")
)
_HAS_VALID_CSAT = "resolved_date IS NOT NULL AND csat_score_1_5 BETWEEN 1 AND 5"
_OPEN_DEALS = _account_subquery(
    f"sum({_DEAL_CENTS})", "opportunities", f"stage IN {OPEN_STAGES}"
)

ACCOUNT_HEALTH_SCORECARD = f"""
WITH {CURRENT_MRR}
SELECT account_id, {usd("amount")} AS mrr, coalesce({_UNITS}, 0)::BIGINT AS billable_units,
       {_ERROR_DAYS} AS error_days, {_USERS} AS active_users,
       (coalesce({_BILLED}, 0) - coalesce({_CREDITED}, 0)) / 100 AS net_billed_usd,
       {_account_subquery("count(*)", "tickets", "resolved_date IS NULL")} AS open_tickets,
       {_account_subquery("avg(csat_score_1_5)", "tickets", _HAS_VALID_CSAT)} AS avg_csat,
       {usd(_OPEN_DEALS)} AS open_deals_usd
FROM (SELECT DISTINCT account_id FROM dim_account) a LEFT JOIN mrr_today USING (account_id)
"""

LINKED_ACCOUNT_GROUPS = f"""
WITH RECURSIVE {CURRENT_MRR},
memberships AS (
    FROM (SELECT user_id, account_id FROM dim_user
          UNION SELECT user_id, account_id FROM product_events)
    WHERE user_id IS NOT NULL AND account_id IS NOT NULL),
links AS (
    SELECT DISTINCT a.account_id AS origin, b.account_id AS target
    FROM memberships a JOIN memberships b USING (user_id)),
reached(account_id, root) AS (
    SELECT origin, origin FROM links GROUP BY origin HAVING origin = min(target)
    UNION SELECT target, root FROM reached JOIN links ON origin = account_id WHERE root < target),
grouped AS (SELECT account_id, min(root) AS group_id FROM reached GROUP BY 1)
SELECT account_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_accounts,
       {usd("sum(amount) OVER (PARTITION BY group_id)")} AS group_mrr
FROM grouped LEFT JOIN mrr_today USING (account_id)
"""
