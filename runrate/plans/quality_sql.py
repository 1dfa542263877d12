"""SQL equivalents of the plans in :mod:`runrate.plans.quality`."""

from collections.abc import Iterable

from runrate.plans.calendar_revenue_sql import MRR_MONTH_END_CLOSED
from runrate.plans.quality import DAILY_FACTS
from runrate.plans.revenue_sql import MRR_MONTH_END_ACCOUNT
from runrate.plans.shared_sql import (
    ACCOUNT_FLAGS,
    LIST_PRICED,
    MOVEMENTS,
    PROFILES,
    SNAPSHOT,
    active,
    cents,
    rounded_ratio,
    usd,
)
from runrate.sources.schemas import BASE_TABLES, TABLES
from runrate.vocabulary import REGIONS, SEGMENTS

_SPECS = [TABLES[name] for name in BASE_TABLES]


def _union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL ".join(f"({query})" for query in queries)


def _rule_query(name: str, table: str, violation_condition: str) -> str:
    return f"""SELECT '{name}' AS check_name, count(*) AS checked,
               count(*) FILTER (broken) AS violations
               FROM (SELECT {violation_condition} AS broken FROM {table} t)"""


def _snapshot_checks_query(name: str, snapshot_query: str) -> str:
    active_subquery = f"""FROM subscriptions s WHERE (s.account_id, s.plan_id) = (t.account_id, t.plan_id)
                  AND {active("t.month_end_date")}"""
    plan_total = (
        "SELECT sum(amount) FROM per_plan p WHERE p.month_end_date = t.month_end_date"
    )
    amount = f"coalesce(sum({cents('monthly_recurring_revenue')}), 0) AS amount"
    rules = [
        _rule_query("negative_mrr", "given", "monthly_recurring_revenue < 0"),
        _rule_query("plan_vs_company", "company", f"amount <> ({plan_total})"),
        _rule_query("active_rule", "given", f"NOT EXISTS ({active_subquery})"),
    ]
    return f"""WITH given AS ({snapshot_query}),
               company AS (SELECT month_end_date, {amount} FROM given GROUP BY 1),
               per_plan AS (SELECT month_end_date, plan_id, {amount} FROM given GROUP BY 1, 2)
               SELECT '{name}' AS snapshot_name, * FROM ({_union_all(rules)})"""


MRR_ASSERTIONS_RUN = _union_all(
    [
        _snapshot_checks_query("half_open", MRR_MONTH_END_ACCOUNT),
        _snapshot_checks_query("closed", MRR_MONTH_END_CLOSED),
    ]
)

QA_PLAN_VS_COMPANY = f"""
WITH {SNAPSHOT},
company AS (SELECT m, sum(amount) AS whole FROM snapshot GROUP BY m),
per_plan AS (SELECT m, plan_id, sum(amount) AS part FROM snapshot GROUP BY m, plan_id)
SELECT m AS month_end_date, whole / 100 AS company_total_mrr, sum(part) / 100 AS plan_total_mrr,
       (whole - sum(part)) / 100 AS difference_mrr
FROM company JOIN per_plan USING (m) GROUP BY m, whole ORDER BY m
"""

QA_BRIDGE_GUARDRAILS = f"""
WITH {MOVEMENTS},
residuals AS (SELECT *, c - (p + gained + expanded - contracted - churned) AS residual FROM moves)
SELECT m AS month_end_date, count(account_id) AS accounts_checked,
       accounts_checked = 0 AS month_missing,
       count(*) FILTER (residual <> 0) AS unreconciled_accounts,
       {usd("12 * sum(residual)")} AS recon_diff_arr, count(*) FILTER (c < 0) AS negative_accounts,
       NOT month_missing AND unreconciled_accounts = 0 AND negative_accounts = 0 AS passed
FROM months LEFT JOIN residuals USING (m) GROUP BY m
"""

QA_NRR_GUARDRAILS = f"""
WITH {MOVEMENTS},
summed AS (
    SELECT m, sum(p) AS starting, sum(c - gained) AS kept, sum(p) FILTER (p > 0) AS base,
           sum(expanded - contracted - churned) AS drift
    FROM moves GROUP BY m HAVING base > 0)
SELECT m AS month_end_date, {rounded_ratio("100 * kept", "starting", 2)} AS nrr_totals_pct,
       {rounded_ratio("100 * (base + drift)", "base", 2)} AS nrr_components_pct,
       (nrr_totals_pct = nrr_components_pct) IS TRUE AS formulas_agree,
       (nrr_totals_pct BETWEEN 0 AND 200) IS TRUE AS within_bounds
FROM summed
"""

QA_SLICE_TOTALS = f"""
WITH {SNAPSHOT}, {PROFILES},
sliced AS (
    UNPIVOT (FROM snapshot JOIN profiles USING (account_id))
    ON plan_id, segment, region INTO NAME slice_name VALUE slice_value),
summed AS (SELECT m, slice_name, slice_value, sum(amount) AS amount FROM sliced GROUP BY ALL),
judged AS (
    SELECT *, CASE slice_name WHEN 'segment' THEN slice_value IN {SEGMENTS}
                              WHEN 'region' THEN slice_value IN {REGIONS}
                              ELSE slice_value IN (SELECT plan_id FROM dim_plan) END AS known
    FROM summed)
SELECT m AS month_end_date, slice_name, sum(amount) / 100 AS company_mrr,
       {usd("sum(amount) FILTER (known)")} AS sliced_mrr,
       {usd("sum(amount) FILTER (NOT known)")} AS difference_mrr,
       count(*) FILTER (known AND amount < 0) AS negative_slices,
       difference_mrr = 0 AND negative_slices = 0 AS passed
FROM judged GROUP BY m, slice_name
"""

QA_UNIQUE_ACCOUNT_MONTH = f"""
WITH {SNAPSHOT}
SELECT m AS month_end_date, account_id, count(*) AS active_rows,
       count(DISTINCT plan_id) AS distinct_plans, count(DISTINCT s) AS distinct_rows,
       sum(amount) / 100 AS total_mrr
FROM snapshot s GROUP BY m, account_id HAVING count(*) > 1
"""

_SAME_ACCOUNT = "o WHERE o.account_id = t.account_id"
_FLAG_RULES = {
    "repeated_pair": "row_number() OVER (PARTITION BY account_id, signup_date) > 1",
    "null_flag": "activated IS NULL",
    "several_signup_dates": "count(*) OVER (PARTITION BY account_id) > 1",
    "no_signup_date": "signup_date IS NULL",
    "signup_before_first_seen": (
        f"signup_date < (SELECT min(first_seen_date) FROM dim_account {_SAME_ACCOUNT})"
    ),
}

QA_ACTIVATION_GUARDRAILS = f"""
WITH {ACCOUNT_FLAGS}
{_union_all(_rule_query(name, "account_flags", condition) for name, condition in _FLAG_RULES.items())}
"""

_MISSING_DAYS = _union_all(
    f"""SELECT '{table}' AS table_name, day FROM calendar_day
        ANTI JOIN {table} ON day = {date_col}::DATE"""
    for table, date_col in DAILY_FACTS.items()
)

CALENDAR_GAPS = f"""
WITH absent AS ({_MISSING_DAYS}),
starts AS (
    SELECT table_name, day AS gap_start FROM absent EXCEPT SELECT table_name, day + 1 FROM absent)
SELECT a.table_name, gap_start, max(day) AS gap_end, count(*) AS missing_days
FROM absent a ASOF JOIN starts s ON a.table_name = s.table_name AND day >= gap_start GROUP BY 1, 2
"""

QA_PRICE_FORMULA = f"""
WITH {LIST_PRICED}
SELECT account_id, plan_id, start_date, agreed / 100 AS stored_mrr,
       list_amount / 100 AS expected_mrr, (agreed - list_amount) / 100 AS difference_mrr,
       CASE WHEN list_amount IS NULL THEN 'unpriceable' WHEN agreed IS NULL THEN 'missing_amount'
            WHEN agreed <> list_amount THEN 'mismatch' END AS problem
FROM (SELECT *, {cents("estimated_monthly_mrr_usd")} AS agreed FROM list_priced)
WHERE problem IS NOT NULL
"""

QA_REF_INTEGRITY = _union_all(
    f"""SELECT '{spec.name}' AS table_name, '{name}' AS column_name, count(*) AS rows_checked,
               count(*) - count({name}) AS null_rows, count(*) FILTER (orphan) AS orphan_rows,
               count(DISTINCT {name}) FILTER (orphan) AS orphan_values
        FROM (SELECT {name}, {name} IS NOT NULL
                  AND {name} NOT IN (SELECT {name} FROM {dimension}) AS orphan FROM {spec.name})"""
    for spec in _SPECS
    for name, dimension in spec.foreign_keys.items()
)

QA_NATURAL_KEYS = _union_all(
    f"""SELECT '{spec.name}' AS table_name, coalesce(sum(n), 0)::BIGINT AS rows_checked,
               count(*) AS distinct_keys, count(*) FILTER (n > 1) AS repeated_keys,
               count(*) FILTER (variants > 1) AS conflicting_keys,
               coalesce(sum(n - variants), 0)::BIGINT AS copied_rows
        FROM (SELECT count(*) AS n, count(DISTINCT t) AS variants FROM {spec.name} t
              GROUP BY {", ".join(spec.key)})""" for spec in _SPECS if spec.key
)

QA_REQUIRED_VALUES = _union_all(
    f"""SELECT '{spec.name}' AS table_name, '{name}' AS column_name, count(*) AS rows_checked,
               count(*) - count({name}) AS null_rows FROM {spec.name}"""
    for spec in _SPECS
    for name in spec.required
)

QA_ALLOWED_VALUES = _union_all(
    f"""SELECT '{spec.name}' AS table_name, '{name}' AS column_name, {name} AS bad_value,
               count(*) AS violations, trim(lower({name}), ' ') IN {allowed} AS fixable
        FROM {spec.name} WHERE {name} NOT IN {allowed} GROUP BY {name}"""
    for spec in _SPECS
    for name, allowed in spec.allowed.items()
)

_CLOSED = "coalesce(stage IN ('won', 'lost'), false)"

QA_CONDITIONAL_NULLS = _union_all(
    [
        _rule_query(
            "close_date_on_open_deal",
            "opportunities",
            f"closed_date NOTNULL AND NOT {_CLOSED}",
        ),
        _rule_query(
            "closed_deal_without_date",
            "opportunities",
            f"closed_date ISNULL AND {_CLOSED}",
        ),
        _rule_query(
            "closed_before_created", "opportunities", "closed_date < created_date"
        ),
        _rule_query(
            "csat_on_open_ticket",
            "tickets",
            "csat_score_1_5 NOTNULL AND resolved_date ISNULL",
        ),
        _rule_query(
            "csat_out_of_range", "tickets", "csat_score_1_5 NOT BETWEEN 1 AND 5"
        ),
        _rule_query("resolved_before_opened", "tickets", "resolved_date < opened_date"),
    ]
)

QA_SLICE_MOVEMENTS = f"""
WITH {MOVEMENTS}, {PROFILES},
judged AS (
    SELECT *, unnest(['plan_id', 'segment', 'region']) AS slice_name,
           unnest([plan_id IN (SELECT plan_id FROM dim_plan), segment IN {SEGMENTS},
                   region IN {REGIONS}]) AS known
    FROM months LEFT JOIN moves USING (m) LEFT JOIN profiles USING (account_id)),
measured AS (
    SELECT m, slice_name, known,
           unnest(['starting', 'ending', 'new', 'churned', 'expansion', 'contraction', 'nrr_base',
                   'nrr_kept']) AS measure,
           12 * unnest([p, c, gained, churned, expanded, contracted, greatest(p, 0),
                        greatest(p, 0) + expanded - contracted - churned]) AS arr
    FROM judged)
SELECT m AS month_end_date, slice_name, measure, {usd("sum(arr)")} AS company_arr,
       {usd("sum(arr) FILTER (known)")} AS sliced_arr,
       {usd("sum(arr) FILTER (NOT known)")} AS difference_arr, difference_arr = 0 AS passed
FROM measured GROUP BY 1, 2, 3
"""
