"""Reference SQL for the jobs in :mod:`runrate.plans.billing`."""

from runrate.plans.shared_sql import (
    BALANCES,
    TERMS,
    REPORT_DATE_SQL,
    active,
    cents,
    month_ends,
    month_start,
    usd,
)
from runrate.vocabulary import CHARGE_TYPES

_LOOKBACK = f"""
lookback AS (SELECT {month_start(f"{REPORT_DATE_SQL} - to_months(n)")} AS m FROM generate_series(0, 18) t(n))
"""
_BILLED_IN_MONTH = "start_date <= last_day(m) AND coalesce(m <= cancel_date, true)"
_BILLS = f"""
bills AS (
    SELECT {month_start("invoice_month")} AS m, account_id, plan_id,
           coalesce({cents("invoice_amount_usd")}, 0) AS billed,
           coalesce({cents("credit_amount_usd")}, 0) AS credited
    FROM invoices)
"""

BILLING_SCHEDULE = f"""
WITH {_LOOKBACK}
SELECT m AS invoice_month, account_id, plan_id, estimated_monthly_mrr_usd AS mrr
FROM lookback JOIN subscriptions ON {_BILLED_IN_MONTH}
"""

BILLING_EXCEPTIONS = f"""
WITH {_LOOKBACK}, {_BILLS},
expected AS (
    SELECT m, account_id, plan_id, count(*) AS due
    FROM lookback JOIN (SELECT DISTINCT * FROM subscriptions) ON {_BILLED_IN_MONTH}
    WHERE estimated_monthly_mrr_usd > 0 GROUP BY ALL),
actual AS (
    SELECT m, account_id, plan_id, count(*) AS sent, sum(billed) AS billed
    FROM bills JOIN lookback USING (m) GROUP BY ALL)
SELECT m AS month_start_date, account_id, plan_id, coalesce(due, 0) AS invoices_due,
       coalesce(sent, 0) AS invoices_found,
       CASE WHEN due IS NULL THEN 'unexpected' WHEN sent > due THEN 'surplus' ELSE 'missing' END
           AS problem,
       {usd("billed")} AS invoiced_usd
FROM expected FULL JOIN actual USING (m, account_id, plan_id) WHERE due IS DISTINCT FROM sent
"""

INVOICE_MRR_VARIANCE = f"""
WITH {TERMS}, {_BILLS},
invoiced AS (
    SELECT m, plan_id, sum(billed) AS billed, sum(credited) AS credited FROM bills GROUP BY ALL),
running AS (
    SELECT m, plan_id, sum(amount) AS amount
    FROM (SELECT DISTINCT m FROM bills) JOIN terms ON {active("last_day(m)")} GROUP BY ALL)
SELECT m AS month_start_date, plan_id, {usd("billed")} AS invoiced_usd,
       {usd("credited")} AS credits_usd, {usd("billed - credited")} AS net_billed_usd,
       {usd("amount")} AS mrr,
       (coalesce(billed - credited, 0) - coalesce(amount, 0)) / 100 AS variance_usd,
       credited / nullif(billed, 0) AS credit_rate
FROM invoiced FULL JOIN running USING (m, plan_id)
"""

CREDIT_POLICY_EFFECTS = f"""
WITH {BALANCES}, {_BILLS},
followed AS (
    SELECT m, amount,
           (SELECT coalesce(sum(credited), 0) FROM bills i
            WHERE i.account_id = b.account_id AND last_day(i.m) = b.m) AS granted,
           greatest(0, (SELECT amount FROM balances o WHERE o.account_id = b.account_id
                        AND date_diff('month', b.m, o.m) = 3)) AS later
    FROM balances b WHERE amount > 0 AND last_day(m + INTERVAL 3 MONTH) <= {REPORT_DATE_SQL})
SELECT m AS month_end_date, granted > 0 AS credited, count(*) AS accounts,
       sum(granted) / 100 AS credits_usd, sum(amount) / 100 AS mrr,
       avg((later > 0)::INT) AS logo_retention, sum(later) / sum(amount) AS revenue_retention
FROM followed GROUP BY 1, 2
"""

_FIRST_DAY = """least((SELECT min(start_date) FROM subscriptions),
                      (SELECT min(invoice_date) FROM invoice_lines))"""


def _total(*items: str) -> str:
    return f"coalesce(sum(amount) FILTER (item IN {list(items)}), 0)"


_CONTRACTED = (
    f"({_total('run_rate')} - {_total('late_starts')} + {_total('ended_terms')})"
)
_DEFERRED = f"({_total('billed')} - {_total(*CHARGE_TYPES)})"

GAAP_TIE_OUT = f"""
WITH {TERMS},
months AS ({month_ends(_FIRST_DAY)}),
dates AS (SELECT m, m - unnest(range(day(m)))::INT AS d FROM months),
served AS (
    SELECT m, amount, max(d) = m AS at_end, amount * count(*) // day(m) AS earned
    FROM (SELECT *, row_number() OVER () AS term FROM terms) JOIN dates ON {active("d")}
    GROUP BY m, term, amount),
lines AS (
    SELECT line_id, account_id, plan_id, m AS billed_in, lower(trim(charge_type)) AS charge,
           coalesce({cents("amount_usd")}, 0) AS charged,
           coalesce({cents("credit_amount_usd")}, 0) AS credited,
           if(service_end_date - service_start_date BETWEEN 0 AND 1099,
              [service_start_date, service_end_date], [invoice_date, invoice_date]) AS period,
           count(*) - 1 AS copies
    FROM invoice_lines JOIN months ON m = last_day(invoice_date) GROUP BY ALL),
judged AS (
    SELECT *, CASE
        WHEN charge = 'recurring' AND charged > 0 AND (
            SELECT bool_and(NOT {active("period[1]")}) FROM terms t
            WHERE t.account_id = l.account_id AND t.plan_id = l.plan_id
              AND start_date <= period[1] AND {active("start_date")}) THEN 'after_cancellation'
        WHEN charge IN {CHARGE_TYPES} THEN charge ELSE 'other_charges' END AS kind
    FROM lines l),
accumulated AS (
    SELECT m, kind, billed_in, period,
           sum(charged) * greatest(least(m, period[2]) - period[1] + 1, 0)
               // (period[2] - period[1] + 1) AS so_far
    FROM judged JOIN months ON m BETWEEN billed_in AND greatest(billed_in, last_day(period[2]))
    WHERE kind IN {CHARGE_TYPES} GROUP BY m, kind, billed_in, period),
items(m, item, amount) AS (
    SELECT m, 'run_rate', if({active("m")}, amount, 0) FROM months
    JOIN terms ON {active("m")} OR {active("(m - day(m)::INT)")}
    UNION ALL SELECT m, 'late_starts', amount - earned FROM served WHERE at_end
    UNION ALL SELECT m, 'ended_terms', earned FROM served WHERE NOT at_end
    UNION ALL SELECT m, kind, so_far - lag(so_far, 1, 0) OVER (
        PARTITION BY kind, billed_in, period ORDER BY m) FROM accumulated
    UNION ALL SELECT billed_in, if(kind IN {CHARGE_TYPES}, 'billed', kind), charged FROM judged
    UNION ALL SELECT billed_in, 'credits', credited FROM judged WHERE kind IN {CHARGE_TYPES}
    UNION ALL SELECT billed_in, 'copies', copies * charged FROM judged)
SELECT m AS month_end_date, 12 * {_total("run_rate")} / 100 AS ending_arr,
       {_total("run_rate")} / 100 AS run_rate_usd, {_total("late_starts")} / 100 AS late_starts_usd,
       {_total("ended_terms")} / 100 AS ended_terms_usd,
       ({_total("recurring")} - {_CONTRACTED}) / 100 AS unexplained_usd,
       {_total("recurring")} / 100 AS recurring_usd, {_total("overage")} / 100 AS overage_usd,
       {_total("one_time")} / 100 AS one_time_usd, {_total("credits")} / 100 AS credits_usd,
       ({_total(*CHARGE_TYPES)} - {_total("credits")}) / 100 AS recognised_usd,
       {_total("billed")} / 100 AS billed_usd, {_DEFERRED} / 100 AS deferred_usd,
       sum({_DEFERRED}) OVER (ORDER BY m) / 100 AS deferred_balance_usd,
       {_total("copies")} / 100 AS copies_usd,
       {_total("after_cancellation")} / 100 AS after_cancellation_usd,
       {_total("other_charges")} / 100 AS other_charges_usd
FROM items GROUP BY m
"""
