"""Reference SQL for the jobs in :mod:`runrate.plans.closing`."""

from runrate.plans.shared_sql import MOVEMENTS

MONTH_CLOSE_INCREMENTAL = f"""
WITH {MOVEMENTS}
SELECT m AS month_end_date, account_id, p / 100 AS previous_mrr, c / 100 AS current_mrr FROM moves
"""

# The first close of an empty table backfills all earlier months, so the same query applies.
CLOSE_MONTH = MONTH_CLOSE_INCREMENTAL
