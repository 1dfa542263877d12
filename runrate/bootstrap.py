"""Bootstrap a warehouse when the source system has no calendar or price list."""

from collections.abc import Sequence
from datetime import date

from runrate.operators.calendar import build_calendar
from runrate.operators.pricing import STANDARD_CATALOGUE, PlanPrice, price_list
from runrate.sources.warehouse import Warehouse


def create_lookup_tables(
    warehouse: Warehouse,
    today: date,
    lookback_days: int = 730,
    catalogue: Sequence[PlanPrice] = STANDARD_CATALOGUE,
) -> None:
    """Create the ``calendar_day`` and ``dim_plan`` tables, skipping any that already exist."""
    spark = warehouse.spark
    warehouse.table("calendar_day").create_if_absent(
        build_calendar(spark, today, lookback_days)
    )
    warehouse.table("dim_plan").create_if_absent(price_list(spark, catalogue))
