"""Entry points for the streaming jobs, which read new files from an extract's table directories.

By default, a job processes all available files, stops and returns its table. Rerunning it with the
same ``output_dir`` processes only new files. Set ``every`` to a trigger interval, such as
'1 minute', to keep it running. ``files_per_batch`` limits the size of a micro-batch.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from runrate.sources.inputs import Inputs
from runrate.sources.splits import DEFAULT_BUCKETS
from runrate.sources.warehouse import Warehouse
from runrate.streaming.events import EventIngest
from runrate.streaming.onboarding import LeadAlerts, LiveActivation
from runrate.streaming.revenue import LiveMrr
from runrate.streaming.usage import MonthlyUsage

FILES_PER_BATCH = 1_000


def stream_events_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    monthly: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Validate, normalise and deduplicate events into a table, and reconcile row counts."""
    events = Inputs(spark, data_dir).stream("product_events", files_per_batch)
    return EventIngest(Warehouse(spark, output_dir), monthly=monthly).run(events, every)


def stream_usage_monthly(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain month-to-date usage per account, handling late and duplicate rows."""
    usage = Inputs(spark, data_dir).stream("usage_daily", files_per_batch)
    return MonthlyUsage(Warehouse(spark, output_dir)).run(usage, every)


def stream_activation_7d(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain each account's seven-day activation flag."""
    events = Inputs(spark, data_dir).stream("product_events", files_per_batch)
    return LiveActivation(Warehouse(spark, output_dir)).run(events, every)


def stream_pql_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of product-qualified leads for sales, with qualification time and reason."""
    events = Inputs(spark, data_dir).stream("product_events", files_per_batch)
    return LeadAlerts(Warehouse(spark, output_dir)).run(events, every)


def stream_live_mrr(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = date(2025, 10, 31),
    buckets: int = DEFAULT_BUCKETS,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain the current month's MRR by plan from the subscription change stream."""
    inputs = Inputs(spark, data_dir, verify=True)
    changes = inputs.stream("subscription_changes", files_per_batch)
    job = LiveMrr(Warehouse(spark, output_dir), as_of, buckets)
    job.seed(inputs["subscriptions"])
    return job.run(changes, every)
