"""Job registry and helpers that register metrics as Spark SQL views."""

import inspect
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from runrate.plans import (
    REPORT_DATE,
    billing,
    calendar_revenue,
    changes,
    closing,
    customers,
    estimates,
    loading,
    marts,
    predictions,
    preparation,
    product,
    quality,
    refresh,
    retention,
    revenue,
    store,
    streams,
    usage,
)
from runrate.sources.inputs import Inputs
from runrate.sources.schemas import BASE_TABLES
from runrate.sources.warehouse import Warehouse

Job = Callable[..., DataFrame]

AREAS = (
    refresh,
    loading,
    marts,
    revenue,
    calendar_revenue,
    retention,
    product,
    usage,
    billing,
    customers,
    store,
    preparation,
    quality,
    closing,
    changes,
    streams,
    estimates,
    predictions,
)

# Every public function defined in a plan module is registered as a job.
JOBS: dict[str, Job] = {
    name: obj
    for module in AREAS
    for name, obj in vars(module).items()
    if inspect.isfunction(obj)
    and obj.__module__ == module.__name__
    and not name.startswith("_")
}

CORE_METRICS = (
    "mrr_month_end_account",
    "mrr_movements",
    "arr_bridge",
    "nrr_monthly",
    "plan_mix",
    "mrr_month_end_closed",
    "mrr_movements_account",
    "arr_bridge_annualised",
    "nrr_waterfall",
    "activation_7d_account",
    "activation_7d_user",
    "pql_accounts",
)


def get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    """Return a job's keyword-only parameters by name."""
    parameters = inspect.signature(job).parameters
    return {
        name: param
        for name, param in parameters.items()
        if param.kind is param.KEYWORD_ONLY
    }


def register_views(
    spark: SparkSession,
    data_dir: str,
    metrics: Iterable[str] = CORE_METRICS,
    report_date: date = REPORT_DATE,
) -> None:
    """Register the base tables and the results of the named jobs as temporary views.

    Most views are recomputed on every query. Jobs that publish or stage a table run eagerly, so
    their views show a snapshot taken at registration time.
    """
    for name, df in Inputs(spark, data_dir).tables(BASE_TABLES).items():
        df.createOrReplaceTempView(name)
    for name in metrics:
        job = JOBS[name]
        kwargs = (
            {"report_date": report_date}
            if "report_date" in get_job_parameters(job)
            else {}
        )
        job(spark, data_dir, **kwargs).createOrReplaceTempView(name)


def register_warehouse_views(spark: SparkSession, warehouse_dir: str) -> None:
    """Register each warehouse table's current snapshot as a temporary view of the same name."""
    warehouse = Warehouse(spark, warehouse_dir)
    for name in warehouse.names():
        warehouse.read(name).createOrReplaceTempView(name)
