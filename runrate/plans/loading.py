"""Load a source extract into the warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, get, lit

from runrate.operators.frames import literal_table, union_by_name
from runrate.operators.table_checks import (
    has_missing_required_value,
    missing_value_reason,
)
from runrate.session import run_concurrently
from runrate.sources.inputs import Inputs
from runrate.sources.schemas import BASE_TABLES, DIMENSIONS, MONTHLY_PARTITIONS
from runrate.sources.splits import Split
from runrate.sources.warehouse import Warehouse

_COUNTS = ("rows_read", "rows_loaded", "rows_rejected")


def base_tables_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the ten base tables into the warehouse and count the rows read, loaded and rejected.

    Nothing is written unless every table has its declared columns. Rows missing a required value
    are written to ``<table>_rejected`` with a rejection reason. Calendar and dimension tables are
    created only if absent and fact tables are overwritten, so an interrupted load is safe to rerun.
    """
    sources = Inputs(spark, data_dir, verify=True).tables(BASE_TABLES)
    warehouse = Warehouse(spark, output_dir)
    load_tasks = (
        partial(_load_table, warehouse, name, df) for name, df in sources.items()
    )
    load_results = dict(zip(sources, run_concurrently(spark, *load_tasks)))
    # Tag each row with its table index and metric index to compute all counts in one aggregation.
    tagged_dfs = (
        df.select(lit(table_idx).alias("table"), lit(metric_idx).alias("kind"))
        for table_idx, name in enumerate(BASE_TABLES)
        for metric_idx, df in enumerate((sources[name], *load_results[name]))
    )
    all_tables_df = literal_table(
        spark, ({"table": idx} for idx in range(len(BASE_TABLES)))
    )
    return (
        union_by_name(all_tables_df, *tagged_dfs)
        .groupBy("table")
        .agg(
            *(
                count_if(col("kind") == idx).alias(name)
                for idx, name in enumerate(_COUNTS)
            )
        )
        .select(get(lit(list(BASE_TABLES)), "table").alias("table_name"), *_COUNTS)
    )


def _load_table(
    warehouse: Warehouse, name: str, rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Load one table and return its loaded and rejected rows as stored in the warehouse."""
    # Facts arrive roughly in time order, so each task writes few partitions without a shuffle.
    partitioning = (
        Split.by_month(*MONTHLY_PARTITIONS[name])
        if name in MONTHLY_PARTITIONS
        else None
    )
    table = warehouse.table(name, partitioning)
    rejects = warehouse.table(f"{name}_rejected")
    if name in DIMENSIONS and table.exists():
        return table.read(), (
            rejects.read() if rejects.exists() else rows.filter(lit(False))
        )

    is_invalid = has_missing_required_value(name)
    # Write rejected rows first so that a failure between the two writes cannot lose them.
    rejected_df = rejects.replace(
        rows.filter(is_invalid).withColumn("reason", missing_value_reason(name))
    )
    return table.replace(rows.filter(~is_invalid)), rejected_df
