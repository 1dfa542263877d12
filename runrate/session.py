"""Spark session configuration and concurrent execution of independent actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Results never depend on any of these settings.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression doubles the calls to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_DEFAULT_SQL_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Let AQE choose a shuffled hash join over sort-merge when one side's partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Keep parallelism high for small inputs, whose rows are often exploded by month or day.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "1m",
    # Keep per-account streaming state on disk, off the heap; checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a tuned session, preserving the master and SQL settings passed to spark-submit."""
    builder = SparkSession.builder.appName("runrate").config(
        map={**_STARTUP_CONFIG, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _DEFAULT_SQL_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that small jobs do not leave cores idle.

    Every action runs to completion even if another fails; the first failure is then raised.
    """
    inherit_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(inherit_job_properties(action)) for action in actions]
    return [future.result() for future in futures]
