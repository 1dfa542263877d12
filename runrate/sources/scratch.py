"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path accessible to all executors.

    A checkpoint directory is required on a cluster. In local mode it is optional, and the path
    falls back to a location under Spark's warehouse directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
    return f"{root.rstrip('/')}/runrate-{uuid4().hex}"


def stage(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Materialise ``df`` to scratch storage and read it back, by default in its own session.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so a later join broadcasts the result only if it really is small.
    """
    location = new_scratch_path(df.sparkSession)
    df.write.parquet(location)
    return (read_session or df.sparkSession).read.schema(df.schema).parquet(location)
