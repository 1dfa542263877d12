"""Batch and streaming readers for the input tables, using their declared schemas."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from runrate.session import run_concurrently
from runrate.sources.folders import Folder
from runrate.sources.footers import validate_file_schemas
from runrate.sources.schemas import MONTHLY_PARTITIONS, TABLES
from runrate.sources.warehouse import Warehouse


class Inputs:
    """Reader for the input tables in a directory: ``Inputs(spark, location)["subscriptions"]``.

    The directory is either an extract, with one Parquet file or directory ``<table>.parquet`` per
    table, or a warehouse containing the base tables. With ``verify``, each extract file's footer
    is first read and validated against the declared schema. Batch jobs that publish tables enable
    this check; reports and streams rely on the declared schema.
    """

    def __init__(
        self, spark: SparkSession, location: str, *, verify: bool = False
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, location)
        self._verify = verify

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name).select(*TABLES[name].columns)

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Load several tables concurrently and return them keyed by name."""
        loaders = {name: partial(self.__getitem__, name) for name in names}
        return dict(zip(loaders, run_concurrently(self._spark, *loaders.values())))

    def covering(self, name: str, start_date: date, end_date: date) -> DataFrame:
        """Read a fact table, pruning any monthly partitions outside the inclusive date range.

        The result may still contain rows outside the range.
        """
        df, (partition_col, _) = self._open(name), MONTHLY_PARTITIONS[name]
        if partition_col in df.columns:
            df = df.filter(
                col(partition_col).between(start_date.replace(day=1), end_date)
            )
        return df.select(*TABLES[name].columns)

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read an extract table as a file stream.

        The table path must exist, but may be an empty directory.
        """
        if not self._folder.has(f"{name}.parquet"):
            raise FileNotFoundError(
                f"{self._folder.location} has no {name}.parquet to stream"
            )
        # By default, Spark skips late-arriving files over a week older than the newest file.
        options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
        reader = self._spark.readStream.options(**options)
        # Use a glob so that the path can be either a single file or a directory.
        return reader.schema(TABLES[name].ddl).parquet(
            self._folder.path(f"{{{name}.parquet}}")
        )

    def _open(self, name: str) -> DataFrame:
        spec = TABLES[name]
        extract_name = f"{name}.parquet"
        if self._folder.has(extract_name):
            path = self._folder.path(extract_name)
            reader = self._spark.read
            if self._verify:
                return validate_file_schemas(spec, reader.parquet(path))
            return reader.schema(spec.ddl).parquet(path)
        table = Warehouse(self._spark, self._folder.location).table(name)
        if not table.exists():
            raise FileNotFoundError(
                f"{self._folder.location} has neither {extract_name} nor {name}"
            )
        return spec.verified(table.read())
