"""Base class for streaming jobs: micro-batch processing and checkpoint recovery."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from runrate.sources.folders import Folder
from runrate.sources.warehouse import Warehouse


class StreamJob(ABC):
    """Applies a stream to a warehouse, one micro-batch at a time."""

    #: The name of the job's main table, also used for its checkpoint.
    name: str

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before ``foreachBatch``. Aggregations defined here are stateful."""
        return stream_df

    @abstractmethod
    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. Must be idempotent, including after a partial failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint in the warehouse if present.

        If ``every`` is a trigger interval, such as '1 minute', the query runs until stopped.
        Otherwise it processes all available data and terminates.
        """
        checkpoints = Folder(
            self.warehouse.spark, f"{self.warehouse.location}/_checkpoints"
        )
        if not checkpoints.has(self.name) and not self.warehouse.table(
            self.name
        ).awaits(0):
            # Batch IDs would restart at 0 and be silently skipped as already applied.
            raise RuntimeError(
                f"the checkpoint of {self.name} is gone; rebuild in a new warehouse"
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self.apply_batch)
            .outputMode("update")
            .option("checkpointLocation", checkpoints.path(self.name))
            .trigger(**trigger)
            .start()
        )

    def run(self, stream_df: DataFrame, every: str | None = None) -> DataFrame:
        """Start the streaming query, wait for it to terminate and return the result."""
        self.start(stream_df, every).awaitTermination()
        if not self.warehouse.table(self.name).exists():
            # No data yet. Create the tables from an empty batch; ID -1 leaves batch 0 pending.
            empty_df = stream_df.sparkSession.createDataFrame([], stream_df.schema)
            self.apply_batch(self.prepare(empty_df), batch_id=-1)
        return self.result()
