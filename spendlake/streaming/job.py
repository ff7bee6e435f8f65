"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendlake.sources.result_tables import AppendOnlyTable


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, state and results under a shared ``job_dir``."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = job_dir
        self._logs: list[AppendOnlyTable] = []

    def log(
        self, name: str, schema: str, group_cols: Sequence[str] = ()
    ) -> AppendOnlyTable:
        """Register and return an append-only table in the job directory, compacted between micro-batches."""
        self._logs.append(
            AppendOnlyTable(self.spark, f"{self.folder}/{name}", schema, group_cols)
        )
        return self._logs[-1]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, because Spark replays the batch after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last completed micro-batch."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start from the checkpoint, triggering at an interval such as "1 minute" or once over all available data."""
        trigger = (
            {"availableNow": True}
            if trigger_interval is None
            else {"processingTime": trigger_interval}
        )
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._compact_and_process)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()

    def _compact_and_process(self, batch_df: DataFrame, batch_id: int) -> None:
        for table in self._logs:
            table.compact(before=batch_id)
        self.process(batch_df, batch_id)
