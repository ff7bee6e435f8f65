"""Streaming ingestion of raw rows."""

from pyspark.sql import DataFrame, SparkSession

from spendlake.jobs.ingest import RawBatch, staged_ingest
from spendlake.sources.event_table import current_events
from spendlake.streaming.job import StreamJob

_COUNT_COLUMNS = ("records_read", "records_invalid", "records_inserted")


class StreamIngest(StreamJob):
    """Append new, valid events from a stream of raw rows to the event table exactly once.

    Rows must be in arrival order across micro-batches. Each micro-batch gets its own quarantine
    partition and its own row in ``ledger``.
    """

    def __init__(self, spark: SparkSession, job_dir: str, table: str):
        super().__init__(spark, job_dir)
        self.table = table
        self.quarantine = f"{job_dir}/quarantine"
        self.ledger = self.log(
            "ledger", ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        quarantine_path = f"{self.quarantine}/increment={batch_id}"
        # Write the ledger before committing the events. A replayed micro-batch then keeps the
        # counts from its first attempt and inserts only the events that are still missing.
        with staged_ingest(RawBatch(batch_df), self.table, quarantine_path) as (
            report,
            _,
        ):
            self.ledger.append_once(
                batch_id, report.to_frame(self.spark).select(*_COUNT_COLUMNS)
            )

    def result(self) -> DataFrame:
        return current_events(self.spark, self.table)
