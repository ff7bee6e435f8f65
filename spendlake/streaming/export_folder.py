"""Streaming ingestion of CSV exports from a landing directory."""

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from spendlake.jobs.csv_ingest import build_export_batch, get_new_rows
from spendlake.jobs.ingest import RawBatch, write_quarantine
from spendlake.operators.exports import INGESTED, build_export_ledger, read_headers
from spendlake.operators.validation import DEFAULT_DIALECT, Dialect
from spendlake.scaling.concurrency import run_concurrently
from spendlake.sources.event_table import (
    adding_events,
    spread_by_date,
    write_date_folders,
)
from spendlake.sources.export_files import read_records
from spendlake.streaming.job import StreamJob
from spendlake.workspace import Materializer, scratch_space

_COUNT_COLUMNS = (
    "records_read",
    "records_invalid",
    "duplicates_removed",
    "records_inserted",
)
_LEDGER_SCHEMA = ", ".join(
    [
        "export_id string",
        "status string",
        *(f"{name} bigint" for name in _COUNT_COLUMNS),
    ]
)


def watch_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return a stream with one row per new file under ``landing_dir``, without reading file contents."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    # The default maxFileAge skips files over a week older than the newest one, which could miss restored exports.
    files_df = spark.readStream.load(
        landing_dir, "binaryFile", schema, recursiveFileLookup=True, maxFileAge="36500d"
    )
    return files_df.select(col("_metadata.file_path").alias("export_id"))


def _url_to_escaped_path(url: str) -> str:
    """Decode a file URL and escape its glob metacharacters."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(url))


class ExportFolderIngest(StreamJob):
    """Ingest each file from ``watch_folder`` once, using its own header, and record it in a ledger.

    Files must be fully written when they appear. Within a micro-batch they are ordered by path, unless
    ``identify`` assigns their records a different ``export_id``. A rejected file does not fail the job.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        table: str,
        identify: Callable[[DataFrame], DataFrame] = lambda df: df,
        dialect: Dialect = DEFAULT_DIALECT,
    ):
        super().__init__(spark, job_dir)
        self.table = table
        self.quarantine = f"{job_dir}/quarantine"
        self._identify = identify
        self._dialect = dialect
        self._ledger = self.log("ledger", _LEDGER_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Collect only the new file paths, which Spark's file source already holds. Earlier files are not relisted.
        file_paths = [_url_to_escaped_path(url) for (url,) in batch_df.collect()]
        with scratch_space(self.spark, "exports") as materializer:
            records_df = materializer(
                self._identify(read_records(self.spark, file_paths, keep=materializer))
            )
            headers_df = materializer(read_headers(records_df))
            raw_batch = build_export_batch(records_df, headers_df, self._dialect)
            run_concurrently(
                self.spark,
                lambda: write_quarantine(
                    raw_batch, f"{self.quarantine}/increment={batch_id}"
                ),
                lambda: self._insert(raw_batch, headers_df, batch_id, materializer),
            )

    def result(self) -> DataFrame:
        status = when(col("status") == INGESTED, INGESTED).otherwise("refused")
        return self._ledger.read().drop("increment").withColumn("status", status)

    def _insert(
        self,
        raw_batch: RawBatch,
        headers_df: DataFrame,
        batch_id: int,
        materializer: Materializer,
    ) -> None:
        # Write the ledger before committing the events, so a replayed micro-batch keeps its original counts.
        with adding_events(self.spark, self.table) as staging_path:
            new_rows_df = materializer(get_new_rows(raw_batch, self.table))
            ledger_df = build_export_ledger(
                headers_df, raw_batch.valid_rows(), new_rows_df
            )
            ledger_df = ledger_df.withColumn(
                "export_id", col("export_id").cast("string")
            )
            run_concurrently(
                self.spark,
                lambda: write_date_folders(
                    spread_by_date(raw_batch.to_events(new_rows_df)), staging_path
                ),
                lambda: self._ledger.append_once(batch_id, ledger_df),
            )
