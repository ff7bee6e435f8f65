"""Helpers that stage a data folder's tables for the publishing jobs, copying any that a job would modify."""

from pyspark.sql import DataFrame, SparkSession

from spendlake.jobs.ingest import IngestPaths, RawBatch
from spendlake.operators.merge import enrich
from spendlake.operators.validation import DEFAULT_DIALECT, Dialect
from spendlake.scaling.concurrency import ensure_min_parallelism
from spendlake.sources.dataset import (
    export_lines,
    legacy_uploads,
    raw_events,
    stored_events,
)
from spendlake.sources.event_table import replace_table
from spendlake.sources.export_archive import rejoin_volumes, restore_exports
from spendlake.sources.export_files import read_records
from spendlake.workspace import new_work_folder


def load_raw_batch(spark: SparkSession, data_dir: str) -> RawBatch:
    """Load all raw rows as one batch, partitioned for parallel parsing. Fails if a required column is missing."""
    return RawBatch(ensure_min_parallelism(raw_events(spark, data_dir), "arrival_id"))


def load_legacy_batch(
    spark: SparkSession, data_dir: str, dialect: Dialect = DEFAULT_DIALECT
) -> RawBatch:
    """Load all uploads for the legacy table as one batch."""
    return RawBatch(
        ensure_min_parallelism(legacy_uploads(spark, data_dir), "arrival_id"),
        dialect=dialect,
    )


def stage_raw_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw rows partitioned by batch, so that each run reads only its own partition."""
    raw_df = load_raw_batch(spark, data_dir).rows
    staging_dir = new_work_folder(spark, "backlog")
    raw_df.write.partitionBy("batch_no").parquet(staging_dir)
    return spark.read.schema(raw_df.schema).parquet(staging_dir)


def create_empty_lake(spark: SparkSession) -> IngestPaths:
    """Return the ingest paths for a new, empty lake."""
    return IngestPaths.under(new_work_folder(spark, "lake"))


def create_lake_with_history(spark: SparkSession, data_dir: str) -> IngestPaths:
    """Create a lake with the stored events in its date-partitioned table and return its paths."""
    paths = create_empty_lake(spark)
    replace_table(enrich(stored_events(spark, data_dir)), paths.table)
    return paths


def restore_and_read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived exports as CSV files in a landing folder and read their records."""
    landing_dir = new_work_folder(spark, "landing")
    restore_exports(export_lines(spark, data_dir), landing_dir)
    return rejoin_volumes(read_records(spark, landing_dir))
