"""Plans that run individual sources and sinks, for testing a format or storage location before a full run."""

from pyspark.sql import DataFrame, SparkSession

from spendlake.jobs.ingest import ingest, write_quarantine
from spendlake.operators.exports import scan_records
from spendlake.plans.working_copies import (
    create_empty_lake,
    create_lake_with_history,
    load_raw_batch,
    restore_and_read_exports,
)
from spendlake.sources.csv_files import read_csv, write_csv
from spendlake.sources.dataset import raw_events, resolve_table_path
from spendlake.sources.event_table import current_events, read_events
from spendlake.sources.reports import read_reports
from spendlake.workspace import new_work_folder


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw fields from the CSV exports, numbering records in file order."""
    return scan_records(restore_and_read_exports(spark, data_dir))


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored events with all columns present in their Parquet files."""
    return read_events(
        spark, resolve_table_path(data_dir, "stored_events"), all_columns=True
    )


def existing_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing event IDs and dates that an ingest reads from the published table."""
    return current_events(
        spark, create_lake_with_history(spark, data_dir).table
    ).select("event_id", "event_date")


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw rows as CSV and read them back."""
    raw_df = raw_events(spark, data_dir)
    output_dir = new_work_folder(spark, "raw-csv")
    write_csv(raw_df, output_dir)
    return read_csv(spark, output_dir, raw_df.schema)


def quarantine_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected rows to the quarantine CSV and read them back as strings, with batch and file columns."""
    quarantine_path = create_empty_lake(spark).quarantine
    write_quarantine(load_raw_batch(spark, data_dir), quarantine_path)
    return read_csv(spark, quarantine_path)


def partitioned_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the stored events, write them partitioned by date and read them back."""
    return read_events(spark, create_lake_with_history(spark, data_dir).table)


def report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load and read back its JSON report without the ``generated_at`` timestamp."""
    paths = create_empty_lake(spark)
    ingest(load_raw_batch(spark, data_dir), paths)
    return read_reports(spark, paths.report).drop("generated_at")
