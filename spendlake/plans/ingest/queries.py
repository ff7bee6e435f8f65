"""Event ingestion from CSV exports or raw rows into an empty or existing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spendlake.functions.numbers import parse_number
from spendlake.functions.timestamps import (
    format_iso_timestamp,
    parse_timestamp,
    utc_date,
)
from spendlake.jobs.backlog import read_backlog_reports, ingest_backlog
from spendlake.jobs.csv_ingest import ingest_records, ingest_sample, print_summary
from spendlake.jobs.ingest import RawBatch, ingest, write_quarantine
from spendlake.operators.exports import build_header_report, read_headers, scan_records
from spendlake.operators.merge import enrich, sort_by_id, merge_events, row_rates
from spendlake.operators.outcomes import classify_row_outcomes
from spendlake.operators.validation import Dialect, validate_groups_strictly
from spendlake.plans.working_copies import (
    create_empty_lake,
    create_lake_with_history,
    load_legacy_batch,
    stage_raw_backlog,
    load_raw_batch,
    restore_and_read_exports,
)
from spendlake.scaling.concurrency import run_concurrently
from spendlake.schema import METRICS
from spendlake.sources.csv_files import read_csv
from spendlake.sources.dataset import export_lines, raw_events, stored_events
from spendlake.sources.reports import read_reports
from spendlake.workspace import new_work_folder


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the invalid raw rows and their rejection reasons to a CSV quarantine, then read them back."""
    raw = raw_events(spark, data_dir).drop("batch_no", "file_id")
    quarantine_path = create_empty_lake(spark).quarantine
    write_quarantine(RawBatch(raw), quarantine_path)
    return read_csv(
        spark, quarantine_path, f"{raw.schema.toDDL()}, rejection_reason string"
    )


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw rows into a copy of the event table and return the run's JSON quality report."""
    batch = load_raw_batch(spark, data_dir)
    paths = create_lake_with_history(spark, data_dir)
    ingest(batch, paths)
    return read_reports(spark, paths.report)


def ingest_batches_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest batches sequentially, stopping and resuming after the first, and return each run's counts."""
    raw = stage_raw_backlog(spark, data_dir)
    table = create_lake_with_history(spark, data_dir).table
    runs_dir = new_work_folder(spark, "runs")
    ingest_backlog(raw, table, runs_dir, max_runs=1)
    ingest_backlog(raw, table, runs_dir)
    return read_backlog_reports(spark, runs_dir).select(
        "batch_no",
        "records_read",
        "records_valid",
        "records_invalid",
        "records_after_deduplication",
        "duplicates_removed",
        "records_existing",
        "records_inserted",
        "records_written",
        "total_cost",
    )


def ingest_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether ingestion would reject, drop, skip or insert each raw row, without writing anything."""
    return classify_row_outcomes(
        raw_events(spark, data_dir), stored_events(spark, data_dir)
    )


def strict_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a pass/fail result for each delivered file, with the first rule that it violates."""
    return validate_groups_strictly(raw_events(spark, data_dir), "file_id")


def exports_to_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports into an empty table, then print and return its summary."""
    paths = create_empty_lake(spark)
    ingest_records(restore_and_read_exports(spark, data_dir), paths)
    return print_summary(spark, paths.table)


def sample_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many sample events as there are stored events, ingest them via CSV and return a summary."""
    paths = create_empty_lake(spark)
    report = ingest_sample(
        spark,
        new_work_folder(spark, "sample"),
        paths,
        stored_events(spark, data_dir).count(),
    )
    return print_summary(spark, paths.table).select(
        lit(report.records_written).cast("bigint").alias("records_written"),
        lit(report.records_invalid).cast("bigint").alias("records_invalid"),
        "*",
    )


def events_in_id_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored and new events, then sort and number them in lexicographic ID order."""
    merged = merge_events(
        enrich(stored_events(spark, data_dir)),
        load_raw_batch(spark, data_dir).first_copies(),
    )
    return sort_by_id(merged.select("event_id", "event_date", "cost")).select(
        "event_id", "sort_position", "event_date", "cost"
    )


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing required columns and extra columns in each export's header."""
    return build_header_report(read_headers(export_lines(spark, data_dir)))


def export_record_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all accepted exports into one table of raw strings, using each export's own header."""
    return scan_records(export_lines(spark, data_dir), ["note"])


def parse_metric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw metrics as numbers (null if unparseable) and add per-row rates."""
    metric_cols = [parse_number(col(metric)).alias(metric) for metric in METRICS]
    return (
        raw_events(spark, data_dir)
        .select("arrival_id", *metric_cols)
        .withColumns(row_rates())
    )


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each raw timestamp to UTC and add its partition date and ISO 8601 string."""
    return (
        raw_events(spark, data_dir)
        .select(
            "arrival_id",
            parse_timestamp(col("event_timestamp")).alias("event_timestamp"),
        )
        .withColumns(
            {
                "event_date": utc_date("event_timestamp"),
                "iso_text": format_iso_timestamp("event_timestamp"),
            }
        )
    )
