"""Plans that run individual stages between validation and reporting, for inspecting ingest output."""

from pyspark.sql import DataFrame, SparkSession

from spendlake.functions.timestamps import format_iso_timestamp
from spendlake.jobs.ingest import ingest, preview_ingest
from spendlake.operators.merge import (
    append_by_name,
    enrich,
    keep_first,
    merge_events,
    filter_new_events,
)
from spendlake.operators.validation import valid_rows
from spendlake.plans.working_copies import create_lake_with_history, load_raw_batch
from spendlake.sources.dataset import raw_events, stored_events
from spendlake.sources.event_table import read_events

_TABLE_PROFILE_COLUMNS = (
    "total_impressions",
    "total_clicks",
    "total_cost",
    "min_event_timestamp",
    "max_event_timestamp",
)


def _deduplicate_raw_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_raw_batch(spark, data_dir).first_copies()


def _table(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich(stored_events(spark, data_dir))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid rows by event ID, keeping the first row and its lineage columns."""
    return keep_first(valid_rows(raw_events(spark, data_dir)))


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid rows with typed columns, the UTC date and per-event rates."""
    return enrich(valid_rows(raw_events(spark, data_dir)))


def event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition date of each stored event."""
    return _table(spark, data_dir).select("event_id", "event_timestamp", "event_date")


def event_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CTR and CPC per stored event. A rate is 0 when its denominator is 0."""
    return _table(spark, data_dir).select("event_id", "ctr", "cpc")


def iso_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored event's timestamp as the ISO string used in reports."""
    return stored_events(spark, data_dir).select(
        "event_id", format_iso_timestamp("event_timestamp").alias("iso_text")
    )


def new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that an ingest would insert into the table."""
    return filter_new_events(
        _deduplicate_raw_batch(spark, data_dir), stored_events(spark, data_dir)
    )


def new_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct valid event IDs that are not yet stored."""
    ids_df = valid_rows(raw_events(spark, data_dir)).select("event_id").distinct()
    return filter_new_events(ids_df, stored_events(spark, data_dir))


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the table and the deduplicated batch by column name, keeping both copies of re-sent events."""
    return append_by_name(
        _table(spark, data_dir), _deduplicate_raw_batch(spark, data_dir)
    )


def insert_only_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged table that an ingest would produce, without writing it."""
    return merge_events(
        _table(spark, data_dir), _deduplicate_raw_batch(spark, data_dir)
    )


def sort_by_event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged table with all columns, sorted lexicographically by event ID."""
    return insert_only_merge(spark, data_dir).orderBy("event_id")


def quality_report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full data quality report from a dry run of the ingest."""
    return preview_ingest(
        load_raw_batch(spark, data_dir), stored_events(spark, data_dir)
    ).to_frame(spark)


def run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts that an ingest would report."""
    return quality_report_preview(spark, data_dir).drop(
        *_TABLE_PROFILE_COLUMNS, "generated_at"
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals and time range that an ingest would report. Counts are truncated to integers."""
    return quality_report_preview(spark, data_dir).select(*_TABLE_PROFILE_COLUMNS)


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ingest and return the published table with all columns, sorted by event ID."""
    paths = create_lake_with_history(spark, data_dir)
    ingest(load_raw_batch(spark, data_dir), paths)
    return read_events(spark, paths.table, all_columns=True).orderBy("event_id")
