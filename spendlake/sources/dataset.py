"""Readers for the Parquet tables in a data directory, used as input by the built-in plans."""

from pyspark.sql import DataFrame, SparkSession

from spendlake.schema import STORED_EVENTS_SCHEMA


def resolve_table_path(data_dir: str, table_name: str) -> str:
    """Return the table's path under ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read unvalidated export rows: the nine event fields as strings, any extra columns, and lineage columns.

    ``arrival_id`` is unique and defines arrival order, ``batch_no`` identifies the ingest run and ``file_id`` the
    export. The schema is inferred from the files so that missing columns can be detected.
    """
    return spark.read.parquet(resolve_table_path(data_dir, "raw_events"))


def stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read previously ingested events, which are typed, have unique IDs and contain no derived columns."""
    return spark.read.schema(STORED_EVENTS_SCHEMA).parquet(
        resolve_table_path(data_dir, "stored_events")
    )


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived CSV exports, one record per row."""
    schema = "export_id bigint, line_no bigint, line_text string"
    return spark.read.schema(schema).parquet(
        resolve_table_path(data_dir, "export_lines")
    )


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read delivery notifications for the raw events' source files. May contain duplicates."""
    schema = "file_id bigint, feed string, file_name string, received_at timestamp"
    return spark.read.schema(schema).parquet(resolve_table_path(data_dir, "deliveries"))


def lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of campaign metrics requests. May contain duplicates."""
    schema = "request_id bigint, source string, entity_id string, row_limit int"
    return spark.read.schema(schema).parquet(
        resolve_table_path(data_dir, "lookup_requests")
    )


def published_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a corrupted event table, where ``event_date`` is each row's partition and ``row_id`` defines the order."""
    return spark.read.parquet(resolve_table_path(data_dir, "published_events"))


def legacy_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read events from a legacy tool, with integer counts and ``event_time_ns`` in nanoseconds."""
    return spark.read.parquet(resolve_table_path(data_dir, "legacy_events"))


def legacy_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw rows sequenced by ``arrival_id``, many with timestamps that require lenient parsing."""
    return spark.read.parquet(resolve_table_path(data_dir, "legacy_uploads"))
