"""Retention enforcement for events and quarantined rows."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spendlake.functions.measures import row_count
from spendlake.functions.timestamps import utc_date
from spendlake.jobs.ingest import IngestPaths
from spendlake.operators.feeds import join_delivery_notices
from spendlake.operators.validation import rejected_rows
from spendlake.scaling.joins import lookup
from spendlake.sources.csv_files import read_csv, write_csv
from spendlake.sources.event_table import (
    PARTITION_COLUMN,
    current_events,
    replacing_dates,
)
from spendlake.sources.location import HadoopPath
from spendlake.sources.publish import recover_interrupted_commits, drop_partitions
from spendlake.workspace import checkpoint

RECEIVED_DATE = "received_date"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class RetentionPolicy:
    """Retention periods in days, from the event date for events and the received date for quarantined rows."""

    event_days: int
    quarantine_days: int


def write_dated_quarantine(
    raw_df: DataFrame, deliveries_df: DataFrame, path: str
) -> None:
    """Overwrite the quarantine with the invalid rows, partitioned by received date so they can be expired."""
    rejected_df = join_delivery_notices(rejected_rows(raw_df), deliveries_df, "left")
    write_csv(
        rejected_df.withColumn(RECEIVED_DATE, utc_date("received_at")),
        path,
        RECEIVED_DATE,
    )


def expire_events(spark: SparkSession, table: str, cutoff_date: date) -> None:
    """Drop partitions before ``cutoff_date`` from the event table and its precomputed totals.

    Whole partition directories move to the retired area, so no events are rewritten. Rows with a null date are kept.
    """
    if expired_dates := _list_partition_dates_before(
        spark, table, PARTITION_COLUMN, cutoff_date
    ):
        with replacing_dates(spark, table, expired_dates):
            pass


def expire_quarantine(spark: SparkSession, path: str, cutoff_date: date) -> None:
    """Drop partitions before ``cutoff_date`` from a quarantine written by ``write_dated_quarantine``."""
    expired_dates = _list_partition_dates_before(
        spark, path, RECEIVED_DATE, cutoff_date
    )
    drop_partitions(spark, path, [f"{RECEIVED_DATE}={day}" for day in expired_dates])


def _list_partition_dates_before(
    spark: SparkSession, path: str, date_column: str, cutoff_date: date
) -> list[date]:
    recover_interrupted_commits(spark, path)
    prefix = f"{date_column}="
    values = [
        name.removeprefix(prefix)
        for name in HadoopPath.of(spark, path).entries()
        if name.startswith(prefix)
    ]
    return [
        day
        for value in values
        if value != _NULL_PARTITION and (day := date.fromisoformat(value)) < cutoff_date
    ]


def enforce_retention(
    spark: SparkSession, paths: IngestPaths, policy: RetentionPolicy, as_of: date
) -> DataFrame:
    """Apply the retention policy to the event table and a quarantine written by ``write_dated_quarantine``.

    Returns row counts per date before and after expiry. The latter are recounted from the remaining data.
    """
    keys = ["dataset", "record_date"]

    def count_rows_by_date(count_column: str) -> DataFrame:
        events_df = current_events(spark, paths.table).select(
            lit("events"), PARTITION_COLUMN
        )
        # Counting rows needs no data columns, so one placeholder replaces the full quarantine schema.
        rejected_df = read_csv(
            spark, paths.quarantine, f"first_field string, {RECEIVED_DATE} date"
        )
        return (
            events_df.union(rejected_df.select(lit("quarantine"), RECEIVED_DATE))
            .toDF(*keys)
            .groupBy(keys)
            .agg(row_count(count_column))
        )

    for path in (paths.table, paths.quarantine):
        recover_interrupted_commits(spark, path)
    before_df = checkpoint(count_rows_by_date("rows_before"))
    expire_events(spark, paths.table, as_of - timedelta(policy.event_days))
    expire_quarantine(
        spark, paths.quarantine, as_of - timedelta(policy.quarantine_days)
    )
    return (
        lookup(before_df, count_rows_by_date("rows_after"), keys, "left")
        .fillna({"rows_after": 0})
        .select(
            *keys,
            "rows_before",
            (col("rows_before") - col("rows_after")).alias("rows_removed"),
            "rows_after",
        )
    )
