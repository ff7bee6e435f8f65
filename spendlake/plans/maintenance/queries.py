"""Maintenance plans for late events, corrections, rollups, repairs and retention, run on working copies of the tables."""

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendlake.jobs.backlog import list_batch_numbers
from spendlake.jobs.ingest import ingest
from spendlake.jobs.maintenance import (
    apply_corrections,
    compact,
    refresh_dates,
    repair_table,
    withdraw_batch,
)
from spendlake.jobs.retention import (
    RetentionPolicy,
    enforce_retention,
    expire_events,
    write_dated_quarantine,
)
from spendlake.jobs.rollup import DailyRollup
from spendlake.operators.integrity import check_integrity
from spendlake.operators.metrics import format_totals
from spendlake.operators.versions import with_change_kind
from spendlake.plans.working_copies import (
    create_empty_lake,
    create_lake_with_history,
    stage_raw_backlog,
    load_raw_batch,
)
from spendlake.schema import PLACEMENT_KEYS
from spendlake.sources.dataset import (
    read_deliveries,
    published_events,
    raw_events,
    stored_events,
)
from spendlake.workspace import materialize, new_work_folder


def late_partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new and late events into only the affected date partitions, and report each before and after."""
    batch = load_raw_batch(spark, data_dir)
    return refresh_dates(batch, create_lake_with_history(spark, data_dir).table)


def daily_rollup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a daily rollup from the stored events, upsert each batch and return the result."""
    raw = stage_raw_backlog(spark, data_dir)
    rollup = DailyRollup(
        stored_events(spark, data_dir), new_work_folder(spark, "rollup")
    )
    rollup.start()
    for batch_no in list_batch_numbers(raw):
        rollup.apply(batch_no, raw.where(col("batch_no") == batch_no))
    return rollup.read()


def retention_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire events after 90 days and quarantined rows after 30, as of 2026-05-25, and return a retention report."""
    paths = create_lake_with_history(spark, data_dir)
    write_dated_quarantine(
        raw_events(spark, data_dir), read_deliveries(spark, data_dir), paths.quarantine
    )
    return enforce_retention(
        spark,
        paths,
        RetentionPolicy(event_days=90, quarantine_days=30),
        date(2026, 5, 25),
    )
