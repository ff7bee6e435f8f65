"""Data quality queries for raw rows, their source feeds and stored events."""

from pyspark.sql import DataFrame, SparkSession

from spendlake.operators import (
    anomalies,
    feeds,
    outcomes,
    profiling,
    redeliveries,
    rejections,
    versions,
)
from spendlake.sources.dataset import read_deliveries, raw_events, stored_events


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each raw column per batch."""
    return profiling.profile_raw_columns(raw_events(spark, data_dir))


def batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each batch's drift from the stored campaign, channel, type and country distributions."""
    return profiling.batch_drift(
        raw_events(spark, data_dir), stored_events(spark, data_dir)
    )


def dimension_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split report groups, with their canonical spelling and affected spend."""
    return profiling.find_spelling_variants(stored_events(spark, data_dir))


def lookalike_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate IDs that differ only in case, padding or leading zeros."""
    return profiling.find_near_duplicate_ids(
        raw_events(spark, data_dir), stored_events(spark, data_dir)
    )


def rejection_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures by feed, batch and rejection reason."""
    return feeds.reasons_by_feed(
        raw_events(spark, data_dir), read_deliveries(spark, data_dir)
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival delay of each feed's new events to show when daily totals stabilize."""
    return feeds.lateness_by_feed(
        raw_events(spark, data_dir),
        stored_events(spark, data_dir),
        read_deliveries(spark, data_dir),
    )


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed outages longer than a day and the rows delivered when each ended."""
    return feeds.find_feed_outages(
        raw_events(spark, data_dir), read_deliveries(spark, data_dir)
    )


def unmatched_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with rows but no delivery record, a delivery record but no rows, or no valid rows."""
    return feeds.find_unmatched_deliveries(
        raw_events(spark, data_dir), read_deliveries(spark, data_dir)
    )


def spend_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each date's final spend was known after each batch, to show how quickly totals stabilize."""
    return feeds.spend_development(
        raw_events(spark, data_dir), stored_events(spark, data_dir)
    )


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rejected events were loaded from another record and which need to be resent."""
    return rejections.recovery_status(
        raw_events(spark, data_dir), stored_events(spark, data_dir)
    )


def freeform_timestamp_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leniently reparse timestamps in unsupported formats and flag the rows that this recovers."""
    return rejections.recover_timestamps(raw_events(spark, data_dir))


def spend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the spend reported in each channel's exports with the spend added by ingestion."""
    return outcomes.reconcile_spend(
        raw_events(spark, data_dir), stored_events(spark, data_dir)
    )


def event_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full event version history so that reports can be reproduced as of any arrival."""
    return versions.build_version_history(
        raw_events(spark, data_dir), stored_events(spark, data_dir)
    )


def conflicting_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resent events whose changed values are discarded because an accepted ID is immutable."""
    return versions.find_conflicting_resends(
        raw_events(spark, data_dir), stored_events(spark, data_dir)
    )


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of files that share five or more events."""
    return redeliveries.find_overlapping_files(raw_events(spark, data_dir))


def redelivery_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files linked by shared events into connected components, to be reviewed or reloaded together."""
    return redeliveries.group_overlapping_files(raw_events(spark, data_dir))


def double_counted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored events that duplicate another event within seconds under a different ID."""
    return anomalies.find_double_counted_events(stored_events(spark, data_dir))


def daily_spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a campaign's spend deviates sharply from the preceding four weeks."""
    return anomalies.detect_daily_spend_anomalies(stored_events(spark, data_dir))


def cpc_outlier_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely billing errors: events with a CPC over eight times their market's median."""
    return anomalies.detect_cpc_outliers(stored_events(spark, data_dir))
