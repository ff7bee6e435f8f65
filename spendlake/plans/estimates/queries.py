"""Approximate queries with known error bounds, for when exact results would require a full shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendlake.functions.measures import row_count
from spendlake.operators import sketches
from spendlake.operators.id_filter import build_id_filter, flag_candidate_ids
from spendlake.operators.rejections import sample_rejected_rows
from spendlake.operators.validation import select_raw_ids
from spendlake.sources.dataset import raw_events, stored_events
from spendlake.sources.result_tables import save_table
from spendlake.workspace import new_work_folder


def approx_active_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save one sketch per channel and day, then merge them to estimate active campaigns for each period."""
    daily_sketches = sketches.build_daily_campaign_sketches(
        stored_events(spark, data_dir)
    )
    return sketches.estimate_active_campaigns(
        save_table(daily_sketches, new_work_folder(spark, "campaign-sketches"))
    )


def approx_duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each batch's duplicate rate and the number of distinct events awaiting ingestion."""
    return sketches.estimate_duplicate_rates(raw_events(spark, data_dir))


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's distribution of cost, CTR and CPC per event, up to the 99th percentile."""
    return sketches.estimate_metric_quantiles(stored_events(spark, data_dir))


def heavy_hitter_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaigns that account for at least 1% of a batch's rows."""
    return sketches.find_heavy_hitters(raw_events(spark, data_dir))


def stored_id_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of the stored IDs and use it to flag incoming IDs that may be resends."""
    id_filter = save_table(
        build_id_filter(stored_events(spark, data_dir)),
        new_work_folder(spark, "id-filter"),
    )
    incoming_ids = select_raw_ids(raw_events(spark, data_dir)).where(
        col("event_id").isNotNull()
    )
    return flag_candidate_ids(
        incoming_ids.groupBy("event_id").agg(row_count("raw_rows")), id_filter
    )


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of ten rejected rows per batch and failure type for manual review."""
    return sample_rejected_rows(raw_events(spark, data_dir))
