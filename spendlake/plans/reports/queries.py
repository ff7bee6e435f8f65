"""Reporting queries for spend, click-through rate (CTR) and cost per click (CPC) over stored events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendlake.operators import breakdowns, metrics, trends
from spendlake.plans.working_copies import create_lake_with_history
from spendlake.sources.dataset import lookup_requests, stored_events, resolve_table_path


def entity_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every logged campaign lookup, applying each request's filters and limit."""
    return metrics.run_batch_lookups(
        stored_events(spark, data_dir), lookup_requests(spark, data_dir)
    )


def source_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by spend, including their spend shares and campaign counts."""
    return metrics.rank_sources(stored_events(spark, data_dir))


def metrics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and rates by channel, country and event type, including all subtotals."""
    return breakdowns.metrics_cube(stored_events(spark, data_dir))


def top_entities_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three campaigns by spend for each channel and country."""
    return breakdowns.top_campaigns_per_market(stored_events(spark, data_dir))


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative spend distribution over campaigns, highest spend first."""
    return breakdowns.spend_concentration(stored_events(spark, data_dir))


def entity_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each campaign depends on a single channel."""
    return breakdowns.channel_mix(stored_events(spark, data_dir))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute impressions, clicks, conversions and their unit costs per campaign and channel."""
    return breakdowns.conversion_funnel(stored_events(spark, data_dir))


def hour_of_week_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel metrics by UTC weekday and hour for bid scheduling."""
    return breakdowns.hour_of_week_metrics(stored_events(spark, data_dir))


def cpc_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly CPC quartiles for each channel."""
    return breakdowns.cpc_quartiles(stored_events(spark, data_dir))


def rolling_week_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day totals and rates, plus cumulative spend, per campaign and channel."""
    return trends.rolling_metrics(stored_events(spark, data_dir))


def weekly_spend_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each week's campaigns by week-over-week spend change."""
    return trends.weekly_spend_changes(stored_events(spark, data_dir))


def entity_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's flights (runs of consecutive active days) and the gaps between them."""
    return trends.campaign_flights(stored_events(spark, data_dir))


def launch_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly campaign retention and spend by launch-week cohort."""
    return trends.launch_cohorts(stored_events(spark, data_dir))


def cpc_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each campaign's CPC change between two four-week periods into price and channel mix effects."""
    baseline_period = (date(2026, 2, 16), date(2026, 3, 15))
    comparison_period = (date(2026, 3, 16), date(2026, 4, 12))
    return trends.price_and_mix_effects(
        stored_events(spark, data_dir), baseline_period, comparison_period
    )
