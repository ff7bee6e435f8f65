"""Dashboard queries for individual metrics and short lists from the core reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.measures import sum_metrics, rate_columns
from spendlake.functions.numbers import round_money, whole_count
from spendlake.operators import metrics
from spendlake.sources.dataset import stored_events


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of campaigns and channels."""
    return metrics.summary(stored_events(spark, data_dir)).select(
        "total_entities", "total_sources"
    )


def global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total impressions, clicks and spend."""
    return metrics.summary(stored_events(spark, data_dir)).select(
        "total_impressions", "total_clicks", "total_cost"
    )


def top_source_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel with the highest spend."""
    return metrics.summary(stored_events(spark, data_dir)).select("top_source_by_cost")


def source_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend and campaign count per channel."""
    return metrics.source_costs(stored_events(spark, data_dir))


def source_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and derived rates per channel."""
    return (
        stored_events(spark, data_dir)
        .groupBy("source")
        .agg(*sum_metrics())
        .withColumns(rate_columns())
    )


def campaign_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend per campaign, rounded to cents only after aggregation."""
    return (
        stored_events(spark, data_dir)
        .groupBy("entity_id")
        .agg(round_money(F.sum("cost")).alias("total_cost"))
    )


def campaign_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total impressions and clicks per campaign as integers."""
    count_exprs = [
        whole_count(F.sum(name)).alias(f"total_{name}")
        for name in ("impressions", "clicks")
    ]
    return stored_events(spark, data_dir).groupBy("entity_id").agg(*count_exprs)


def one_placement(
    spark: SparkSession,
    data_dir: str,
    source: str = "search",
    entity_id: str = "cmp-evergreen",
) -> DataFrame:
    """Return metrics for one campaign on one channel. Both filters are pushed down to the Parquet scan."""
    return metrics.entity_metrics(
        stored_events(spark, data_dir), source=source, entity_id=entity_id
    )


def top_entities_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten campaign-channel pairs by spend."""
    return metrics.entity_metrics(stored_events(spark, data_dir), limit=10)


def default_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an unfiltered lookup with the default limit, returning the top 100 rows."""
    return metrics.entity_lookup(stored_events(spark, data_dir))
