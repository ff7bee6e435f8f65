"""Recommend new channels for each campaign based on the performance of similar campaigns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, first, sqrt

from spendlake.functions.measures import sum_metrics, ratio, row_count, sum_columns
from spendlake.functions.text import normalize_text
from spendlake.operators.trends import filter_named_campaigns
from spendlake.scaling.joins import lookup
from spendlake.scaling.ranking import top_n_per_group
from spendlake.schema import CONVERSION_EVENT_TYPE, METRICS, PLACEMENT_KEYS
from spendlake.workspace import checkpoint

# Pseudocount for smoothing channel efficiency: this many conversions at the peers' average cost per conversion.
_PRIOR_CONVERSIONS = 10


def recommend_channels(
    events: DataFrame, count: int = 3, min_peers: int = 2
) -> DataFrame:
    """Recommend up to ``count`` unused channels per campaign, with its peers' CTR and CPC on each.

    Peers are campaigns with the same main channel by spend. ``budget_share`` is the peers' average share of
    spend on the recommended channel. ``efficiency`` is their conversions per unit cost on that channel
    relative to all channels. ``score`` is ``budget_share * sqrt(efficiency)``. Channel names are normalized
    before grouping.
    """
    spend_window = Window.partitionBy("entity_id").orderBy(desc("cost"), "source")
    placements = checkpoint(
        filter_named_campaigns(events)
        .where(col("source").isNotNull())
        .groupBy("entity_id", normalize_text(col("source")).alias("source"))
        .agg(
            *sum_metrics(),
            count_if(col("event_type") == CONVERSION_EVENT_TYPE).alias("conversions")
        )
        .withColumn("main_source", first("source").over(spend_window))
        .withColumn(
            "share", ratio("cost", F.sum("cost").over(Window.partitionBy("entity_id")))
        )
    )
    peer_window = Window.partitionBy("main_source")
    expected_conversions = col("cost") * ratio(
        F.sum("conversions").over(peer_window), F.sum("cost").over(peer_window)
    )
    peer_stats = (
        placements.groupBy("main_source", "source")
        .agg(row_count("peers"), *sum_columns(*METRICS, "conversions", "share"))
        .select(
            "main_source",
            "source",
            "peers",
            (col("share") / F.max("peers").over(peer_window)).alias("budget_share"),
            (
                (col("conversions") + _PRIOR_CONVERSIONS)
                / (expected_conversions + _PRIOR_CONVERSIONS)
            ).alias("efficiency"),
            ratio("clicks", "impressions").alias("peer_ctr"),
            ratio("cost", "clicks").alias("peer_cpc"),
        )
        .where(col("peers") >= min_peers)
        .withColumn("score", col("budget_share") * sqrt("efficiency"))
    )
    campaigns = placements.where(col("source") == col("main_source")).select(
        "entity_id", "main_source"
    )
    candidates = lookup(campaigns, peer_stats, ["main_source"]).join(
        placements, list(PLACEMENT_KEYS), "left_anti"
    )
    return top_n_per_group(
        candidates,
        ["entity_id"],
        [desc("score"), "source"],
        count,
        "recommendation_rank",
    )
