"""Spend and rate breakdowns by channel, country, campaign and hour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    grouping,
    least,
    lit,
    min_by,
    struct,
    try_divide,
    weekday,
    when,
)

from spendlake.functions.measures import (
    sum_metrics,
    rate_columns,
    ratio,
    row_count,
    sum_columns,
)
from spendlake.functions.numbers import round_money
from spendlake.functions.text import join_labels
from spendlake.functions.timestamps import utc_hour, week_start
from spendlake.operators.merge import with_event_date
from spendlake.operators.metrics import placement_sums
from spendlake.operators.trends import filter_named_campaigns
from spendlake.scaling.groups import OrderedGroupWindow
from spendlake.scaling.joins import lookup
from spendlake.scaling.quantiles import weighted_quantiles
from spendlake.scaling.ranking import top_n_per_group
from spendlake.schema import CONVERSION_EVENT_TYPE, MARKET_KEYS, METRICS, PLACEMENT_KEYS
from spendlake.workspace import checkpoint

_CUBE_DIMENSIONS = ("source", "country", "event_type")
_QUARTILES = {"p25_cpc": 0.25, "p50_cpc": 0.5, "p75_cpc": 0.75}


def metrics_cube(events: DataFrame) -> DataFrame:
    """Compute totals, rates and campaign counts for every grouping set of channel, country and event type.

    Events are pre-aggregated per campaign, so the cube's 8x row expansion applies only to the aggregates.
    """
    grouped_by = join_labels(
        ",", {name: grouping(name) == 0 for name in _CUBE_DIMENSIONS}
    )
    return (
        events.groupBy(*_CUBE_DIMENSIONS, "entity_id")
        .agg(row_count("events"), *sum_metrics())
        .cube(*_CUBE_DIMENSIONS)
        .agg(
            grouped_by.alias("grouped_by"),
            count_distinct("entity_id").alias("entities"),
            *sum_columns("events", *METRICS),
        )
        .replace("", "total", "grouped_by")
        .select("grouped_by", *_CUBE_DIMENSIONS, "events", "entities", *METRICS)
        .withColumns(rate_columns())
    )


def top_campaigns_per_market(events: DataFrame, count: int = 3) -> DataFrame:
    """Return the top ``count`` campaigns by spend per channel and country, with their share of market spend."""
    campaign_totals = checkpoint(
        filter_named_campaigns(events)
        .groupBy(*MARKET_KEYS, "entity_id")
        .agg(*sum_metrics())
    )
    top_campaigns = top_n_per_group(
        campaign_totals,
        MARKET_KEYS,
        [round_money("cost").desc(), "entity_id"],
        count,
        "spend_rank",
    )
    return (
        lookup(
            top_campaigns,
            campaign_totals.groupBy(*MARKET_KEYS).agg(
                F.sum("cost").alias("market_cost")
            ),
            MARKET_KEYS,
        )
        .withColumns({**rate_columns(), "cost_share": ratio("cost", "market_cost")})
        .select(
            *MARKET_KEYS,
            "spend_rank",
            "entity_id",
            *METRICS,
            "ctr",
            "cpc",
            "cost_share",
        )
    )


def spend_concentration(events: DataFrame) -> DataFrame:
    """Rank campaigns by spend and compute their individual and cumulative shares of the total."""
    cost = col("cost")
    campaigns = (
        filter_named_campaigns(events)
        .groupBy("entity_id")
        .agg(*sum_columns("cost"))
        .withColumn("dearest_first", -round_money(cost))
    )
    return (
        OrderedGroupWindow.of(campaigns, [], ["dearest_first", "entity_id"])
        .with_running_sums(spend_rank=lit(1), cost_so_far=cost)
        .with_totals(total_cost=cost)
        .rows()
        .select(
            "entity_id",
            "spend_rank",
            cost,
            ratio(cost, "total_cost").alias("cost_share"),
            least(ratio("cost_so_far", "total_cost"), lit(1.0)).alias(
                "cumulative_share"
            ),
        )
    )


def channel_mix(events: DataFrame) -> DataFrame:
    """Return the top channel and Herfindahl index (sum of squared channel shares) of each campaign with spend."""
    cost, source = col("cost"), col("source")
    top_channel = min_by(
        struct(source, cost), struct(-round_money(cost), source.isNull(), source)
    )
    total_cost = F.sum(cost)
    return (
        placement_sums(events)
        .groupBy("entity_id")
        .agg(
            total_cost.alias("cost"),
            count_if(cost > 0).cast("int").alias("paid_sources"),
            top_channel["source"].alias("top_source"),
            try_divide(top_channel["cost"], total_cost).alias("top_share"),
            try_divide(F.sum(cost * cost), total_cost * total_cost).alias(
                "concentration"
            ),
        )
        .where(cost > 0)
    )


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Compute impression, click and conversion metrics and zero-click spend per campaign and channel."""
    return (
        events.groupBy(*PLACEMENT_KEYS)
        .agg(
            *sum_metrics(),
            count_if(col("event_type") == CONVERSION_EVENT_TYPE).alias("conversions"),
            F.sum(when(col("clicks") == 0, col("cost")).otherwise(0.0)).alias(
                "clickless_cost"
            ),
        )
        .withColumns(rate_columns())
        .select(
            *PLACEMENT_KEYS,
            *METRICS,
            "ctr",
            "cpc",
            "conversions",
            ratio("conversions", "clicks").alias("conversion_rate"),
            ratio("cost", "conversions").alias("cost_per_conversion"),
            "clickless_cost",
        )
    )


def hour_of_week_metrics(events: DataFrame) -> DataFrame:
    """Compute totals and rates per channel, UTC weekday and hour, with CTR indexed to the channel's overall CTR."""
    channel_window = Window.partitionBy("source")
    return (
        with_event_date(events)
        .groupBy(
            "source",
            (weekday("event_date") + 1).alias("weekday"),
            utc_hour("event_timestamp").alias("hour_of_day"),
        )
        .agg(row_count("events"), *sum_metrics())
        .withColumns(rate_columns())
        .withColumn(
            "source_ctr",
            ratio(
                F.sum("clicks").over(channel_window),
                F.sum("impressions").over(channel_window),
            ),
        )
        .withColumn("ctr_index", ratio("ctr", "source_ctr"))
        .drop("source_ctr")
    )


def cpc_quartiles(events: DataFrame) -> DataFrame:
    """Compute exact click-weighted CPC quartiles by channel and week."""
    keys = ["source", "week_start"]
    clicked = (
        with_event_date(events)
        .where(col("clicks") > 0)
        .withColumn("week_start", week_start("event_date"))
    )
    return weighted_quantiles(
        clicked, keys, try_divide("cost", "clicks"), col("clicks"), _QUARTILES
    ).select(
        *keys,
        col("row_count").alias("events"),
        col("total_weight").alias("clicks"),
        *_QUARTILES,
    )
