"""Anomaly detection for validated events and daily spend totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    size,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
)

from spendlake.functions.numbers import array_median, to_cents
from spendlake.functions.timestamps import seconds_between
from spendlake.operators.trends import daily_campaign_totals
from spendlake.scaling.evaluation import with_columns_once
from spendlake.scaling.groups import OrderedGroupWindow
from spendlake.scaling.joins import lookup
from spendlake.scaling.quantiles import weighted_quantiles
from spendlake.schema import DIMENSIONS, EVENT_FIELDS, MARKET_KEYS, METRICS
from spendlake.workspace import materialize

MAX_REPEAT_GAP_SECONDS = 10


def mark_repeats(
    events: DataFrame, max_gap_seconds: float = MAX_REPEAT_GAP_SECONDS
) -> DataFrame:
    """Add ``first_event_id`` and ``delay_seconds`` to repeated events. Both are null for all other events.

    Events with identical dimensions and metrics are sessionized: a gap over ``max_gap_seconds`` starts a new session.
    """
    is_repeat = coalesce(
        seconds_between("_previous_at", "event_timestamp") <= max_gap_seconds,
        lit(False),
    )
    first_event = when(is_repeat, col("_chain_start"))
    return (
        OrderedGroupWindow.of(
            events, [*DIMENSIONS, *METRICS], ["event_timestamp", "event_id"]
        )
        .with_previous(_previous_at=col("event_timestamp"))
        .with_latest(
            _chain_start=when(~is_repeat, struct("event_id", "event_timestamp"))
        )
        .rows()
        .withColumn("first_event_id", first_event["event_id"])
        .withColumn(
            "delay_seconds",
            seconds_between(first_event["event_timestamp"], "event_timestamp"),
        )
        .drop("_previous_at", "_chain_start")
    )


def find_double_counted_events(
    events: DataFrame, max_gap_seconds: float = MAX_REPEAT_GAP_SECONDS
) -> DataFrame:
    """Return events that deduplication misses because they repeat another event's values under a new ID."""
    marked = mark_repeats(events.select(*EVENT_FIELDS), max_gap_seconds)
    return marked.where(col("first_event_id").isNotNull()).select(
        "event_id", "first_event_id", "delay_seconds", "cost"
    )


def detect_daily_spend_anomalies(
    events: DataFrame,
    baseline_days: int = 28,
    min_days: int = 7,
    max_deviations: float = 5,
) -> DataFrame:
    """Return days when a campaign's spend is an outlier relative to the median of its recent active days.

    Uses the median absolute deviation (MAD) so that an earlier spike does not mask a later one.
    """
    baseline_window = (
        Window.partitionBy("entity_id")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-baseline_days, -1)
    )
    median = col("median_cents")
    mad = col("mad_cents")
    daily_spend = (
        daily_campaign_totals(events)
        .select("entity_id", "event_date", to_cents(col("cost")).alias("cost_cents"))
        .withColumn("baseline", collect_list("cost_cents").over(baseline_window))
        .withColumn("baseline_days", size("baseline"))
        .where(col("baseline_days") >= min_days)
    )
    daily_spend = with_columns_once(
        daily_spend, {"median_cents": array_median(col("baseline"))}
    )
    daily_spend = daily_spend.withColumn(
        "distances", transform("baseline", lambda cents: F.abs(cents - median))
    )
    daily_spend = with_columns_once(
        daily_spend, {"mad_cents": array_median(col("distances"))}
    )
    is_outlier = (mad > 0) & (F.abs(col("cost_cents") - median) > max_deviations * mad)
    return daily_spend.where(is_outlier).drop("baseline", "distances")


def detect_cpc_outliers(
    events: DataFrame, max_multiple: float = 8, min_events: int = 20
) -> DataFrame:
    """Return events whose CPC exceeds ``max_multiple`` times the exact median for their channel and country."""
    median = col("market_median_cpc")
    event_cpcs = events.where(col("clicks") > 0).select(
        "event_id",
        "entity_id",
        *MARKET_KEYS,
        "cost",
        try_divide("cost", "clicks").alias("cpc")
    )
    medians = weighted_quantiles(
        event_cpcs, MARKET_KEYS, col("cpc"), lit(1), {"market_median_cpc": 0.5}
    )
    markets = medians.where((col("row_count") >= min_events) & (median > 0)).select(
        *MARKET_KEYS, median
    )
    return lookup(
        event_cpcs, materialize(markets, "market-medians"), MARKET_KEYS
    ).where(col("cpc") > max_multiple * median)
