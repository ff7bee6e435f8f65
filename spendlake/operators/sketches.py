"""Approximate aggregations using mergeable sketches that are built per task and combined by Spark."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    try_divide,
    xxhash64,
)

from spendlake.functions.measures import row_count, sum_columns
from spendlake.functions.text import is_present, null_if_missing
from spendlake.functions.timestamps import week_start
from spendlake.operators.merge import with_event_date
from spendlake.operators.trends import filter_named_campaigns

# HyperLogLog with 2^k buckets has a relative error of about 1.04 / sqrt(2^k): 0.8% at 8 KB, 0.3% at 64 KB.
_CAMPAIGN_SKETCH_BITS = 14
_ID_SKETCH_BITS = 17

# The relative rank error of an approximate quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000

# A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count, here under 0.1%.
_HEAVY_HITTER_COUNTERS = 4_000


def _distinct_sketch(column: str, bits: int) -> Column:
    # Hash the input because the sketch ignores empty strings, which are valid values here.
    return hll_sketch_agg(xxhash64(column), bits)


def build_daily_campaign_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and a HyperLogLog sketch of campaign IDs per channel and UTC date."""
    sketch = _distinct_sketch("entity_id", _CAMPAIGN_SKETCH_BITS).alias("campaigns")
    return (
        with_event_date(filter_named_campaigns(events))
        .groupBy("source", "event_date")
        .agg(row_count("events"), sketch)
    )


def estimate_active_campaigns(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct campaigns per channel at 'day', 'week' and 'all' grain."""
    periods = {
        "day": col("event_date"),
        "week": week_start("event_date"),
        "all": lit(None).cast("date"),
    }
    return (
        daily_sketches.withColumns(periods)
        .unpivot(
            ["source", "events", "campaigns"], list(periods), "grain", "period_start"
        )
        .groupBy("source", "grain", "period_start")
        .agg(
            *sum_columns("events"),
            hll_sketch_estimate(hll_union_agg("campaigns")).alias("estimated_entities"),
        )
    )


def estimate_duplicate_rates(raw: DataFrame) -> DataFrame:
    """Estimate each batch's duplicate rate, distinct ID count and cumulative distinct ID count.

    Only the sketches are shuffled, not the IDs.
    """
    # The unpartitioned window holds just one sketch per batch, regardless of batch size.
    cumulative_window = Window.orderBy("batch_no")
    return (
        raw.where(is_present(col("event_id")))
        .groupBy("batch_no")
        .agg(
            row_count("id_rows"),
            _distinct_sketch("event_id", _ID_SKETCH_BITS).alias("ids"),
        )
        .select(
            "batch_no",
            "id_rows",
            hll_sketch_estimate("ids").alias("estimated_ids"),
            hll_sketch_estimate(hll_union_agg("ids").over(cumulative_window)).alias(
                "estimated_ids_to_date"
            ),
        )
        .withColumn(
            "duplicate_share",
            greatest(1 - col("estimated_ids") / col("id_rows"), lit(0.0)),
        )
    )


def estimate_metric_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of event cost, CTR and CPC per channel. Each estimate is an observed value."""
    with_rates = events.withColumns(
        {
            "ctr": try_divide("clicks", "impressions"),
            "cpc": try_divide("cost", "clicks"),
        }
    )
    metrics = ["cost", "ctr", "cpc"]
    probabilities = [percentile / 100 for percentile in percentiles]

    def aggregate_quantiles(metric: str) -> Column:
        estimates = map_from_arrays(
            lit(list(percentiles)),
            percentile_approx(metric, probabilities, _RANK_ACCURACY),
        )
        return struct(
            count(metric).alias("events"), estimates.alias("estimates")
        ).alias(metric)

    return (
        with_rates.groupBy("source")
        .agg(*map(aggregate_quantiles, metrics))
        .unpivot("source", metrics, "metric", "found")
        .select(
            "source",
            "metric",
            "found.events",
            explode("found.estimates").alias("percentile", "estimate"),
        )
        .select("source", "metric", "percentile", "events", "estimate")
    )


def find_heavy_hitters(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find campaigns that account for at least ``min_share`` of a batch's rows, using bounded memory.

    The sketch can only overestimate counts, so there are no false negatives.
    """
    top_k = 2 * round(1 / min_share)
    num_counters = max(_HEAVY_HITTER_COUNTERS, 20 * top_k)
    top_campaigns = call_function(
        "approx_top_k", col("entity_id"), lit(top_k), lit(num_counters)
    )
    return (
        raw.where(null_if_missing(col("entity_id")).isNotNull())
        .groupBy("batch_no")
        .agg(top_campaigns.alias("leaders"), row_count("batch_rows"))
        .select(
            "batch_no",
            inline("leaders").alias("entity_id", "estimated_rows"),
            "batch_rows",
        )
        .where(col("estimated_rows") / col("batch_rows") >= min_share)
    )
