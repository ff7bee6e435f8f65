"""The core reports: campaign metrics, campaign lookups, the summary and table profiles."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    grouping,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from spendlake.functions.measures import sum_metrics, rate_columns, ratio, row_count
from spendlake.functions.numbers import round_money, whole_count
from spendlake.functions.timestamps import utc_midnight
from spendlake.operators.merge import has_event_date, with_event_date
from spendlake.scaling.joins import lookup
from spendlake.scaling.ranking import sort_with_row_number, top_n_per_group
from spendlake.schema import PLACEMENT_KEYS
from spendlake.workspace import checkpoint

DEFAULT_LOOKUP_LIMIT = 100
MAX_LOOKUP_LIMIT = 1_000

_REPORTED_METRICS = ("total_impressions", "total_clicks", "total_cost", "ctr", "cpc")


def _spend_order() -> list[Column]:
    return [desc("total_cost"), asc_nulls_last("entity_id"), asc_nulls_last("source")]


def placement_sums(events: DataFrame) -> DataFrame:
    """Sum impressions, clicks and cost per campaign and channel, without rounding."""
    return events.groupBy(*PLACEMENT_KEYS).agg(*sum_metrics())


def format_totals(sums: DataFrame, *extra_columns: str) -> DataFrame:
    """Round ``placement_sums`` for display. Rates are computed from the unrounded sums."""
    return sums.select(
        *PLACEMENT_KEYS,
        *extra_columns,
        whole_count("impressions").alias("total_impressions"),
        whole_count("clicks").alias("total_clicks"),
        round_money("cost").alias("total_cost"),
        *(rate.alias(name) for name, rate in rate_columns().items()),
    )


def filter_events(
    events: DataFrame, source: str | None = None, entity_id: str | None = None
) -> DataFrame:
    """Return events that match both filters exactly. None disables a filter; an empty string does not."""
    for name, value in (("source", source), ("entity_id", entity_id)):
        if value is not None:
            events = events.where(col(name) == value)
    return events


def between_dates(events: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return events in an inclusive UTC date range, with their ``event_date``.

    Uses partition pruning on date-partitioned tables. Without ``event_date``, the scan filters by timestamp.
    """
    if has_event_date(events):
        return events.where(col("event_date").between(start_date, end_date))
    timestamp = col("event_timestamp")
    start = utc_midnight(start_date)
    end = utc_midnight(end_date + timedelta(days=1))
    return with_event_date(events.where((timestamp >= start) & (timestamp < end)))


def entity_metrics(
    events: DataFrame,
    *,
    source: str | None = None,
    entity_id: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return totals and rates per campaign and channel, sorted by descending spend and then by name."""
    return sort_by_spend(
        format_totals(placement_sums(filter_events(events, source, entity_id))), limit
    )


def entity_lookup(
    events: DataFrame,
    *,
    source: str | None = None,
    entity_id: str | None = None,
    limit: int = DEFAULT_LOOKUP_LIMIT,
) -> DataFrame:
    """Run ``entity_metrics`` with a validated limit, keeping the result small enough for interactive use."""
    return entity_metrics(
        events, source=source, entity_id=entity_id, limit=validate_limit(limit)
    )


def sort_by_spend(totals: DataFrame, limit: int | None = None) -> DataFrame:
    """Sort ``format_totals`` output by descending spend, then by name with nulls last, and apply any ``limit``."""
    ranked = totals.orderBy(*_spend_order())
    return ranked if limit is None else ranked.limit(limit)


def validate_limit(limit: int) -> int:
    """Return the lookup limit, raising ``ValueError`` if it is out of range."""
    if not 1 <= limit <= MAX_LOOKUP_LIMIT:
        raise ValueError(f"limit must be between 1 and {MAX_LOOKUP_LIMIT}, not {limit}")
    return limit


def run_batch_lookups(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Run a batch of ``entity_lookup`` requests in one pass over the events.

    Results are ranked once per distinct filter pair. Requests are then joined to them on filters and rank,
    which avoids skew by distributing identical requests across ranks instead of a single hot key.
    A request that is refused or has no matches returns one row with rank 0 and the corresponding status.
    """
    filter_keys = ["wanted_source", "wanted_entity"]
    request_params = requests.select(
        "request_id",
        col("source").alias("wanted_source"),
        col("entity_id").alias("wanted_entity"),
        coalesce("row_limit", lit(DEFAULT_LOOKUP_LIMIT)).alias("row_limit"),
    )
    # Each group matches both a filter on its own value and a null (disabled) filter.
    matches = format_totals(placement_sums(events))
    for filter_key, name in zip(filter_keys, ("source", "entity_id")):
        matches = matches.withColumn(
            filter_key, explode(array_distinct(array(col(name), lit(None))))
        )
    matches = lookup(
        matches, request_params.select(filter_keys).distinct(), filter_keys, "left_semi"
    )
    results = checkpoint(
        top_n_per_group(
            matches, filter_keys, _spend_order(), MAX_LOOKUP_LIMIT, "spend_rank"
        )
    )

    status = (
        when(~col("row_limit").between(1, MAX_LOOKUP_LIMIT), "refused")
        .when(col("available").isNull(), "empty")
        .otherwise("ok")
    )
    ranks = when(
        status == "ok", sequence(lit(1), least("row_limit", "available"))
    ).otherwise(lit([0]))
    result_counts = results.groupBy(filter_keys).agg(
        F.max("spend_rank").alias("available")
    )
    request_ranks = (
        lookup(request_params, result_counts, filter_keys, "left")
        .distinct()
        .select(
            "request_id",
            *filter_keys,
            status.alias("status"),
            explode(ranks).alias("spend_rank"),
        )
    )
    return lookup(request_ranks, results, [*filter_keys, "spend_rank"], "left").select(
        "request_id", "spend_rank", "status", *PLACEMENT_KEYS, *_REPORTED_METRICS
    )


def summary(events: DataFrame) -> DataFrame:
    """Return one row with distinct campaign and channel counts, totals, overall rates and the top channel by spend.

    A single scan aggregates by campaign and by channel. Rates are computed from the rounded totals to
    match the displayed figures; the top channel is selected by unrounded spend.
    """
    subtotals = events.groupingSets([["entity_id"], ["source"]], *PLACEMENT_KEYS).agg(
        (grouping("entity_id") == 1).alias("is_channel"), *sum_metrics()
    )

    def total(metric: str) -> Column:
        return coalesce(F.sum(when(col("is_channel"), col(metric))), lit(0.0))

    cost, source = col("cost"), col("source")
    sort_key = when(
        col("is_channel"), struct(cost.isNull(), -cost, source.isNull(), source)
    )
    return subtotals.agg(
        count("entity_id").alias("total_entities"),
        count("source").alias("total_sources"),
        whole_count(total("impressions")).alias("total_impressions"),
        whole_count(total("clicks")).alias("total_clicks"),
        round_money(total("cost")).alias("total_cost"),
        ratio(whole_count(total("clicks")), whole_count(total("impressions"))).alias(
            "overall_ctr"
        ),
        ratio(round_money(total("cost")), whole_count(total("clicks"))).alias(
            "overall_cpc"
        ),
        min_by(source, sort_key).alias("top_source_by_cost"),
    )


def source_costs(events: DataFrame) -> DataFrame:
    """Return unrounded spend and the campaign count per channel."""
    placements = events.groupBy(*PLACEMENT_KEYS).agg(F.sum("cost").alias("cost"))
    return placements.groupBy("source").agg(
        F.sum("cost").alias("source_cost"), count("entity_id").alias("entities")
    )


def rank_sources(events: DataFrame) -> DataFrame:
    """Rank channels by spend and compute each one's share. Rank 1 matches the top channel in ``summary``."""
    ranked = sort_with_row_number(
        source_costs(events), [desc("source_cost"), asc_nulls_last("source")], "rank"
    )
    total_cost = ranked.agg(F.sum("source_cost")).scalar()
    return ranked.withColumn("total", total_cost).select(
        "source",
        "source_cost",
        ratio("source_cost", "total").alias("cost_share"),
        "entities",
        col("rank").cast("int").alias("spend_rank"),
    )


def date_profile(events: DataFrame) -> DataFrame:
    """Return the row count, campaign count, totals and timestamp range per UTC date."""
    return (
        with_event_date(events)
        .groupBy("event_date")
        .agg(
            row_count("events"),
            count_distinct("entity_id").alias("entities"),
            *sum_metrics(),
            F.min("event_timestamp").alias("min_event_timestamp"),
            F.max("event_timestamp").alias("max_event_timestamp"),
        )
    )


def placement_profile(events: DataFrame, *extra_counts: str) -> DataFrame:
    """Return row count, unrounded totals, rates, timestamp range and ``extra_counts`` sums per campaign and channel."""
    return events.groupBy(*PLACEMENT_KEYS).agg(
        row_count("events"),
        *sum_metrics(),
        ratio(F.sum("clicks"), F.sum("impressions")).alias("ctr"),
        ratio(F.sum("cost"), F.sum("clicks")).alias("cpc"),
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in extra_counts),
        F.min("event_timestamp").alias("min_event_timestamp"),
        F.max("event_timestamp").alias("max_event_timestamp"),
    )


def date_checksums(events: DataFrame, optional_column: str) -> DataFrame:
    """Return per-date control totals that a rewrite must preserve, including ``optional_column``'s non-null count."""
    return events.groupBy("event_date").agg(
        row_count("events"),
        count_distinct("event_id").alias("distinct_ids"),
        count(optional_column).alias(f"{optional_column}_rows"),
        *sum_metrics(),
    )
