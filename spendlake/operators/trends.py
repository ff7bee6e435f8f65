"""Daily and weekly campaign trends.

Events are pre-aggregated by date or week, so a per-campaign window partition is bounded by the number
of dates or weeks, even when the data is heavily skewed towards one campaign.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    lag,
    lit,
    min_by,
    stack,
    try_divide,
    unix_date,
    when,
)

from spendlake.functions.measures import (
    sum_metrics,
    rate_columns,
    row_count,
    sum_columns,
)
from spendlake.functions.numbers import to_cents
from spendlake.functions.timestamps import week_start
from spendlake.operators.merge import with_event_date
from spendlake.operators.metrics import between_dates
from spendlake.scaling.groups import OrderedGroupWindow
from spendlake.schema import METRICS, PLACEMENT_KEYS
from spendlake.workspace import checkpoint

DAYS_PER_WEEK = 7

DateRange = tuple[date, date]


def filter_named_campaigns(events: DataFrame) -> DataFrame:
    """Return events with a non-null campaign ID."""
    return events.where(col("entity_id").isNotNull())


def daily_campaign_totals(events: DataFrame) -> DataFrame:
    """Sum metrics by campaign and UTC date, excluding events without a campaign ID."""
    return (
        with_event_date(filter_named_campaigns(events))
        .groupBy("entity_id", "event_date")
        .agg(*sum_metrics())
    )


def daily_placement_totals(events: DataFrame) -> DataFrame:
    """Sum metrics by campaign, channel and UTC date."""
    return (
        with_event_date(events)
        .groupBy(*PLACEMENT_KEYS, "event_date")
        .agg(*sum_metrics())
    )


def _weekly_campaign_spend(events: DataFrame) -> DataFrame:
    week = week_start("event_date").alias("week_start")
    return (
        with_event_date(filter_named_campaigns(events))
        .groupBy("entity_id", week)
        .agg(*sum_columns("cost"))
    )


def rolling_metrics(events: DataFrame, days: int = DAYS_PER_WEEK) -> DataFrame:
    """Compute rolling totals and rates over ``days`` calendar days, plus cumulative spend, per campaign and channel."""
    placement_window = Window.partitionBy(*PLACEMENT_KEYS).orderBy("day_no")
    rolling_window = placement_window.rangeBetween(1 - days, Window.currentRow)
    return (
        daily_placement_totals(events)
        .withColumn("day_no", unix_date("event_date"))
        .withColumns(
            {
                "active_days": count("day_no").over(rolling_window).cast("int"),
                **{metric: F.sum(metric).over(rolling_window) for metric in METRICS},
                "cost_to_date": F.sum("cost").over(placement_window),
            }
        )
        .withColumns(rate_columns())
        .select(
            *PLACEMENT_KEYS,
            "event_date",
            "active_days",
            *METRICS,
            "ctr",
            "cpc",
            "cost_to_date",
        )
    )


def weekly_spend_changes(events: DataFrame) -> DataFrame:
    """Rank campaigns by absolute week-over-week spend change, including those that start or stop spending."""
    weekly_spend = checkpoint(_weekly_campaign_spend(events))
    cents = to_cents(col("cost"))
    zero = lit(0).cast("bigint")
    # Emit each week's spend twice: as its own current value and as the next week's previous value.
    stacked_spend = stack(
        lit(2),
        "week_start",
        cents,
        zero,
        date_add("week_start", DAYS_PER_WEEK),
        zero,
        cents,
    )
    changes = (
        weekly_spend.select(
            "entity_id",
            stacked_spend.alias("week_start", "cost_cents", "previous_cost_cents"),
        )
        .where(col("week_start") <= weekly_spend.agg(F.max("week_start")).scalar())
        .groupBy("entity_id", "week_start")
        .agg(*sum_columns("cost_cents", "previous_cost_cents"))
        .withColumn("change_cents", col("cost_cents") - col("previous_cost_cents"))
        .withColumn("largest_first", -F.abs("change_cents"))
    )
    rank_window = OrderedGroupWindow.of(
        changes, ["week_start"], ["largest_first", "entity_id"], key_source=weekly_spend
    )
    return rank_window.with_running_sums(mover_rank=lit(1)).rows().drop("largest_first")


def campaign_flights(events: DataFrame) -> DataFrame:
    """Group each campaign's consecutive active dates into flights, with the gap before each (gaps and islands)."""
    campaign_window = Window.partitionBy("entity_id").orderBy("event_date")
    gap_days = datediff("event_date", lag("event_date").over(campaign_window)) - 1
    return (
        daily_campaign_totals(events)
        .withColumn("pause", gap_days)
        .withColumn(
            "flight_no",
            count_if(~col("pause").eqNullSafe(0)).over(campaign_window).cast("int"),
        )
        .groupBy("entity_id", "flight_no")
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            min_by("pause", "event_date").alias("pause_days"),
            *sum_metrics(),
        )
        .withColumns(rate_columns())
    )


def launch_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly campaign retention and spend for each launch-week cohort."""
    weeks_since = (
        (datediff("week_start", "cohort_week") / DAYS_PER_WEEK)
        .cast("int")
        .alias("weeks_since")
    )
    return (
        _weekly_campaign_spend(events)
        .withColumn(
            "cohort_week", F.min("week_start").over(Window.partitionBy("entity_id"))
        )
        .groupBy("cohort_week", weeks_since)
        .agg(row_count("active_entities"), *sum_columns("cost"))
        # Every campaign is active in its launch week, so the maximum active count is the cohort size.
        .withColumn(
            "cohort_entities",
            F.max("active_entities").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("active_share", col("active_entities") / col("cohort_entities"))
        .select(
            "cohort_week",
            "weeks_since",
            "cohort_entities",
            "active_entities",
            "active_share",
            "cost",
        )
    )


def price_and_mix_effects(
    events: DataFrame, before: DateRange, after: DateRange
) -> DataFrame:
    """Decompose each campaign's CPC change between two periods into price and channel mix effects.

    ``cpc_same_mix`` reprices the earlier clicks at each channel's later CPC, falling back to its earlier
    CPC if the channel was dropped. The price effect is ``cpc_same_mix - cpc_before`` and the mix effect
    is ``cpc_after - cpc_same_mix``.
    """

    def sum_in_period(period: DateRange, metric: str) -> Column:
        return F.sum(when(col("event_date").between(*period), col(metric)))

    events_in_range = between_dates(
        filter_named_campaigns(events), min(*before, *after), max(*before, *after)
    )
    repriced_cost = col("clicks_before") * try_divide("cost_after", "clicks_after")
    return (
        events_in_range.where(col("clicks") > 0)
        .groupBy(*PLACEMENT_KEYS)
        .agg(
            *(
                sum_in_period(before, metric).alias(f"{metric}_before")
                for metric in ("clicks", "cost")
            ),
            *(
                sum_in_period(after, metric).alias(f"{metric}_after")
                for metric in ("clicks", "cost")
            ),
        )
        .groupBy("entity_id")
        .agg(
            (F.sum("cost_before") / F.sum("clicks_before")).alias("cpc_before"),
            (
                F.sum(coalesce(repriced_cost, "cost_before")) / F.sum("clicks_before")
            ).alias("cpc_same_mix"),
            (F.sum("cost_after") / F.sum("clicks_after")).alias("cpc_after"),
        )
        .where(col("cpc_before").isNotNull() & col("cpc_after").isNotNull())
    )
