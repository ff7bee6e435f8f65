"""Daily spend forecasting per campaign.

A forecast is the campaign's recent baseline level times a weekend or weekday seasonal factor. Both use medians,
which are robust to one-day cost spikes. A campaign that has been inactive for unusually long is treated as paused.
"""

import calendar
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_sub,
    datediff,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    size,
    struct,
    transform,
    weekday,
    when,
)

from spendlake.functions.numbers import array_median
from spendlake.operators.metrics import between_dates
from spendlake.operators.trends import daily_campaign_totals
from spendlake.scaling.evaluation import with_columns_once

HISTORY_DAYS = 28

# Lookback windows in days. The baseline level is the mean of the medians over these windows.
_LEVEL_SPANS = (7, 14, HISTORY_DAYS)

# A campaign is paused if its current run of inactive days is less likely than this at its usual activity rate.
_PAUSE_PROBABILITY_THRESHOLD = 0.1

# Damping exponent for a campaign's weekend-to-weekday spend ratio, and the maximum factor it may differ from 1 by.
_SEASONALITY_DAMPING = 0.6
_MAX_WEEKEND_RATIO = 2.0


def forecast_spend(events: DataFrame, start: date, horizon_days: int = 7) -> DataFrame:
    """Return daily ``forecast_cost`` from ``start`` for each campaign active in the preceding four weeks."""
    dates = sequence(lit(start), lit(start + timedelta(horizon_days - 1)))
    return (
        with_columns_once(
            _build_spend_history(events, start), {"weekend_ratio": _weekend_ratio()}
        )
        .withColumn(
            "levelled",
            transform("days", lambda day: day["cost"] / _seasonal_factor(day["date"])),
        )
        .withColumn("level", when(_is_paused(), 0.0).otherwise(_baseline_level()))
        .withColumn("forecast_date", explode(dates))
        .withColumn(
            "forecast_cost", col("level") * _seasonal_factor(col("forecast_date"))
        )
        .select("entity_id", "forecast_date", "forecast_cost")
    )


def backtest_spend(events: DataFrame, start: date, horizon_days: int = 7) -> DataFrame:
    """Join the output of ``forecast_spend`` with the held-out ``actual_cost`` for each date."""
    actuals = daily_campaign_totals(
        between_dates(events, start, start + timedelta(horizon_days - 1))
    ).select(
        "entity_id",
        col("event_date").alias("forecast_date"),
        col("cost").alias("actual_cost"),
    )
    return (
        forecast_spend(events, start, horizon_days)
        .join(actuals, ["entity_id", "forecast_date"], "left")
        .fillna({"actual_cost": 0.0})
    )


def _build_spend_history(events: DataFrame, start: date) -> DataFrame:
    """Build each campaign's zero-filled cost series ``days``, newest first, back to its first active day in range."""
    age = datediff(lit(start), "event_date")

    def build_daily_record(days_ago: Column) -> Column:
        cost = coalesce(col("cost_by_age")[days_ago], lit(0.0))
        return struct(date_sub(lit(start), days_ago).alias("date"), cost.alias("cost"))

    return (
        daily_campaign_totals(
            between_dates(events, start - timedelta(HISTORY_DAYS), start - timedelta(1))
        )
        .groupBy("entity_id")
        .agg(
            map_from_entries(collect_list(struct(age, "cost"))).alias("cost_by_age"),
            (F.min(age) - 1).alias("quiet_days"),
            F.max(age).alias("span"),
        )
        .withColumn("days", transform(sequence(lit(1), "span"), build_daily_record))
    )


def _is_weekend(day: Column) -> Column:
    return weekday(day) >= calendar.SATURDAY


def _weekend_ratio() -> Column:
    active_days = F.filter("days", lambda day: day["cost"] > 0)
    weekend_median = array_median(
        F.filter(active_days, lambda day: _is_weekend(day["date"]))["cost"]
    )
    weekday_median = array_median(
        F.filter(active_days, lambda day: ~_is_weekend(day["date"]))["cost"]
    )
    ratio = coalesce(weekend_median / weekday_median, lit(1.0))
    return (
        least(greatest(ratio, lit(1 / _MAX_WEEKEND_RATIO)), lit(_MAX_WEEKEND_RATIO))
        ** _SEASONALITY_DAMPING
    )


def _seasonal_factor(day: Column) -> Column:
    return when(_is_weekend(day), col("weekend_ratio")).otherwise(1.0)


def _baseline_level() -> Column:
    return sum(
        array_median(F.slice("levelled", 1, span)) for span in _LEVEL_SPANS
    ) / len(_LEVEL_SPANS)


def _is_paused() -> Column:
    activity_rate = size("cost_by_age") / (col("span") - col("quiet_days") + 1)
    return (1 - activity_rate) ** col("quiet_days") < _PAUSE_PROBABILITY_THRESHOLD
