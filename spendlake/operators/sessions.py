"""Sessionize campaign events into periods of continuous delivery. Partial sessions can be merged in any order."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, unix_micros

from spendlake.functions.measures import sum_columns
from spendlake.functions.numbers import floor_divide
from spendlake.functions.timestamps import seconds_between
from spendlake.operators.trends import filter_named_campaigns

SESSION_GAP = timedelta(minutes=30)


def _aggregate_intervals(intervals: DataFrame, label: Column) -> DataFrame:
    bounds = F.min("session_start").alias("session_start"), F.max("session_end").alias(
        "session_end"
    )
    return (
        intervals.groupBy("entity_id", label.alias("label"))
        .agg(*bounds, *sum_columns("events", "clicks", "cost"))
        .drop("label")
    )


def build_partial_sessions(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate events into time buckets of length ``gap``, which cannot span more than one session.

    With a 30-minute gap, this yields at most 48 rows per campaign per day, regardless of skew.
    """
    timestamp = col("event_timestamp")
    intervals = filter_named_campaigns(events).withColumns(
        {"session_start": timestamp, "session_end": timestamp, "events": lit(1)}
    )
    return _aggregate_intervals(
        intervals,
        floor_divide(unix_micros(timestamp), gap // timedelta(microseconds=1)),
    )


def merge_partial_sessions(
    partial_sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge each campaign's partial sessions that overlap or are at most ``gap`` apart."""
    campaign_window = Window.partitionBy("entity_id").orderBy("session_start")
    previous_end = F.max("session_end").over(
        campaign_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "silence", seconds_between(previous_end, "session_start")
        )
        .withColumn(
            "session_no",
            count_if(col("silence") > gap.total_seconds()).over(campaign_window),
        )
        .transform(_aggregate_intervals, col("session_no"))
    )
