"""Feed quality metrics: rejected rows, late-arriving data and outages.

Rows are pre-aggregated per file before the join to delivery notices, so large files do not inflate the join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    bool_or,
    coalesce,
    col,
    count_distinct,
    datediff,
    explode,
    lit,
    min_by,
    size,
    split,
    when,
)

from spendlake.functions.measures import ratio, row_count, sum_columns
from spendlake.functions.timestamps import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    seconds_between,
    utc_date,
)
from spendlake.operators.merge import (
    append_by_name,
    keep_first,
    filter_new_events,
    with_event_date,
)
from spendlake.operators.validation import (
    REASON_SEPARATOR,
    flag_valid_rows,
    tag_rejections,
    valid_rows,
)
from spendlake.scaling.joins import lookup

LATE_AFTER_DAYS = 1


def join_delivery_notices(
    df: DataFrame, deliveries: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``feed`` and ``received_at`` by joining deduplicated delivery notices on ``file_id``."""
    return lookup(
        df,
        deliveries.select("file_id", "feed", "received_at").distinct(),
        ["file_id"],
        how,
    )


def reasons_by_feed(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count rejected rows and affected files per batch, feed and individual rejection reason."""
    feed_keys = ["batch_no", "feed"]
    file_stats = (
        tag_rejections(raw)
        .groupBy("batch_no", "file_id", "rejection_reason")
        .agg(row_count("rows"))
    )
    reasons = array_remove(split("rejection_reason", REASON_SEPARATOR), "")
    # Every row is also counted under a null reason, which gives the feed total without a second pass.
    total_rows = F.max(when(col("reason").isNull(), col("rejected_rows"))).over(
        Window.partitionBy(feed_keys)
    )
    return (
        join_delivery_notices(file_stats, deliveries, "left")
        .withColumn("reason", explode(array_append(reasons, lit(None).cast("string"))))
        .groupBy(*feed_keys, "reason")
        .agg(
            F.sum("rows").alias("rejected_rows"),
            F.sum(when(size(reasons) == 1, col("rows")).otherwise(0)).alias(
                "sole_reason_rows"
            ),
            count_distinct("file_id").alias("files"),
        )
        .withColumn("row_share", col("rejected_rows") / total_rows)
        .where(col("reason").isNotNull())
    )


def lateness_by_feed(
    raw: DataFrame, stored: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Summarize the lag in days from event date to arrival for new events, per batch and feed."""
    feed_keys = ["batch_no", "feed"]
    lag, event_count = col("lag"), col("events")
    file_stats = (
        filter_new_events(keep_first(valid_rows(raw)), stored)
        .groupBy("batch_no", "file_id", utc_date("event_timestamp").alias("event_date"))
        .agg(row_count("events"), *sum_columns("cost"))
    )
    # Aggregate to one row per day of lag so that window partition size is bounded by the date range.
    histogram = (
        join_delivery_notices(file_stats, deliveries)
        .groupBy(
            *feed_keys, datediff(utc_date("received_at"), "event_date").alias("lag")
        )
        .agg(*sum_columns("events", "cost"))
        .withColumn(
            "up_to_lag",
            F.sum(event_count).over(Window.partitionBy(feed_keys).orderBy(lag)),
        )
        .withColumn("in_feed", F.sum(event_count).over(Window.partitionBy(feed_keys)))
    )

    def lag_percentile(percent: int) -> Column:
        return F.min(when(col("up_to_lag") * 100 >= col("in_feed") * percent, lag))

    return histogram.groupBy(feed_keys).agg(
        *sum_columns("events"),
        F.sum(when(lag > LATE_AFTER_DAYS, event_count).otherwise(0)).alias(
            "late_events"
        ),
        F.sum(when(lag < 0, event_count).otherwise(0)).alias("future_events"),
        lag_percentile(50).alias("median_lag_days"),
        lag_percentile(95).alias("p95_lag_days"),
        F.sum(when(lag > LATE_AFTER_DAYS, col("cost")).otherwise(0.0)).alias(
            "late_cost"
        ),
    )


def find_feed_outages(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Find gaps of over 24 hours with no valid rows from a feed, and the backlog delivered at the end of each.

    Such a gap always crosses a date boundary, so only the first and last delivery of each date are compared.
    """
    file_stats = valid_rows(raw).groupBy("file_id").agg(row_count("rows"))
    gap_seconds = seconds_between("silent_from", "silent_until")
    return (
        join_delivery_notices(file_stats, deliveries.where(col("feed").isNotNull()))
        .groupBy("feed", "received_at")
        .agg(*sum_columns("rows"))
        .groupBy("feed", utc_date("received_at").alias("day"))
        .agg(
            F.min("received_at").alias("silent_until"),
            min_by("rows", "received_at").alias("backlog_rows"),
            F.max("received_at").alias("last_received_at"),
        )
        .withColumn(
            "silent_from",
            F.lag("last_received_at").over(Window.partitionBy("feed").orderBy("day")),
        )
        .where(gap_seconds > SECONDS_PER_DAY)
        .select(
            "feed",
            "silent_from",
            "silent_until",
            (gap_seconds / SECONDS_PER_HOUR).alias("silent_hours"),
            "backlog_rows",
        )
    )


def find_unmatched_deliveries(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Find files that are 'unannounced' (no delivery notice), 'empty' (no rows) or 'unusable' (no valid rows)."""
    file_stats = (
        flag_valid_rows(raw)
        .groupBy("file_id")
        .agg(row_count("raw_rows"), bool_or("is_valid").alias("usable"))
    )
    notices = deliveries.select(
        "file_id", "feed", "file_name", "received_at"
    ).distinct()
    finding = (
        when(col("received_at").isNull(), "unannounced")
        .when(col("raw_rows").isNull(), "empty")
        .when(~col("usable"), "unusable")
    )
    return (
        notices.join(file_stats, "file_id", "full")
        .select(
            *notices.columns,
            finding.alias("finding"),
            coalesce("raw_rows", lit(0)).alias("raw_rows"),
        )
        .where(col("finding").isNotNull())
    )


def spend_development(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Compute each date's cumulative spend by batch, and its share of the date's final total.

    Stored events come first, with a null ``batch_no``. Each date has one row per batch that adds events to it.
    """
    new_events = filter_new_events(
        keep_first(valid_rows(raw), ["batch_no", "arrival_id"]), stored
    )
    date_window = Window.partitionBy("event_date")
    return (
        with_event_date(append_by_name(stored, new_events).drop("event_date"))
        .groupBy("event_date", "batch_no")
        .agg(row_count("added_events"), F.sum("cost").alias("added_cost"))
        .withColumn(
            "known_cost", F.sum("added_cost").over(date_window.orderBy("batch_no"))
        )
        .withColumn(
            "known_share", ratio("known_cost", F.max("known_cost").over(date_window))
        )
    )
