"""Streaming data quality monitoring for raw rows: per-feed alerts and repair tracking for rejected rows."""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc

from spendlake.functions.measures import sum_columns
from spendlake.functions.timestamps import utc_date
from spendlake.operators.feeds import join_delivery_notices
from spendlake.operators.repairs import REPAIR_WINDOW, find_first_repairs
from spendlake.operators.validation import flag_valid_rows
from spendlake.scaling.joins import lookup
from spendlake.sources.result_tables import ResultTable
from spendlake.streaming.job import StreamJob
from spendlake.workspace import cached


class StreamQualityAlerts(StreamJob):
    """Alert when a feed's invalid row ratio exceeds the threshold in a sliding 24-hour window of delivery time.

    Counts are kept in Spark's state store, which holds four rows per feed per day. An alert is retracted
    if later rows in its window bring the ratio back within the threshold.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        deliveries: DataFrame,
        min_rows: int = 20,
        max_invalid_share: float = 0.1,
    ):
        super().__init__(spark, folder)
        self._deliveries = deliveries
        self._is_alarming = (col("records_read") >= min_rows) & (
            col("invalid_share") > max_invalid_share
        )
        schema = """
            feed string, window_start timestamp,
            records_read bigint, records_invalid bigint, invalid_share double, month date
        """
        self._alerts = ResultTable(spark, f"{folder}/alerts", schema, "month")

    def prepare(self, stream: DataFrame) -> DataFrame:
        notices_df = self._deliveries.select(
            "file_id", "feed", "received_at"
        ).distinct()
        return (
            _file_counts_per_task(stream)
            .join(notices_df, "file_id")
            .groupBy("feed", F.window("received_at", "24 hours", "6 hours"))
            .agg(*sum_columns("records_read", "records_invalid"))
            .select(
                "feed",
                col("window.start").alias("window_start"),
                "records_read",
                "records_invalid",
            )
            .withColumn("invalid_share", col("records_invalid") / col("records_read"))
            .withColumn("month", trunc(utc_date("window_start"), "month"))
        )

    def process(self, batch_df: DataFrame, increment: int) -> None:
        # Consume the whole batch even for a replayed increment, because that is what commits Spark's state.
        with cached(batch_df) as updates_df:

            def apply_updates(alerts_df: DataFrame) -> DataFrame:
                unchanged_df = lookup(
                    alerts_df, updates_df, ["feed", "window_start"], "left_anti"
                )
                return unchanged_df.unionByName(updates_df.where(self._is_alarming))

            self._alerts.revise(
                increment, self._alerts.partitions_of(updates_df), apply_updates
            )

    def result(self) -> DataFrame:
        return self._alerts.read().drop("month")


def _file_counts_per_task(raw_df: DataFrame) -> DataFrame:
    """Pre-aggregate total and invalid row counts, reducing a file of any size to one row per task.

    In a stateful query, Spark neither splits a skewed join nor allows a second aggregation before it.
    """

    def sum_by_file(table: pa.Table) -> pa.Table:
        aggregations = [(name, "sum") for name in table.column_names[1:]]
        return (
            table.group_by("file_id", use_threads=False)
            .aggregate(aggregations)
            .rename_columns(table.column_names)
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partial_counts := [sum_by_file(pa.table(batch)) for batch in batches]:
            yield from sum_by_file(pa.concat_tables(partial_counts)).to_batches()

    indicators_df = flag_valid_rows(raw_df).select(
        "file_id",
        lit(1).alias("records_read"),
        (~col("is_valid")).cast("int").alias("records_invalid"),
    )
    return indicators_df.mapInArrow(
        aggregate_partition,
        "file_id bigint, records_read bigint, records_invalid bigint",
    )


class StreamRepairTracking(StreamJob):
    """Match each rejected row to the next valid row with the same event ID delivered within ``window``.

    Rows must be in arrival order across increments, so a match is final. The rejection and match logs are
    append-only, and an increment only rechecks rejections whose event ID appears among its valid rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        deliveries: DataFrame,
        window: timedelta = REPAIR_WINDOW,
    ):
        super().__init__(spark, folder)
        self._deliveries = deliveries
        self._window = window
        self._rejections = self.log(
            "rejections", "arrival_id bigint, event_id string, received_at timestamp"
        )
        self._matches = self.log(
            "matches",
            "arrival_id bigint, repair_arrival_id bigint, hours_to_repair double",
        )

    def process(self, batch_df: DataFrame, increment: int) -> None:
        enriched_df = join_delivery_notices(
            flag_valid_rows(batch_df).where(col("event_id").isNotNull()),
            self._deliveries,
        )
        with cached(
            enriched_df.select("arrival_id", "event_id", "received_at", "is_valid")
        ) as incoming_df:
            self._rejections.append_once(
                increment, incoming_df.where(~col("is_valid")).drop("is_valid")
            )
            valid_ids_df = incoming_df.where("is_valid").select("event_id").distinct()
            unmatched_df = (
                lookup(
                    self._rejections.before(increment),
                    valid_ids_df,
                    ["event_id"],
                    "left_semi",
                )
                .join(self._matches.before(increment), "arrival_id", "left_anti")
                .withColumn("is_valid", lit(False))
            )
            with cached(unmatched_df.unionByName(incoming_df)) as candidates_df:
                matches_df = find_first_repairs(candidates_df, self._window).dropna(
                    subset="repair_arrival_id"
                )
                self._matches.append_once(
                    increment, matches_df.drop("event_id", "received_at")
                )

    def result(self) -> DataFrame:
        rejections_df = self._rejections.read().select("arrival_id", "event_id")
        return rejections_df.join(
            self._matches.read().drop("increment"), "arrival_id", "left"
        )
