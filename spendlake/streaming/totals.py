"""Running totals over a stream of raw rows in arrival order. Each event is counted once, even if it arrives late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, trunc

from spendlake.functions.measures import rate_columns, sum_columns
from spendlake.functions.timestamps import hour_start, utc_date
from spendlake.jobs.accepted_events import accept_new_events
from spendlake.operators.metrics import placement_sums, format_totals
from spendlake.operators.milestones import find_reached_milestones
from spendlake.operators.trends import filter_named_campaigns
from spendlake.schema import METRICS, PLACEMENT_KEYS
from spendlake.sources.result_tables import ResultTable
from spendlake.streaming.job import StreamJob

_METRIC_COLUMNS = "impressions double, clicks double, cost double"


class StreamEntityMetrics(StreamJob):
    """Maintain totals and rates per campaign and channel, initialized from the events in ``stored_df``.

    Each increment appends only its own partial sums, which are aggregated on read and during log compaction.
    """

    def __init__(self, spark: SparkSession, folder: str, stored_df: DataFrame):
        super().__init__(spark, folder)
        self._stored = stored_df
        schema = f"entity_id string, source string, {_METRIC_COLUMNS}"
        self._opening_sums, self._sums = self.log("opening-sums", schema), self.log(
            "sums", schema, PLACEMENT_KEYS
        )

    def process(self, batch_df: DataFrame, increment: int) -> None:
        events_df = accept_new_events(
            batch_df, increment, f"{self.folder}/accepted", self._stored
        )
        self._sums.append_once(increment, placement_sums(events_df))

    def result(self) -> DataFrame:
        initial_sums_df = self._opening_sums.append_once(
            0, placement_sums(self._stored)
        )
        return format_totals(
            placement_sums(
                initial_sums_df.unionByName(self._sums.read().drop("increment"))
            )
        )


class StreamHourlyMetrics(StreamJob):
    """Maintain totals and rates per channel and UTC hour of event time. Late events update hours already written."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"hour_start timestamp, source string, events bigint, {_METRIC_COLUMNS}, month date"
        self._hours = ResultTable(spark, f"{folder}/hours", schema, "month")

    def process(self, batch_df: DataFrame, increment: int) -> None:
        metrics_df = accept_new_events(
            batch_df, increment, f"{self.folder}/accepted"
        ).select(
            trunc(utc_date("event_timestamp"), "month").alias("month"),
            hour_start("event_timestamp").alias("hour_start"),
            "source",
            lit(1).alias("events"),
            *METRICS,
        )
        self._hours.add_to_totals(increment, metrics_df, ["hour_start", "source"])

    def result(self) -> DataFrame:
        return self._hours.read().drop("month").withColumns(rate_columns())


class StreamSpendMilestones(StreamJob):
    """Emit one notification for each power of ten, starting at 100, that a campaign's accepted spend reaches."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._spend = self.log("spend", "entity_id string, cost double", ["entity_id"])
        schema = "entity_id string, milestone bigint, arrival_id bigint, event_id string, running_cost double"
        self._notifications = self.log("notifications", schema)

    def process(self, batch_df: DataFrame, increment: int) -> None:
        events_df = filter_named_campaigns(
            accept_new_events(batch_df, increment, f"{self.folder}/accepted")
        )
        batch_spend_df = self._spend.append_once(
            increment, events_df.groupBy("entity_id").agg(*sum_columns("cost"))
        )
        prior_spend_df = self._spend.before(increment).join(
            batch_spend_df, "entity_id", "left_semi"
        )
        milestones_df = find_reached_milestones(
            events_df, prior_spend_df.groupBy("entity_id").agg(*sum_columns("cost"))
        )
        self._notifications.append_once(
            increment,
            milestones_df.join(self.result(), ["entity_id", "milestone"], "left_anti"),
        )

    def result(self) -> DataFrame:
        return self._notifications.read().drop("increment")
