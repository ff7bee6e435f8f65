"""Incrementally maintained daily rollup per campaign and channel."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from spendlake.functions.measures import rate_columns
from spendlake.functions.timestamps import utc_date, week_start
from spendlake.jobs.accepted_events import accept_new_events
from spendlake.schema import METRICS, PLACEMENT_KEYS
from spendlake.sources.result_tables import ResultTable

_GROUP_KEYS = ("event_date", *PLACEMENT_KEYS)
_SCHEMA = """
    event_date date, entity_id string, source string,
    events bigint, impressions double, clicks double, cost double, week date
"""


class DailyRollup:
    """Daily totals stored in ``base_dir``, initialized from the events in ``stored_df``.

    The rollup is much smaller than the event table, so it is partitioned by week to avoid small files.
    """

    def __init__(self, stored_df: DataFrame, base_dir: str):
        self._stored = stored_df
        self._journal = f"{base_dir}/accepted"
        self._table = ResultTable(
            stored_df.sparkSession, f"{base_dir}/daily", _SCHEMA, "week"
        )

    def start(self) -> None:
        """Initialize the rollup from the stored events, unless it is already initialized."""
        self._add("stored", self._stored)

    def apply(self, batch_no: int, raw_df: DataFrame) -> None:
        """Add a batch's new events, however late they arrive. Reapplying the same batch is a no-op."""
        if not self._table.has_applied(batch_no):
            self._add(
                batch_no,
                accept_new_events(raw_df, batch_no, self._journal, self._stored),
            )

    def read(self) -> DataFrame:
        """Return totals and rates per date, campaign and channel."""
        return self._table.read().drop("week").withColumns(rate_columns())

    def _add(self, increment_id: int | str, events_df: DataFrame) -> None:
        day = utc_date("event_timestamp")
        metrics_df = events_df.select(
            week_start(day).alias("week"),
            day.alias("event_date"),
            *PLACEMENT_KEYS,
            lit(1).alias("events"),
            *METRICS,
        )
        self._table.add_to_totals(increment_id, metrics_df, _GROUP_KEYS)
