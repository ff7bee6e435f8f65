"""Streaming sessionization of campaign activity, with support for out-of-order events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_min, col, exists, timestamp_micros, unix_micros

from spendlake.functions.numbers import constant_array
from spendlake.functions.timestamps import utc_date, week_start
from spendlake.operators.sessions import (
    SESSION_GAP,
    merge_partial_sessions,
    build_partial_sessions,
)
from spendlake.sources.result_tables import ResultTable
from spendlake.streaming.job import StreamJob

_SCHEMA = """
    entity_id string, session_start timestamp, session_end timestamp,
    events bigint, clicks double, cost double, closing_week date
"""


class StreamSessions(StreamJob):
    """Maintain each campaign's sessions, including open ones. A late event can extend a session or merge two.

    Spark's ``session_window`` would need a watermark that drops late events, and would send all events of
    a skewed campaign to one task. Instead, sessions are partitioned by the week in which their gap expires,
    and an increment rewrites only the partitions of its own partial sessions and of sessions overlapping its weeks.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta = SESSION_GAP):
        super().__init__(spark, folder)
        self._gap = gap
        self._sessions = ResultTable(
            spark, f"{folder}/sessions", _SCHEMA, "closing_week"
        )

    def process(self, batch_df: DataFrame, increment: int) -> None:
        if self._sessions.has_applied(increment):
            return
        gap_micros = self._gap // timedelta(microseconds=1)
        week_pairs = (
            batch_df.select(
                _utc_week_start("event_timestamp"),
                _utc_week_start("event_timestamp", gap_micros),
            )
            .distinct()
            .collect()
        )
        event_weeks = constant_array({str(week) for week, _ in week_pairs}, "date")
        opening_week = _utc_week_start("session_start", -gap_micros)
        closing_week = col("closing_week")
        overlapping_df = (
            self._sessions.read()
            .where(closing_week >= array_min(event_weeks))
            .where(
                exists(
                    event_weeks, lambda week: week.between(opening_week, closing_week)
                )
            )
        )
        affected_partitions = {
            *self._sessions.partitions_of(overlapping_df),
            *(week for _, week in week_pairs),
        }

        def merge_new_events(sessions_df: DataFrame) -> DataFrame:
            partial_sessions_df = sessions_df.drop("closing_week").unionByName(
                build_partial_sessions(batch_df, self._gap)
            )
            return merge_partial_sessions(partial_sessions_df, self._gap).withColumn(
                "closing_week", _utc_week_start("session_end", gap_micros)
            )

        self._sessions.revise(increment, affected_partitions, merge_new_events)

    def result(self) -> DataFrame:
        return self._sessions.read().drop("closing_week")


def _utc_week_start(timestamp_col: str, offset_micros: int = 0) -> Column:
    return week_start(
        utc_date(timestamp_micros(unix_micros(timestamp_col) + offset_micros))
    )
