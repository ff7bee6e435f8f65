"""Serve frequent, lightweight metric queries from an event table's precomputed totals."""

from pyspark.sql import DataFrame, SparkSession

from spendlake.operators import metrics
from spendlake.sources.event_table import (
    TOTALS_FOLDER,
    has_saved_totals,
    read_events,
    table_totals,
)
from spendlake.sources.location import HadoopPath
from spendlake.workspace import checkpoint


def read_serving_rows(spark: SparkSession, table: str) -> DataFrame:
    """Read the input for lookups and the summary: precomputed totals if available, otherwise the events."""
    return (
        table_totals(spark, table)
        if has_saved_totals(spark, table)
        else read_events(spark, table)
    )


class MetricsSnapshot:
    """Point-in-time totals per campaign and channel, checkpointed to the shared directory.

    A lookup runs as a single stage with no shuffle and matches the result of ``entity_lookup`` at snapshot time.
    """

    def __init__(self, events: DataFrame):
        self._sums = checkpoint(metrics.placement_sums(events))
        self._ranked = metrics.sort_by_spend(metrics.format_totals(self._sums))

    def lookup(
        self,
        *,
        source: str | None = None,
        entity_id: str | None = None,
        limit: int = metrics.DEFAULT_LOOKUP_LIMIT,
    ) -> list[dict]:
        """Return the top matching campaigns and channels by spend as JSON-serializable dicts."""
        filtered_df = metrics.filter_events(self._ranked, source, entity_id)
        return [
            row.asDict()
            for row in filtered_df.limit(metrics.validate_limit(limit)).collect()
        ]

    def summary(self) -> dict:
        """Return the summary row as a JSON-serializable dict."""
        return metrics.summary(self._sums).first().asDict()


class MetricsService:
    """Serves lookups and the summary from a table's latest commit, for use in a long-running process.

    Each call lists the precomputed totals directory and rebuilds the snapshot from it only if it has changed.
    Externally written tables have no precomputed totals, so they are read only once.
    """

    def __init__(self, spark: SparkSession, table: str):
        self._spark, self._table = spark, table
        self._totals = HadoopPath.of(spark, table) / TOTALS_FOLDER
        self._version: list[str] | None = None
        self._snapshot: MetricsSnapshot | None = None

    def lookup(
        self,
        *,
        source: str | None = None,
        entity_id: str | None = None,
        limit: int = metrics.DEFAULT_LOOKUP_LIMIT,
    ) -> list[dict]:
        return self._current().lookup(source=source, entity_id=entity_id, limit=limit)

    def summary(self) -> dict:
        return self._current().summary()

    def _current(self) -> MetricsSnapshot:
        if (version := self._totals.entries()) != self._version:
            self._snapshot, self._version = (
                MetricsSnapshot(read_serving_rows(self._spark, self._table)),
                version,
            )
        return self._snapshot
