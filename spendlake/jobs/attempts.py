"""Run ingest attempts sequentially, auditing the table after each one."""

import logging
from collections.abc import Iterable

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from spendlake.functions.measures import row_count
from spendlake.jobs.ingest import IngestPaths, RawBatch, ingest
from spendlake.sources.event_table import current_events

_LOG = logging.getLogger(__name__)


def ingest_with_audit(
    spark: SparkSession, batches: Iterable[RawBatch], paths: IngestPaths
) -> DataFrame:
    """Ingest the batches in order and return one audit row per attempt with the table state visible to readers.

    An attempt that raises a Spark or file system error is logged and marked 'failed'.
    No cleanup is needed between attempts, because a failed ingest leaves no partial output.
    """
    summaries = []
    rows_before = current_events(spark, paths.table).count()
    for attempt, batch in enumerate(batches, start=1):
        try:
            ingest(batch, paths)
            outcome = "succeeded"
        except (Py4JJavaError, PySparkException, OSError) as error:
            _LOG.error("Ingest attempt %d failed: %s", attempt, error)
            outcome = "failed"
        summaries.append(
            _summarize_attempt(
                current_events(spark, paths.table), attempt, outcome, rows_before
            ).toArrow()
        )
        rows_before = summaries[-1]["table_rows"][0].as_py()
    return spark.createDataFrame(pa.concat_tables(summaries))


def _summarize_attempt(
    events: DataFrame, attempt: int, outcome: str, rows_before: int
) -> DataFrame:
    # Count distinct IDs separately to avoid shuffling the other partial aggregates with every ID.
    distinct_id_count = events.agg(count_distinct("event_id")).first()[0]
    return events.agg(
        lit(attempt).alias("attempt"),
        lit(outcome).alias("outcome"),
        (count("*") - rows_before).alias("records_inserted"),
        row_count("table_rows"),
        lit(distinct_id_count).cast("bigint").alias("distinct_ids"),
        count_distinct("event_date").alias("event_dates"),
        coalesce(F.sum("cost"), lit(0.0)).alias("cost"),
    )
