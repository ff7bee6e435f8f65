"""Process a backlog of raw batches, one ingest run at a time."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendlake.jobs.ingest import IngestPaths, RawBatch, ingest
from spendlake.sources.location import HadoopPath
from spendlake.sources.reports import QualityReport, read_reports


def list_batch_numbers(raw: DataFrame) -> list[int]:
    """Return the backlog's distinct batch numbers in ascending order, one per ingest run."""
    return sorted(
        batch_no for (batch_no,) in raw.select("batch_no").distinct().collect()
    )


def ingest_backlog(
    raw: DataFrame, table: str, runs_dir: str, max_runs: int | None = None
) -> list[QualityReport]:
    """Ingest the pending batches into the table sequentially, in batch order.

    Each run writes its own quarantine and report under ``runs_dir``. The report is written last and serves as
    the completion marker, so the next call resumes after an interruption or after reaching ``max_runs``.
    Each run filters ``raw`` for its batch, so a large backlog should be partitioned by ``batch_no``.
    A run that would leave the table empty writes only its quarantine and raises ``NoValidEvents``.
    """
    run_paths = {
        batch_no: _get_run_paths(table, runs_dir, batch_no)
        for batch_no in list_batch_numbers(raw)
    }
    pending = [
        batch_no
        for batch_no, paths in run_paths.items()
        if not HadoopPath.of(raw.sparkSession, paths.report).exists()
    ]
    backlog_id = sha256(runs_dir.encode()).hexdigest()[:16]
    return [
        ingest(
            RawBatch(raw.where(col("batch_no") == batch_no)),
            run_paths[batch_no],
            run_name=f"{backlog_id}-batch-{batch_no}",
        )
        for batch_no in pending[:max_runs]
    ]


def read_backlog_reports(spark: SparkSession, runs_dir: str) -> DataFrame:
    """Read the quality report of every completed run, with its ``batch_no``."""
    return read_reports(spark, f"{runs_dir}/reports", "batch_no int")


def _get_run_paths(table: str, runs_dir: str, batch_no: int) -> IngestPaths:
    partition = f"batch_no={batch_no}"
    return IngestPaths(
        table,
        f"{runs_dir}/quarantine/{partition}",
        f"{runs_dir}/reports/{partition}/quality-report.json",
    )
