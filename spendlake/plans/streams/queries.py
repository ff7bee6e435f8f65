"""Plans that replay tables incrementally through the streaming jobs, restarting the job after each increment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spendlake.plans.working_copies import (
    create_empty_lake,
    create_lake_with_history,
    load_raw_batch,
)
from spendlake.sources.dataset import read_deliveries, export_lines, stored_events
from spendlake.sources.export_archive import rejoin_volumes
from spendlake.streaming.export_folder import ExportFolderIngest
from spendlake.streaming.ingest import StreamIngest
from spendlake.streaming.job import StreamJob
from spendlake.streaming.quality import StreamQualityAlerts, StreamRepairTracking
from spendlake.streaming.replay import replay_exports, replay_rows
from spendlake.streaming.sessions import StreamSessions
from spendlake.streaming.totals import (
    StreamEntityMetrics,
    StreamHourlyMetrics,
    StreamSpendMilestones,
)
from spendlake.workspace import new_work_folder


def _create_job_folder(spark: SparkSession) -> str:
    return new_work_folder(spark, "stream")


def _replay_raw_rows(job: StreamJob, data_dir: str) -> DataFrame:
    return replay_rows(job, load_raw_batch(job.spark, data_dir).rows, col("arrival_id"))


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw rows into a copy of the stored events and return the final table."""
    return _replay_raw_rows(
        StreamIngest(
            spark,
            _create_job_folder(spark),
            create_lake_with_history(spark, data_dir).table,
        ),
        data_dir,
    )


def stream_export_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest exports as they arrive in a watched landing folder and return the file ledger."""
    landing_dir = new_work_folder(spark, "landing")
    job = ExportFolderIngest(
        spark,
        _create_job_folder(spark),
        create_empty_lake(spark).table,
        identify=rejoin_volumes,
    )
    ledger_df = replay_exports(job, export_lines(spark, data_dir), landing_dir)
    return ledger_df.withColumn("export_id", col("export_id").cast("bigint"))


def stream_entity_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize campaign and channel totals from the stored events and update them from the raw stream."""
    return _replay_raw_rows(
        StreamEntityMetrics(
            spark, _create_job_folder(spark), stored_events(spark, data_dir)
        ),
        data_dir,
    )


def stream_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly totals and rates per channel, updating them when late events arrive."""
    return _replay_raw_rows(
        StreamHourlyMetrics(spark, _create_job_folder(spark)), data_dir
    )


def stream_spend_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events at which each campaign's cumulative spend crossed 100, 1,000 and so on."""
    return _replay_raw_rows(
        StreamSpendMilestones(spark, _create_job_folder(spark)), data_dir
    )


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-day sliding windows in which more than 10% of a feed's rows were invalid."""
    return _replay_raw_rows(
        StreamQualityAlerts(
            spark, _create_job_folder(spark), read_deliveries(spark, data_dir)
        ),
        data_dir,
    )


def stream_repair_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected row with the valid record that corrected it within a week, if any."""
    return _replay_raw_rows(
        StreamRepairTracking(
            spark, _create_job_folder(spark), read_deliveries(spark, data_dir)
        ),
        data_dir,
    )


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each campaign's activity from stored events replayed out of order."""
    return replay_rows(
        StreamSessions(spark, _create_job_folder(spark)),
        stored_events(spark, data_dir),
        F.hash("event_id"),
    )
