"""Backfill a streaming job from static tables.

The data is split into consecutive increments that are moved into a landing folder one at a time. The job
stops after each and restarts from its checkpoint, as a scheduled catch-up run would.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from spendlake.sources.export_archive import restore_exports
from spendlake.sources.location import HadoopPath
from spendlake.streaming.export_folder import watch_folder
from spendlake.streaming.job import StreamJob
from spendlake.workspace import new_work_folder

DEFAULT_INCREMENTS = 3

_DELIVERY_COLUMN = "delivery"


def replay_rows(
    job: StreamJob,
    df: DataFrame,
    order_col: Column,
    num_increments: int = DEFAULT_INCREMENTS,
) -> DataFrame:
    """Replay ``df`` through the job in ascending order of the numeric ``order_col`` and return the final result."""
    work_dir = new_work_folder(job.spark, "replay")
    staging_dir = f"{work_dir}/waiting"
    landing_dir = f"{work_dir}/landing"
    df.withColumn(
        _DELIVERY_COLUMN, _assign_increment(df, order_col, num_increments)
    ).write.partitionBy(_DELIVERY_COLUMN).parquet(staging_dir)
    HadoopPath.of(job.spark, landing_dir).make_folder()
    stream = (
        job.spark.readStream.schema(df.schema)
        .option("recursiveFileLookup", True)
        .parquet(landing_dir)
    )
    return _replay_increments(job, stream, staging_dir, landing_dir)


def replay_exports(
    job: StreamJob,
    lines_df: DataFrame,
    landing_dir: str,
    num_increments: int = DEFAULT_INCREMENTS,
) -> DataFrame:
    """Replay archived exports in order as CSV files in ``landing_dir`` and return the job's final result."""
    staging_dir = new_work_folder(job.spark, "replay")
    deliveries_df = lines_df.withColumn(
        _DELIVERY_COLUMN, _assign_increment(lines_df, col("export_id"), num_increments)
    )
    restore_exports(deliveries_df, staging_dir, outer_folders=[_DELIVERY_COLUMN])
    HadoopPath.of(job.spark, landing_dir).make_folder()
    return _replay_increments(
        job, watch_folder(job.spark, landing_dir), staging_dir, landing_dir
    )


def _assign_increment(df: DataFrame, order_col: Column, num_increments: int) -> Column:
    """Return each row's increment number. Boundaries are approximate quantiles, which only affects increment sizes."""
    quantiles = [i / num_increments for i in range(1, num_increments + 1)]
    (upper_bounds,) = df.agg(percentile_approx(order_col, quantiles, 100)).first()
    return sum(
        ((order_col > bound).cast("int") for bound in (upper_bounds or [])[:-1]), lit(0)
    )


def _replay_increments(
    job: StreamJob, stream: DataFrame, staging_dir: str, landing_dir: str
) -> DataFrame:
    source = HadoopPath.of(job.spark, staging_dir)
    destination = HadoopPath.of(job.spark, landing_dir)
    partition_dirs = [
        name for name in source.entries() if name.startswith(f"{_DELIVERY_COLUMN}=")
    ]
    for name in sorted(partition_dirs, key=lambda name: int(name.partition("=")[2])):
        (source / name).move_to(destination / name)
        job.catch_up(stream)
    return job.result()
