"""Shared scratch storage that survives executor loss.

Checkpoints and intermediate results are written under the folder set by ``spark.checkpoint.dir``.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from spendlake.sources.location import HadoopPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="spendlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Truncate lineage like ``checkpoint``, but use Parquet for column pruning and accurate size statistics.

    Iterative algorithms must use this. A checkpoint inherits its plan's size estimate, which every join
    multiplies, until query planning is dominated by arithmetic on numbers with millions of digits.
    """
    return materialize_to_parquet(rows, new_work_folder(rows.sparkSession, label))


@contextmanager
def scratch_space(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in a temporary folder, which is deleted on exit."""
    counter = count()
    with _temporary_folder(spark, label) as folder:
        yield lambda rows: materialize_to_parquet(rows, f"{folder}/{next(counter)}")


@contextmanager
def temporary_copy(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Yield ``rows`` materialized in a temporary folder, which is deleted on exit."""
    with _temporary_folder(rows.sparkSession, label) as folder:
        yield materialize_to_parquet(rows, folder)


@contextmanager
def temporary_days(
    rows: DataFrame, date_column: str, label: str
) -> Iterator[Callable[[date], DataFrame]]:
    """Write a temporary copy partitioned by date. Yield a function that reads one partition without ``date_column``."""
    spark = rows.sparkSession
    schema = rows.drop(date_column).schema
    with _temporary_folder(spark, label) as folder:
        rows.hint("rebalance", date_column).write.partitionBy(date_column).parquet(
            folder
        )
        yield lambda day: spark.read.schema(schema).parquet(
            f"{folder}/{date_column}={day}"
        )


@contextmanager
def _temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    folder = new_work_folder(spark, label)
    try:
        yield folder
    finally:
        HadoopPath.of(spark, folder).delete()


def materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new folder and read them back."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on the executors and unpersist on exit. Lost cache blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
