"""Concurrency and parallelism helpers that improve cluster utilization."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run the actions concurrently to use idle cores, at most ``at_once`` at a time (all by default).

    Actions inherit the caller's job group and tags. Waits for all of them to finish, then returns their
    results or raises the first error in submission order.
    """
    with ThreadPoolExecutor(at_once or len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def ensure_min_parallelism(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a file scan across all cores if it has too few partitions. Large inputs are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, unique_key)
        if df.rdd.getNumPartitions() * 2 < parallelism
        else df
    )
