"""Fault tolerance tests: results must not depend on executor-local state."""

import pytest
from pyspark.sql import SparkSession

from spendlake.llm import queries


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached blocks, as Spark does when the executor that held them is lost."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name",
    [
        "temperature_mix",
        "shard_assignments",
        "repeated_passages",
        "packed_sequences",
        "duplicate_classes",
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, data_dir, name):
    result_df = getattr(queries, name)(spark, data_dir)
    expected = sorted(result_df.collect())
    simulate_executor_loss(spark)
    assert expected and sorted(result_df.collect()) == expected
