"""SparkSession builder with default settings for spendlake jobs.

Results never depend on these settings: every job also runs in an externally created session, in any
time zone. The settings only select a compact file format and reduce overhead.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# In local mode, running partition discovery as a Spark job is slower than listing directories on the driver.
LOCAL_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset under ``spark-submit``; ``settings`` override all other config."""
    builder = SparkSession.builder.appName("spendlake").config(map=DEFAULT_SETTINGS)
    if master is not None:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if master.startswith("local") else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
