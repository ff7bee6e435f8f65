"""Data quality reports for ingest runs, each stored as a single JSON file."""

import json
from dataclasses import asdict, dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spendlake.schema import create_empty_df
from spendlake.sources.location import HadoopPath
from spendlake.sources.publish import replacing

_SPARK_TYPES = {int | None: "bigint", float | None: "double", str | None: "string"}


@dataclass(frozen=True)
class QualityReport:
    """Record counts for an ingest run, plus the totals and time range of the resulting table.

    A total that overflows its type is None.
    """

    records_read: int
    records_valid: int
    records_invalid: int
    records_after_deduplication: int
    duplicates_removed: int
    records_existing: int
    records_inserted: int
    records_written: int
    total_impressions: int | None
    total_clicks: int | None
    total_cost: float | None
    min_event_timestamp: str | None
    max_event_timestamp: str | None
    generated_at: str

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        columns = (
            lit(getattr(self, name)).cast(dtype).alias(name)
            for name, dtype in _get_column_types().items()
        )
        return spark.range(1, numPartitions=1).select(*columns)


def _get_column_types() -> dict[str, str]:
    return {
        field.name: _SPARK_TYPES[field.type | None] for field in fields(QualityReport)
    }


def write_report(spark: SparkSession, report: QualityReport, path: str) -> None:
    """Write the report to ``path`` as JSON, replacing any existing file."""
    with replacing(spark, path) as staging_path:
        staging_path.write_text(report.to_json() + "\n")


def read_reports(spark: SparkSession, path: str, *partition_col_defs: str) -> DataFrame:
    """Read one row per report from a file or directory. Return an empty DataFrame if ``path`` does not exist.

    ``partition_col_defs`` declares the partition columns as DDL strings, such as "batch_no int".
    """
    col_defs = [f"{name} {dtype}" for name, dtype in _get_column_types().items()]
    schema = ", ".join([*col_defs, *partition_col_defs])
    if not HadoopPath.of(spark, path).exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).json(path, multiLine=True)
