"""Plans that run individual parsers and validation rules, for debugging row rejections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, count_if, explode, lit, split

from spendlake.functions.measures import row_count
from spendlake.functions.numbers import parse_number
from spendlake.functions.text import is_blank
from spendlake.functions.timestamps import parse_timestamp
from spendlake.operators.exports import read_headers
from spendlake.operators.validation import (
    REASON_SEPARATOR,
    flag_valid_rows,
    rejected_rows,
    tag_rejections,
)
from spendlake.schema import METRICS
from spendlake.sources.dataset import export_lines, raw_events


def absent_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per required column missing from an export's header."""
    return read_headers(export_lines(spark, data_dir)).select(
        "export_id", explode("missing").alias("column_name")
    )


def metric_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw metric string with its parsed numeric value."""
    raw_metrics_df = raw_events(spark, data_dir).unpivot(
        "arrival_id", list(METRICS), "metric", "text"
    )
    return raw_metrics_df.withColumn("number", parse_number(col("text")))


def timestamp_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw timestamp string with its parsed timestamp."""
    raw_ts = col("event_timestamp")
    return raw_events(spark, data_dir).select(
        "arrival_id", raw_ts.alias("text"), parse_timestamp(raw_ts).alias("instant")
    )


def blank_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw rows whose event ID contains only whitespace. The flag is null if the ID is null."""
    return raw_events(spark, data_dir).select(
        "arrival_id", is_blank(col("event_id")).alias("is_blank")
    )


def _filter_by_rejection_reasons(
    spark: SparkSession, data_dir: str, reasons: list[str], *output_cols: str
) -> DataFrame:
    has_reason = arrays_overlap(
        split("rejection_reason", REASON_SEPARATOR), lit(reasons)
    )
    return (
        rejected_rows(raw_events(spark, data_dir))
        .where(has_reason)
        .select("arrival_id", *output_cols)
    )


def rule_missing_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows whose event ID is missing or blank."""
    return _filter_by_rejection_reasons(
        spark, data_dir, ["missing event_id"], "event_id"
    )


def rule_invalid_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a missing, non-numeric or negative metric."""
    return _filter_by_rejection_reasons(
        spark, data_dir, [f"invalid {metric}" for metric in METRICS], *METRICS
    )


def rule_clicks_exceed_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with more clicks than impressions."""
    return _filter_by_rejection_reasons(
        spark, data_dir, ["clicks greater than impressions"], "impressions", "clicks"
    )


def rule_invalid_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows whose timestamp is missing or in an unsupported format."""
    return _filter_by_rejection_reasons(
        spark, data_dir, ["invalid event_timestamp"], "event_timestamp"
    )


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rejection reasons for each raw row, or an empty string if the row is valid."""
    return tag_rejections(raw_events(spark, data_dir)).select(
        "arrival_id", "rejection_reason"
    )


def reason_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows for each combination of rejection reasons."""
    return (
        rejected_rows(raw_events(spark, data_dir))
        .groupBy("rejection_reason")
        .agg(row_count("rejected_rows"))
    )


def quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and rejected rows per file."""
    is_valid = col("is_valid")
    count_exprs = count_if(is_valid).alias("valid_rows"), count_if(~is_valid).alias(
        "rejected_rows"
    )
    return (
        flag_valid_rows(raw_events(spark, data_dir))
        .groupBy("file_id")
        .agg(*count_exprs)
    )
