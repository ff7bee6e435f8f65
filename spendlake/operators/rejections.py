"""Analyze rejected rows: report recovery status, recover timestamps and sample rows for review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, least, lit, when, xxhash64

from spendlake.functions.freeform_timestamps import (
    join_date_and_time,
    parse_epoch,
    split_date_and_time,
)
from spendlake.functions.measures import row_count
from spendlake.functions.text import is_present
from spendlake.functions.timestamps import parse_timestamp, utc_date
from spendlake.operators.merge import IS_STORED, flag_stored
from spendlake.operators.validation import flag_valid_rows, rejected_rows
from spendlake.scaling.evaluation import with_columns_once
from spendlake.scaling.joins import lookup
from spendlake.scaling.ranking import top_n_per_group
from spendlake.schema import EVENT_FIELDS
from spendlake.workspace import checkpoint


def recovery_status(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Report, for each ID with a rejected row, whether the event still reached the table or is 'lost'."""
    is_valid = col("is_valid")
    arrival_id = col("arrival_id")
    rejected_ids = (
        flag_valid_rows(raw)
        .where(col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            count_if(~is_valid).alias("rejected_rows"),
            F.min(when(~is_valid, arrival_id)).alias("first_rejected_arrival_id"),
            F.min(when(is_valid, arrival_id)).alias("first_valid_arrival_id"),
        )
        .where(col("rejected_rows") > 0)
    )
    status = (
        when(col(IS_STORED), "stored")
        .when(col("first_valid_arrival_id").isNull(), "lost")
        .when(
            col("first_valid_arrival_id") > col("first_rejected_arrival_id"),
            "recovered",
        )
        .otherwise("accepted_before")
    )
    return (
        flag_stored(rejected_ids, stored).withColumn("status", status).drop(IS_STORED)
    )


def recover_timestamps(raw: DataFrame) -> DataFrame:
    """Leniently parse timestamps that are present but not in an accepted format, then revalidate their rows.

    ``status`` is 'recovered' if the row is now valid, 'other_faults' if it fails other validation rules and
    'unreadable' if the timestamp cannot be parsed. Recovered rows are typed and ready to ingest.
    """
    text = col("timestamp_text")
    with_timestamp = raw.withColumnRenamed("event_timestamp", "timestamp_text").where(
        is_present(text)
    )
    unparsed = with_columns_once(
        with_timestamp, {"_accepted": parse_timestamp(text)}
    ).where(col("_accepted").isNull())
    timestamp = coalesce(
        parse_epoch(text), join_date_and_time(col("date_tokens"), col("time_text"))
    )
    reparsed = with_columns_once(unparsed, split_date_and_time(text)).withColumn(
        "event_timestamp", timestamp
    )
    status = (
        when(col("is_valid"), "recovered")
        .when(col("event_timestamp").isNotNull(), "other_faults")
        .otherwise("unreadable")
    )
    return flag_valid_rows(reparsed).select(
        "arrival_id",
        text,
        status.alias("status"),
        *EVENT_FIELDS,
        utc_date("event_timestamp").alias("event_date")
    )


def sample_rejected_rows(
    raw: DataFrame, rows_per_stratum: int = 10, seed: int = 0
) -> DataFrame:
    """Return a sample of rejected rows, stratified by batch and combination of reasons, with sampling weights.

    Rows are selected by a hash of ``arrival_id``, so the sample is deterministic regardless of partitioning.
    """
    stratum_keys = ["batch_no", "rejection_reason"]
    rejected = checkpoint(rejected_rows(raw).select("arrival_id", *stratum_keys))
    hash_order = [xxhash64("arrival_id", lit(seed)), "arrival_id"]
    sampled = top_n_per_group(
        rejected, stratum_keys, hash_order, rows_per_stratum, "draw_no"
    ).drop("draw_no")
    stratum_sizes = rejected.groupBy(stratum_keys).agg(row_count("stratum_rows"))
    weight = col("stratum_rows") / least("stratum_rows", lit(rows_per_stratum))
    return lookup(sampled, stratum_sizes, stratum_keys).withColumn("weight", weight)
