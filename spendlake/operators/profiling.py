"""Profile the values in a batch or table and detect drift and inconsistencies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    least,
    length,
    lit,
    min_by,
    struct,
    when,
)

from spendlake.functions.measures import row_count, sum_columns
from spendlake.functions.numbers import safe_divide
from spendlake.functions.text import fold_id, normalize_text, null_if_missing
from spendlake.operators.validation import select_raw_ids, require_columns, valid_rows
from spendlake.scaling.groups import OrderedGroupWindow
from spendlake.scaling.joins import lookup
from spendlake.schema import DIMENSIONS, EVENT_FIELDS
from spendlake.workspace import checkpoint


def _most_frequent_value(value_column: str, count_column: str) -> Column:
    """Return the non-null value with the highest count, breaking ties in ascending code point order."""
    return min_by(
        value_column,
        when(col(value_column).isNotNull(), struct(-col(count_column), value_column)),
    )


def profile_raw_columns(raw: DataFrame) -> DataFrame:
    """Profile completeness, cardinality, maximum length and most frequent value of the nine raw fields per batch."""
    value, frequency = col("value"), col("rows")
    fields = require_columns(raw).select(
        "batch_no", *(null_if_missing(col(name)).alias(name) for name in EVENT_FIELDS)
    )
    return (
        fields.unpivot("batch_no", list(EVENT_FIELDS), "field_name", "value")
        .groupBy("batch_no", "field_name", "value")
        .agg(row_count("rows"))
        .groupBy("batch_no", "field_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(value.isNull(), frequency).otherwise(0)).alias("missing_rows"),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            _most_frequent_value("value", "rows").alias("top_value"),
            F.max(when(value.isNotNull(), frequency).otherwise(0)).alias(
                "top_value_rows"
            ),
        )
    )


def batch_drift(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Measure distribution drift from the stored events per batch and dimension, on a scale of 0 to 1.

    Total variation distance equals the sum of the batch's excess share over its own values, so values
    that occur only in the stored events do not need to be joined to every batch.
    """
    value_keys = ["dimension", "value"]
    batch_keys = ["batch_no", "dimension"]
    batch_counts = checkpoint(
        valid_rows(raw)
        .unpivot("batch_no", list(DIMENSIONS), *value_keys)
        .groupBy("batch_no", *value_keys)
        .agg(row_count("rows"))
    )
    stored_counts = (
        stored.unpivot([], list(DIMENSIONS), *value_keys)
        .groupBy(value_keys)
        .agg(row_count("stored_rows"))
    )
    batch_sizes = batch_counts.groupBy(batch_keys).agg(
        F.sum("rows").alias("batch_size")
    )
    stored_share = safe_divide("stored_rows", stored.agg(row_count("events")).scalar())
    is_new = col("value").isNotNull() & col("stored_rows").isNull()
    return (
        lookup(
            lookup(batch_counts, stored_counts, value_keys, "left"),
            batch_sizes,
            batch_keys,
        )
        .withColumn(
            "excess", greatest(col("rows") / col("batch_size") - stored_share, lit(0.0))
        )
        .groupBy(batch_keys)
        .agg(
            least(F.sum("excess"), lit(1.0)).alias("distance"),
            count_if(is_new).alias("new_values"),
            F.sum(when(is_new, col("rows")).otherwise(0)).alias("new_value_rows"),
        )
    )


def find_spelling_variants(events: DataFrame) -> DataFrame:
    """Return spellings that differ from a more frequent one only in case or padding, with their spend."""
    group_keys = ["dimension", "folded"]
    spellings = checkpoint(
        events.unpivot("cost", list(DIMENSIONS), "dimension", "spelling")
        .where(col("spelling").isNotNull())
        .groupBy("dimension", "spelling")
        .agg(row_count("events"), *sum_columns("cost"))
        .withColumn("folded", normalize_text(col("spelling")))
    )
    preferred = spellings.groupBy(group_keys).agg(
        _most_frequent_value("spelling", "events").alias("preferred_spelling")
    )
    return (
        lookup(spellings, preferred, group_keys)
        .where(col("spelling") != col("preferred_spelling"))
        .select("dimension", "spelling", "preferred_spelling", "events", "cost")
    )


def find_near_duplicate_ids(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Return distinct event IDs that differ only in case, padding or leading zeros."""
    normalized_id = fold_id(col("event_id")).alias("folded_id")
    ids = (
        stored.select("event_id", lit(True).alias("is_stored"))
        .unionByName(valid_rows(raw).select("event_id", lit(False).alias("is_stored")))
        .groupBy("event_id")
        .agg(bool_or("is_stored").alias("is_stored"))
        .select("*", normalized_id)
    )
    unvalidated_ids = (
        stored.select("event_id").unionByName(select_raw_ids(raw)).select(normalized_id)
    )
    return (
        OrderedGroupWindow.of(
            ids, ["folded_id"], ["event_id"], key_source=unvalidated_ids
        )
        .with_totals(spellings=lit(1))
        .rows()
        .where(col("spellings") > 1)
        .select("event_id", "folded_id", "spellings", "is_stored")
    )
