"""Integrity checks that verify a published event table still satisfies the ingest invariants."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if

from spendlake.functions.measures import row_count
from spendlake.functions.timestamps import utc_date
from spendlake.operators.merge import row_rates


def check_integrity(events: DataFrame) -> DataFrame:
    """Return one row per invariant with its violation count. Useful after adopting or restoring a table."""
    invariants = {
        "has_id": col("event_id").isNotNull(),
        "metrics_in_range": col("clicks").between(0, col("impressions"))
        & (col("cost") >= 0),
        "in_own_date_folder": col("event_date") == utc_date("event_timestamp"),
        **{
            f"{name}_follows_from_metrics": col(name) == rate
            for name, rate in row_rates().items()
        },
    }
    counts = events.agg(
        row_count("checked_rows"),
        (count("event_id") - count_distinct("event_id")).alias("id_is_unique"),
        *(
            (count("*") - count_if(condition)).alias(name)
            for name, condition in invariants.items()
        ),
    )
    return counts.unpivot("checked_rows", None, "promise", "breaking_rows")
