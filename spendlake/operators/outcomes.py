"""Dry-run an ingest to determine the outcome of each raw row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from spendlake.operators.merge import append_by_name, prefilter_stored_events
from spendlake.operators.validation import flag_valid_rows, select_raw_ids
from spendlake.scaling.groups import OrderedGroupWindow

# Maps each outcome to its cost column in the spend reconciliation.
_COST_COLUMNS = {
    "rejected": "rejected_cost",
    "duplicate": "duplicate_cost",
    "already_stored": "already_stored_cost",
    "insert": "inserted_cost",
}


def group_copies_by_id(
    incoming: DataFrame, stored: DataFrame, raw: DataFrame
) -> OrderedGroupWindow:
    """Group by ID, ordering the stored event (null ``arrival_id``) before the ``incoming`` rows from ``raw``."""
    return OrderedGroupWindow.of(
        append_by_name(incoming, stored),
        ["event_id"],
        ["arrival_id"],
        key_source=select_raw_ids(raw),
    )


def classify_row_outcomes(
    raw: DataFrame, stored: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each row's ``outcome``, its event's ``first_arrival_id`` and the typed ``extra_columns``."""
    is_valid = col("is_valid")
    arrival_id = col("arrival_id")
    incoming = flag_valid_rows(raw).select(
        "arrival_id", "event_id", "is_valid", *extra_columns
    )
    outcome = (
        when(~is_valid, "rejected")
        .when(arrival_id > col("first_valid"), "duplicate")
        .when(col("is_stored"), "already_stored")
        .otherwise("insert")
    )
    return (
        group_copies_by_id(
            incoming, prefilter_stored_events(stored, raw).select("event_id"), raw
        )
        .with_first(
            first_valid=when(is_valid, arrival_id), is_stored=arrival_id.isNull()
        )
        .rows()
        .where(arrival_id.isNotNull())
        .select(
            arrival_id,
            outcome.alias("outcome"),
            when(is_valid, col("first_valid")).alias("first_arrival_id"),
            *extra_columns
        )
    )


def reconcile_spend(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the spend reported in the exports per channel, broken down by ingest outcome."""
    cost = col("cost")
    cost_aggs = [
        coalesce(F.sum(when(col("outcome") == outcome, cost)), lit(0.0)).alias(column)
        for outcome, column in _COST_COLUMNS.items()
    ]
    reported_cost = sum(col(column) for column in _COST_COLUMNS.values())
    return (
        classify_row_outcomes(raw, stored, "source", "cost")
        .groupBy("source")
        .agg(*cost_aggs, count_if(cost.isNull()).alias("unreadable_rows"))
        .select(
            "source",
            reported_cost.alias("reported_cost"),
            *_COST_COLUMNS.values(),
            "unreadable_rows"
        )
    )
