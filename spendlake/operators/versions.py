"""Change detection and version history for resent events. Comparisons use parsed values, not raw strings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from spendlake.functions.text import join_labels, quoted_col
from spendlake.operators.merge import (
    prefilter_stored_events,
    row_rates,
    shuffle_and_recompute_rates,
    split_by_ids,
)
from spendlake.operators.outcomes import group_copies_by_id
from spendlake.operators.validation import valid_rows
from spendlake.scaling.groups import OrderedGroupWindow
from spendlake.schema import EVENT_FIELDS, TABLE_COLUMNS

CHANGE_KIND = "_change_kind"
PREVIOUS_DATE = "_previous_date"

_VALUE_FIELDS = tuple(name for name in EVENT_FIELDS if name != "event_id")


def _group_event_copies(raw: DataFrame, stored: DataFrame) -> OrderedGroupWindow:
    return group_copies_by_id(
        valid_rows(raw).select("arrival_id", *EVENT_FIELDS),
        stored.select(*EVENT_FIELDS),
        raw,
    )


def build_version_history(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each event, with validity ranges expressed as arrival IDs.

    A record starts a new version if it differs from the previous one, even if it reverts to older values.
    """
    current_values = struct(*_VALUE_FIELDS)
    return (
        _group_event_copies(raw, stored)
        .with_previous(previous=current_values)
        .where(~current_values.eqNullSafe(col("previous")))
        .with_running_sums(version_no=lit(1))
        .with_next(to_arrival_id=col("arrival_id"))
        .rows()
        .withColumnRenamed("arrival_id", "from_arrival_id")
        .select(
            *EVENT_FIELDS,
            col("version_no").cast("int"),
            "from_arrival_id",
            "to_arrival_id"
        )
    )


def find_conflicting_resends(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Find valid rows that ingestion drops as duplicates but that differ from the event's accepted version."""
    accepted = col("accepted")
    differences = {
        name: ~col(name).eqNullSafe(accepted[name]) for name in _VALUE_FIELDS
    }
    return (
        _group_event_copies(raw, prefilter_stored_events(stored, raw))
        .with_first(accepted=struct("arrival_id", *_VALUE_FIELDS))
        .rows()
        .where(~col("arrival_id").eqNullSafe(accepted["arrival_id"]))
        .select(
            "arrival_id",
            "event_id",
            when(accepted["arrival_id"].isNull(), "stored")
            .otherwise("raw")
            .alias("accepted_from"),
            join_labels(",", differences).alias("changed_fields"),
            accepted["cost"].alias("accepted_cost"),
            col("cost").alias("resent_cost"),
        )
        .where(col("changed_fields") != "")
    )


def compute_upsert_changes(latest_records: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows to insert or update, with ``CHANGE_KIND`` and, for updates, ``PREVIOUS_DATE``.

    An update overwrites all nine event fields. Extra columns keep their stored values if null or absent in the update.
    """
    existing = col("_stored")
    extra_columns = [name for name in stored.columns if name not in TABLE_COLUMNS]
    merged_extras = {
        name: (
            coalesce(quoted_col(name), existing[name])
            if name in latest_records.columns
            else existing[name]
        )
        for name in extra_columns
    }
    existing_values = struct(*(existing[name].alias(name) for name in _VALUE_FIELDS))
    stored_cols = [
        quoted_col(name)
        for name in stored.columns
        if name not in ("event_id", *row_rates())
    ]
    stored_rows = stored.select("event_id", struct(*stored_cols).alias("_stored"))
    return (
        latest_records.join(stored_rows, "event_id", "left")
        .where(existing.isNull() | ~struct(*_VALUE_FIELDS).eqNullSafe(existing_values))
        .withColumns(
            {
                **merged_extras,
                CHANGE_KIND: when(existing.isNull(), "inserted").otherwise("updated"),
                PREVIOUS_DATE: existing["event_date"],
            }
        )
        .drop("_stored")
    )


def with_change_kind(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Add each event's ``change_kind`` from ``changes``, defaulting to 'unchanged' for unmatched IDs."""
    candidates, unchanged = split_by_ids(events, changes)
    labelled = shuffle_and_recompute_rates(
        candidates, lambda df: df.join(changes, "event_id", "left")
    )
    return labelled.unionByName(unchanged, allowMissingColumns=True).fillna(
        {"change_kind": "unchanged"}
    )
