"""Deduplicate valid rows and merge them with stored events.

Event IDs are immutable and compared exactly. The first valid row for each ID is kept, and a stored event
takes precedence over any later duplicate, regardless of date.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, lit, when

from spendlake.functions.numbers import safe_divide
from spendlake.functions.timestamps import utc_date
from spendlake.operators.id_filter import (
    build_id_filter,
    flag_candidate_ids,
    filter_candidate_rows,
)
from spendlake.scaling.ranking import sort_with_row_number, top_n_per_group
from spendlake.schema import METRICS
from spendlake.workspace import checkpoint

IS_STORED = "_is_stored"
_MAYBE_MATCHED = "_maybe_listed"

# A broadcast Bloom filter takes about 3 bytes per ID regardless of ID length: 300 MB at this limit.
MAX_BROADCAST_IDS = 100_000_000

# Prefiltering is only worthwhile for a table at least this large and a batch at most this fraction of its size.
LARGE_TABLE_ROWS = 500_000
_MAX_BATCH_SHARE = 0.1

# The filter used to split a table is loaded to twice its capacity, giving a false positive rate of about 3%.
# Its size is capped at about 100 MB.
_SPLIT_FILTER_LOAD = 2
_MAX_SPLIT_FILTER_CAPACITY = 32_000_000


def keep_first(
    valid_df: DataFrame, order: Sequence[Column | str] = ("arrival_id",)
) -> DataFrame:
    """Return the first row for each event ID. Rows are deduplicated map-side before the shuffle."""
    return top_n_per_group(valid_df, ["event_id"], order, 1, "_copy_no").drop(
        "_copy_no"
    )


def has_event_date(events: DataFrame) -> bool:
    """Return whether ``event_date`` exists as a date column, as in enriched or date-partitioned events."""
    return ("event_date", "date") in events.dtypes


def with_event_date(events: DataFrame) -> DataFrame:
    """Add the UTC ``event_date`` column if it is missing."""
    return (
        events
        if has_event_date(events)
        else events.withColumn("event_date", utc_date("event_timestamp"))
    )


def row_rates() -> dict[str, Column]:
    """Return per-row expressions for click-through rate and cost per click, defaulting to 0 when undefined."""
    return {
        "ctr": safe_divide("clicks", "impressions"),
        "cpc": safe_divide("cost", "clicks"),
    }


def enrich(events: DataFrame) -> DataFrame:
    """Derive ``event_date``, ``ctr`` and ``cpc``, overwriting input columns of those names."""
    return events.withColumns(
        {"event_date": utc_date("event_timestamp"), **row_rates()}
    )


def shuffle_and_recompute_rates(
    events: DataFrame, shuffle: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the same result as ``shuffle(events)``, recomputing the rates afterwards as they compress poorly.

    A rate that is inconsistent with its row's metrics is carried through the shuffle unchanged.
    """
    rates = row_rates()
    if not {(name, "double") for name in (*METRICS, *rates)} <= set(events.dtypes):
        return shuffle(events)
    # Wrap the value in an array to distinguish a null rate from an omitted one.
    overrides = {
        name: when(~col(name).eqNullSafe(rate), array(name))
        for name, rate in rates.items()
    }
    restored = {
        name: when(col(name).isNull(), rate).otherwise(col(name)[0])
        for name, rate in rates.items()
    }
    return shuffle(events.withColumns(overrides)).withColumns(restored)


def split_by_ids(events: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split events into possible matches for ``ids`` and definite non-matches, without shuffling the events.

    Only possible matches need an exact join. For full-row joins, this is worthwhile until the IDs outnumber
    the events. With too many IDs or too few events, all events are returned as possible matches.
    """
    event_count = events.count()
    if event_count < LARGE_TABLE_ROWS or (id_count := ids.count()) > min(
        MAX_BROADCAST_IDS, event_count
    ):
        return events, events.limit(0)
    capacity = min(id_count // _SPLIT_FILTER_LOAD, _MAX_SPLIT_FILTER_CAPACITY)
    flagged = flag_candidate_ids(
        events,
        broadcast(checkpoint(build_id_filter(ids.select("event_id"), capacity))),
        _MAYBE_MATCHED,
    )
    return flagged.where(col(_MAYBE_MATCHED)).drop(_MAYBE_MATCHED), flagged.where(
        ~col(_MAYBE_MATCHED)
    ).drop(_MAYBE_MATCHED)


def prefilter_stored_events(
    stored: DataFrame,
    batch: DataFrame,
    stored_rows: int | None = None,
    batch_rows: int | None = None,
) -> DataFrame:
    """Drop most stored events whose ID is not in the batch, when it is cheap to do so.

    A daily batch is usually much smaller than the table, so a Bloom filter of its IDs is broadcast to the
    table scan to avoid shuffling every stored ID. For larger batches, the table is returned unfiltered.
    Each side is counted only if its row count is not provided.
    """
    stored_rows = stored.count() if stored_rows is None else stored_rows
    if stored_rows < LARGE_TABLE_ROWS:
        return stored
    batch_rows = batch.count() if batch_rows is None else batch_rows
    if batch_rows > min(MAX_BROADCAST_IDS, stored_rows * _MAX_BATCH_SHARE):
        return stored
    batch_filter = checkpoint(
        build_id_filter(batch.select("event_id").distinct(), batch_rows)
    )
    return filter_candidate_rows(stored, broadcast(batch_filter))


def _select_event_ids(stored: DataFrame) -> DataFrame:
    # Spark badly underestimates the size of one column in compressed files and would broadcast millions of IDs.
    # A sort-merge join adds no cost on the batch side, which deduplication has already partitioned and sorted.
    return stored.select("event_id").hint("merge")


def flag_stored(unique_ids: DataFrame, stored: DataFrame) -> DataFrame:
    """Add the ``IS_STORED`` flag to a DataFrame with one row per event ID."""
    stored_ids = _select_event_ids(stored).withColumn(IS_STORED, lit(True))
    return unique_ids.join(stored_ids, "event_id", "left").withColumn(
        IS_STORED, col(IS_STORED).isNotNull()
    )


def filter_new_events(deduplicated: DataFrame, stored: DataFrame) -> DataFrame:
    """Return events whose ID is not stored under any date. Only the table's ID column is read."""
    return deduplicated.join(_select_event_ids(stored), "event_id", "left_anti")


def append_by_name(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Union two DataFrames by column name, filling missing columns with null."""
    return stored.unionByName(new_rows, allowMissingColumns=True)


def merge_events(
    stored: DataFrame,
    deduplicated: DataFrame,
    repartition_new: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Append new events to the stored events. The merge is idempotent.

    ``repartition_new`` repartitions the new events for writing; the stored events keep their input partitioning.
    """
    new_events = filter_new_events(deduplicated, stored)
    return append_by_name(
        stored, new_events if repartition_new is None else repartition_new(new_events)
    )


def sort_by_id(events: DataFrame) -> DataFrame:
    """Sort events lexicographically by ID, in code point order, and add ``sort_position``."""
    return sort_with_row_number(events, ["event_id"], "sort_position")
