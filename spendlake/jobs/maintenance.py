"""Event table maintenance. Except for migration and repair, jobs only touch the affected date partitions."""

import math
from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    explode,
    lit,
    pmod,
)

from spendlake.functions.measures import row_count, sum_columns
from spendlake.functions.numbers import constant_array
from spendlake.functions.timestamps import format_iso_timestamp
from spendlake.jobs.ingest import RawBatch
from spendlake.operators.merge import (
    append_by_name,
    enrich,
    keep_first,
    prefilter_stored_events,
    row_rates,
    shuffle_and_recompute_rates,
    split_by_ids,
    filter_new_events,
)
from spendlake.operators.validation import (
    STORED_DIALECT,
    rejected_rows,
    require_columns,
    valid_rows,
)
from spendlake.operators.versions import (
    CHANGE_KIND,
    PREVIOUS_DATE,
    compute_upsert_changes,
)
from spendlake.scaling.concurrency import run_concurrently
from spendlake.sources.csv_files import write_csv
from spendlake.sources.event_table import (
    PARTITION_COLUMN,
    adding_events,
    current_events,
    date_folder,
    events_with_all_columns,
    files_per_date,
    is_on,
    read_events,
    read_or_empty,
    replace_table,
    replacing_dates,
    spread_by_date,
    table_totals,
    write_date_folders,
    write_one_date,
)
from spendlake.sources.location import HadoopPath
from spendlake.sources.publish import recover_interrupted_commits
from spendlake.workspace import checkpoint, materialize, temporary_copy, temporary_days

TARGET_FILE_BYTES = 256 * 1024 * 1024

# A partition within these bounds is patched by a single task, without shuffling its events. Smaller partitions
# share one job, and larger ones are split across tasks.
MIN_PATCH_ROWS = 20_000
MAX_PATCH_BYTES = 128 * 1024 * 1024
_MAX_PATCH_EDITS = 1_000_000
_MAX_PATCHES_AT_ONCE = 128

_EDITED_DATE_COLUMN = "_edited_date"
_WITHDRAWN_MARKER_PREFIX = "_withdrawn_batch_"


def migrate_table(spark: SparkSession, table: str) -> None:
    """Rewrite an externally written event table with this library's column types, so ingest can append to it."""
    recover_interrupted_commits(spark, table)
    replace_table(
        enrich(require_columns(read_events(spark, table, all_columns=True))), table
    )


def repair_table(
    spark: SparkSession, table: str, quarantine: str, order_by: Sequence[str]
) -> None:
    """Repair a table corrupted by manual edits or external tools, and rebuild its precomputed totals.

    Invalid rows are written to the CSV ``quarantine`` first. The rest are deduplicated to the first row per ID by
    the ``order_by`` columns, and written to the correct date partition with recomputed rates.
    """
    recover_interrupted_commits(spark, table)
    events_df = read_events(spark, table, all_columns=True)
    rejected_df = rejected_rows(events_df, dialect=STORED_DIALECT)
    write_csv(
        rejected_df.withColumn(
            "event_timestamp", format_iso_timestamp("event_timestamp")
        ),
        quarantine,
    )
    replace_table(
        enrich(keep_first(valid_rows(events_df, STORED_DIALECT), order_by)), table
    )


def refresh_dates(batch: RawBatch, table: str) -> DataFrame:
    """Append the batch's new events and return a change summary for each affected date partition."""
    spark = batch.rows.sparkSession
    with adding_events(spark, table) as staging_dir:
        stored_df = current_events(spark, table)
        new_events_df = filter_new_events(
            batch.first_copies(), prefilter_stored_events(stored_df, batch.rows)
        )
        write_date_folders(spread_by_date(new_events_df), staging_dir)
        # Compute the summary before the staged files are committed to the table.
        return checkpoint(
            _summarize_restatements(
                table_totals(spark, table), current_events(spark, str(staging_dir))
            )
        )


def _summarize_restatements(totals_df: DataFrame, new_df: DataFrame) -> DataFrame:
    delta_df = new_df.groupBy(PARTITION_COLUMN).agg(
        row_count("rows_inserted"), F.sum("cost").alias("cost_inserted")
    )
    before_df = totals_df.groupBy(PARTITION_COLUMN).agg(
        F.sum("events").alias("rows"), *sum_columns("cost")
    )
    rows_before = coalesce("rows", lit(0))
    cost_before = coalesce("cost", lit(0.0))
    return delta_df.join(before_df, PARTITION_COLUMN, "left").select(
        PARTITION_COLUMN,
        (rows_before > 0).alias("restated"),
        rows_before.alias("rows_before"),
        "rows_inserted",
        (rows_before + col("rows_inserted")).alias("rows_after"),
        cost_before.alias("cost_before"),
        (cost_before + col("cost_inserted")).alias("cost_after"),
    )


def apply_corrections(batch: RawBatch, table: str) -> DataFrame:
    """Upsert the latest valid record for each event, even if that moves it to another date partition.

    Returns the ``event_id`` and ``change_kind`` (inserted or updated) of each event changed by this run.
    """
    spark = batch.rows.sparkSession
    recover_interrupted_commits(spark, table)
    stored_df = events_with_all_columns(spark, table)
    candidates_df, _ = split_by_ids(stored_df, batch.rows)
    upserts_df = compute_upsert_changes(batch.last_copies(), candidates_df).drop(
        *row_rates()
    )
    with temporary_copy(upserts_df, "corrections") as changes_df:
        edits_df = changes_df.withColumn(
            _EDITED_DATE_COLUMN,
            explode(array_distinct(array(PARTITION_COLUMN, PREVIOUS_DATE))),
        )
        if edit_counts := dict(
            edits_df.groupBy(_EDITED_DATE_COLUMN).count().dropna().collect()
        ):
            table_dir = HadoopPath.of(spark, table)
            patch_dates = _select_partitions_to_patch(stored_df, table_dir, edit_counts)
            with replacing_dates(spark, table, edit_counts) as staging_dir:
                if other_dates := sorted(edit_counts.keys() - patch_dates):
                    write_date_folders(
                        spread_by_date(
                            _apply_changes_to_partitions(
                                stored_df, changes_df, other_dates
                            )
                        ),
                        staging_dir,
                    )
                if patch_dates:
                    _patch_partitions(
                        stored_df, edits_df, patch_dates, table_dir, staging_dir
                    )
        return materialize(
            changes_df.select("event_id", col(CHANGE_KIND).alias("change_kind")),
            "changes",
        )


def _get_updated_records(changes_df: DataFrame) -> DataFrame:
    return changes_df.drop(PREVIOUS_DATE, CHANGE_KIND).withColumns(row_rates())


def _apply_changes_to_partitions(
    stored_df: DataFrame, changes_df: DataFrame, dates: Collection[date]
) -> DataFrame:
    """Return all events in the given date partitions with the changes applied."""
    updates_df = changes_df.where(col(CHANGE_KIND) == "updated")
    candidates_df, unmatched_df = split_by_ids(
        stored_df.where(is_on(dates)), updates_df
    )
    unchanged_df = filter_new_events(candidates_df, updates_df).unionByName(
        unmatched_df
    )
    return append_by_name(
        unchanged_df, _get_updated_records(changes_df.where(is_on(dates)))
    )


def _select_partitions_to_patch(
    stored_df: DataFrame, table_dir: HadoopPath, edit_counts: dict[date, int]
) -> set[date]:
    """Return the partitions that have fewer edits than events, justify a separate job and fit in one task."""
    return {
        day
        for day, num_rows in stored_df.where(is_on(edit_counts))
        .groupBy(PARTITION_COLUMN)
        .count()
        .collect()
        if num_rows >= MIN_PATCH_ROWS
        and edit_counts[day] < min(num_rows, _MAX_PATCH_EDITS)
        if (partition_dir := date_folder(table_dir, day)).exists()
        and partition_dir.size() <= MAX_PATCH_BYTES
    }


def _patch_partitions(
    stored_df: DataFrame,
    edits_df: DataFrame,
    dates: Collection[date],
    table_dir: HadoopPath,
    staging_dir: HadoopPath,
) -> None:
    """Merge each partition's existing files and edits into one file in a single task. Only edits are shuffled."""
    spark = stored_df.sparkSession
    schema = stored_df.drop(PARTITION_COLUMN).schema
    with temporary_days(
        edits_df.where(is_on(dates, _EDITED_DATE_COLUMN)), _EDITED_DATE_COLUMN, "edits"
    ) as read_edits:

        def patch_partition(day: date) -> None:
            existing_df = read_or_empty(spark, str(date_folder(table_dir, day)), schema)
            day_edits_df = read_edits(day)
            edited_ids_df = (
                day_edits_df.select("event_id", CHANGE_KIND)
                .coalesce(1)
                .hint("shuffle_hash")
            )
            # Avoid an anti join: Spark would push it below the coalesce and shuffle both sides.
            joined_df = existing_df.coalesce(1).join(edited_ids_df, "event_id", "left")
            unchanged_df = joined_df.where(col(CHANGE_KIND).isNull()).drop(CHANGE_KIND)
            upserts_df = _get_updated_records(
                day_edits_df.where(col(PARTITION_COLUMN).cast("string") == str(day))
            )
            write_one_date(
                append_by_name(unchanged_df, upserts_df).coalesce(1), staging_dir, day
            )

        max_concurrency = min(
            2 * spark.sparkContext.defaultParallelism, _MAX_PATCHES_AT_ONCE
        )
        run_concurrently(
            spark,
            *(partial(patch_partition, day) for day in sorted(dates)),
            at_once=max_concurrency,
        )


def withdraw_batch(history: RawBatch, table: str, batch_no: int) -> None:
    """Roll back one of the batches in ``history`` as if it had never been ingested. This is idempotent.

    The events must have been ingested with ``keeps_origin``. Each event the batch inserted is deleted and replaced by
    the first valid row with its ID in a later batch, if any. A marker file in the table records the rollback, so the
    batch's rows are not restored if an earlier batch is also rolled back.
    """
    spark = history.rows.sparkSession
    batch_col = col("batch_no")
    recover_interrupted_commits(spark, table)
    markers = [
        name
        for name in HadoopPath.of(spark, table).entries()
        if name.startswith(_WITHDRAWN_MARKER_PREFIX)
    ]
    withdrawn_batches = [
        int(marker.removeprefix(_WITHDRAWN_MARKER_PREFIX)) for marker in markers
    ]
    if (
        batch_no in withdrawn_batches
        or history.rows.where(batch_col == batch_no).isEmpty()
    ):
        return
    stored_df = events_with_all_columns(spark, table)
    if "batch_no" not in stored_df.columns:
        raise ValueError(
            f"The events at {table} do not name their batch: ingest with keeps_origin"
        )

    withdrawn_df = stored_df.where(batch_col == batch_no).select(
        "event_id", PARTITION_COLUMN
    )
    later_df = history.rows.where(
        (batch_col > batch_no) & ~batch_col.isin(withdrawn_batches)
    ).join(withdrawn_df, "event_id", "left_semi")
    with temporary_copy(
        replace(history, rows=later_df, keeps_origin=True).first_copies(), "successors"
    ) as replacements_df:
        dates = _collect_distinct_dates(
            withdrawn_df.select(PARTITION_COLUMN).union(
                replacements_df.select(PARTITION_COLUMN)
            )
        )
        retained_df = stored_df.where(is_on(dates) & ~batch_col.eqNullSafe(batch_no))
        with replacing_dates(spark, table, dates) as staging_dir:
            write_date_folders(
                spread_by_date(append_by_name(retained_df, replacements_df)),
                staging_dir,
            )
            (staging_dir / f"{_WITHDRAWN_MARKER_PREFIX}{batch_no}").write_text("")


def _collect_distinct_dates(dates_df: DataFrame) -> list[date]:
    return [day for (day,) in dates_df.dropna().distinct().collect()]


def compact(
    spark: SparkSession, table: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact date partitions that have more files than their size requires, preserving all rows and columns.

    Returns ``files_before`` and ``files_after`` per date. Large partitions are written by multiple tasks.
    """
    recover_interrupted_commits(spark, table)
    events_df = read_events(spark, table, all_columns=True)
    before_df = checkpoint(files_per_date(spark, table))
    file_counts = [
        (day, current, math.ceil(size / target_file_bytes))
        for day, current, size in before_df.collect()
    ]
    target_file_counts = {
        day: target for day, current, target in file_counts if day and target < current
    }
    if target_file_counts:
        with replacing_dates(spark, table, target_file_counts) as staging_dir:
            write_date_folders(
                _repartition_for_write(events_df, target_file_counts), staging_dir
            )
    after_df = files_per_date(spark, table).select(
        PARTITION_COLUMN, col("files").alias("files_after")
    )
    return before_df.select(PARTITION_COLUMN, col("files").alias("files_before")).join(
        after_df, PARTITION_COLUMN
    )


def _repartition_for_write(
    events_df: DataFrame, target_file_counts: dict[date, int]
) -> DataFrame:
    """Filter events to the given dates and repartition them into one task per output file."""
    partition_offsets = list(accumulate(target_file_counts.values(), initial=0))
    dates = constant_array(map(str, target_file_counts), "date")
    offsets = constant_array(partition_offsets, "int")
    position = array_position(dates, col(PARTITION_COLUMN)).cast("int")
    partition_id = offsets[position - 1] + pmod(
        F.hash("event_id"), offsets[position] - offsets[position - 1]
    )
    filtered_df = events_df.where(is_on(target_file_counts))
    return shuffle_and_recompute_rates(
        filtered_df, lambda df: df.repartitionById(partition_offsets[-1], partition_id)
    )
