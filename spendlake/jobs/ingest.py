"""Ingest job: quarantine invalid rows, deduplicate events, append new ones and write a quality report.

Stored events are immutable, so a run only appends files to the date partitions that receive new events. It reads
only the table's ID column and precomputed totals. Reruns are idempotent and insert any events still missing.

Counts are collected with observations during the write. They are observed in the final stage of each write,
where Spark counts every task once even if executors are lost and earlier stages are recomputed.
"""

import json
import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import astuple, dataclass, replace
from datetime import UTC, datetime, timedelta
from itertools import permutations
from pathlib import PurePosixPath
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, desc

from spendlake.errors import NoValidEvents
from spendlake.functions.measures import row_count
from spendlake.operators.merge import (
    IS_STORED,
    enrich,
    flag_stored,
    keep_first,
    prefilter_stored_events,
    split_by_ids,
    filter_new_events,
)
from spendlake.operators.validation import (
    DEFAULT_DIALECT,
    Dialect,
    is_rejected,
    require_columns,
    tag_rejections,
    valid_rows,
)
from spendlake.scaling.concurrency import run_concurrently
from spendlake.sources.csv_files import write_csv
from spendlake.sources.event_table import (
    adding_events,
    combined_totals,
    current_events,
    event_totals,
    spread_by_date,
    table_totals,
    write_date_folders,
)
from spendlake.sources.location import HadoopPath
from spendlake.sources.publish import recover_interrupted_commits
from spendlake.sources.reports import QualityReport, write_report
from spendlake.workspace import temporary_copy

# At or above this batch size, an ID-only pre-pass is cheaper than the full-row shuffle it avoids.
LARGE_BATCH_ROWS = 500_000

_RECEIPTS_FOLDER = "_receipts"


@dataclass(frozen=True)
class IngestPaths:
    """Output paths for the event table, the quarantine and the quality report."""

    table: str
    quarantine: str
    report: str

    def __post_init__(self):
        for path, other_path in permutations(astuple(self), 2):
            if PurePosixPath(path).is_relative_to(other_path):
                raise ValueError(
                    f"{path} must not lie within {other_path}, since each is replaced or read as a whole"
                )

    @classmethod
    def under(cls, base_dir: str) -> Self:
        """Build all three output paths under one base directory."""
        return cls(
            f"{base_dir}/events",
            f"{base_dir}/quarantine",
            f"{base_dir}/quality-report.json",
        )


@dataclass(frozen=True)
class RawBatch:
    """Unvalidated rows with the nine event fields, plus the ordering used for deduplication.

    The ``order`` and ``provenance`` columns are always written to the quarantine, but to the table only with
    ``keeps_origin``, which allows the batch to be rolled back later. All other extra columns are written to both.
    ``malformed`` flags rows the source has already identified as corrupt. Providing ``size`` avoids a row count.
    """

    rows: DataFrame
    order: tuple[str, ...] = ("arrival_id",)
    provenance: tuple[str, ...] = ("batch_no", "file_id")
    malformed: Column | None = None
    dialect: Dialect = DEFAULT_DIALECT
    keeps_origin: bool = False
    size: int | None = None

    def __post_init__(self):
        require_columns(self.rows)

    def valid_rows(self) -> DataFrame:
        """Return the well-formed rows that pass validation, typed but not deduplicated."""
        well_formed_df = (
            self.rows if self.malformed is None else self.rows.where(~self.malformed)
        )
        return valid_rows(well_formed_df.drop("rejection_reason"), self.dialect)

    def to_events(self, rows: DataFrame) -> DataFrame:
        """Convert valid rows of this batch to the event table schema."""
        return enrich(
            rows if self.keeps_origin else rows.drop(*self.order, *self.provenance)
        )

    def first_copies(self) -> DataFrame:
        """Return the first valid record for each event ID, in the event table schema."""
        return self.to_events(keep_first(self.valid_rows(), self.order))

    def last_copies(self) -> DataFrame:
        """Return the latest valid record for each event ID, in the event table schema."""
        return self.to_events(
            keep_first(self.valid_rows(), [desc(name) for name in self.order])
        )


@dataclass(frozen=True)
class ValidationCounts:
    """Number of rows read and quarantined for a batch."""

    read: int
    invalid: int

    @staticmethod
    def aggregates() -> list[Column]:
        return [row_count("read"), count_if(is_rejected()).alias("invalid")]


@dataclass(frozen=True)
class EventTotals:
    """One row of ``event_totals``."""

    events: int = 0
    impressions: float = 0.0
    clicks: float = 0.0
    cost: float = 0.0
    earliest: int | None = None
    latest: int | None = None

    @classmethod
    def of(cls, metrics: Mapping[str, float | None]) -> Self:
        return cls(
            **{name: value for name, value in metrics.items() if value is not None}
        )

    @classmethod
    def of_table(cls, spark: SparkSession, table: str) -> Self:
        if not HadoopPath.of(spark, table).exists():
            return cls()
        return cls.of(
            table_totals(spark, table).agg(*combined_totals()).first().asDict()
        )

    def __add__(self, other: Self) -> Self:
        non_empty = [totals for totals in (self, other) if totals.events]
        return type(self)(
            self.events + other.events,
            self.impressions + other.impressions,
            self.clicks + other.clicks,
            self.cost + other.cost,
            min((totals.earliest for totals in non_empty), default=None),
            max((totals.latest for totals in non_empty), default=None),
        )


@dataclass(frozen=True)
class MergeStats:
    """A batch's distinct valid ID count, with totals for the existing and inserted events."""

    distinct_ids: int
    existing: EventTotals
    inserted: EventTotals


def ingest(
    batch: RawBatch, paths: IngestPaths, run_name: str | None = None
) -> QualityReport:
    """Ingest a batch, publishing the quarantine, the table and the report in that order.

    Raises ``NoValidEvents`` if the table would be empty. If the table write fails, the table is unchanged and
    no report is written. With a ``run_name``, the report is also committed to the table together with the events.
    If the run is interrupted after that commit, a retry only publishes the saved report with its original counts.
    """
    spark = batch.rows.sparkSession
    receipt_path = f"{_RECEIPTS_FOLDER}/{run_name}.json"
    recover_interrupted_commits(spark, paths.table)
    if (
        run_name
        and (
            committed_receipt := HadoopPath.of(spark, paths.table) / receipt_path
        ).exists()
    ):
        report = QualityReport(**json.loads(committed_receipt.read_text()))
    else:
        with staged_ingest(batch, paths.table, paths.quarantine) as (
            report,
            staging_dir,
        ):
            if report.records_written == 0:
                raise NoValidEvents()
            if run_name:
                (staging_dir / receipt_path).write_text(report.to_json())
    write_report(spark, report, paths.report)
    return report


def preview_ingest(batch: RawBatch, stored: DataFrame) -> QualityReport:
    """Dry-run an ingest against the ``stored`` events and return its report without writing anything."""
    tagged_df = tag_rejections(batch.rows, batch.malformed, batch.dialect)
    deduplicated_df = batch.first_copies()
    validation_counts, *merge_results = run_concurrently(
        stored.sparkSession,
        lambda: ValidationCounts(
            *tagged_df.agg(*ValidationCounts.aggregates()).first()
        ),
        deduplicated_df.count,
        lambda: EventTotals.of(stored.agg(*event_totals()).first().asDict()),
        lambda: EventTotals.of(
            filter_new_events(deduplicated_df, stored)
            .agg(*event_totals())
            .first()
            .asDict()
        ),
    )
    return _build_quality_report(validation_counts, MergeStats(*merge_results))


@contextmanager
def staged_ingest(
    batch: RawBatch, table: str, quarantine: str
) -> Iterator[tuple[QualityReport, HadoopPath]]:
    """Quarantine invalid rows and stage new events, committing them when the block exits without error."""
    spark = batch.rows.sparkSession
    with adding_events(spark, table) as staging_dir:
        validation_counts, merge_stats = run_concurrently(
            spark,
            lambda: write_quarantine(batch, quarantine),
            lambda: _stage_new_events(batch, table, staging_dir),
        )
        yield _build_quality_report(validation_counts, merge_stats), staging_dir


def write_quarantine(batch: RawBatch, path: str) -> ValidationCounts:
    """Overwrite the CSV quarantine with the batch's invalid rows, including raw values and all rejection reasons."""
    observation = Observation()
    tagged_df = tag_rejections(batch.rows, batch.malformed, batch.dialect)
    write_csv(
        tagged_df.observe(observation, *ValidationCounts.aggregates()).where(
            is_rejected()
        ),
        path,
    )
    return ValidationCounts(**observation.get)


def _stage_new_events(
    batch: RawBatch, table: str, staging_dir: HadoopPath
) -> MergeStats:
    spark = batch.rows.sparkSession
    existing_totals = EventTotals.of_table(spark, table)
    batch_size = batch.rows.count() if batch.size is None else batch.size
    stored = prefilter_stored_events(
        current_events(spark, table), batch.rows, existing_totals.events, batch_size
    )
    stage_fn = (
        _stage_ids_first if batch_size >= LARGE_BATCH_ROWS else _stage_in_one_pass
    )
    distinct_ids, inserted_totals = stage_fn(batch, stored, staging_dir)
    return MergeStats(distinct_ids, existing_totals, inserted_totals)


def _stage_in_one_pass(
    batch: RawBatch, stored: DataFrame, staging_dir: HadoopPath
) -> tuple[int, EventTotals]:
    """Stage new events and return the distinct valid ID count and the totals of the staged events."""
    observation = Observation()
    flagged_df = spread_by_date(flag_stored(batch.first_copies(), stored)).observe(
        observation, row_count("ids")
    )
    inserted_totals = _write_with_totals(
        flagged_df.where(~col(IS_STORED)).drop(IS_STORED), staging_dir
    )
    return observation.get["ids"], inserted_totals


def _stage_ids_first(
    batch: RawBatch, stored: DataFrame, staging_dir: HadoopPath
) -> tuple[int, EventTotals]:
    """Stage new events like ``_stage_in_one_pass``, after an ID-only shuffle to find stored or duplicate IDs.

    Only rows with those IDs are shuffled by ID; the rest are just repartitioned by date. A rerun shuffles no full rows.
    """
    observation = Observation()
    is_stored = col(IS_STORED)
    conflicting_ids_df = (
        flag_stored(
            batch.valid_rows().groupBy("event_id").agg(row_count("copies")), stored
        )
        .observe(observation, row_count("ids"), count_if(~is_stored).alias("unseen"))
        .where(is_stored | (col("copies") > 1))
        .drop("copies")
    )
    with temporary_copy(conflicting_ids_df, "contested") as ids_df:
        rows = batch.rows if observation.get["unseen"] else batch.rows.limit(0)
        conflicting_df, unique_df = (
            replace(batch, rows=df).valid_rows() for df in split_by_ids(rows, ids_df)
        )
        deduplicated_df = filter_new_events(
            keep_first(conflicting_df, batch.order), ids_df.where(is_stored)
        )
        new_events_df = batch.to_events(deduplicated_df.unionByName(unique_df))
        return observation.get["ids"], _write_with_totals(
            spread_by_date(new_events_df), staging_dir
        )


def _write_with_totals(
    partitioned_df: DataFrame, staging_dir: HadoopPath
) -> EventTotals:
    observation = Observation()
    write_date_folders(
        partitioned_df.observe(observation, *event_totals()), staging_dir
    )
    return EventTotals.of(observation.get)


def _build_quality_report(
    validation_counts: ValidationCounts, merge_stats: MergeStats
) -> QualityReport:
    valid_count = validation_counts.read - validation_counts.invalid
    merged_totals = merge_stats.existing + merge_stats.inserted
    return QualityReport(
        records_read=validation_counts.read,
        records_valid=valid_count,
        records_invalid=validation_counts.invalid,
        records_after_deduplication=merge_stats.distinct_ids,
        duplicates_removed=valid_count - merge_stats.distinct_ids,
        records_existing=merge_stats.existing.events,
        records_inserted=merge_stats.inserted.events,
        records_written=merged_totals.events,
        total_impressions=_to_bigint_or_none(merged_totals.impressions),
        total_clicks=_to_bigint_or_none(merged_totals.clicks),
        total_cost=(
            round(merged_totals.cost, 2) if math.isfinite(merged_totals.cost) else None
        ),
        min_event_timestamp=_format_epoch_micros(merged_totals.earliest),
        max_event_timestamp=_format_epoch_micros(merged_totals.latest),
        generated_at=datetime.now(UTC).isoformat(),
    )


def _to_bigint_or_none(total: float) -> int | None:
    return int(total) if total < 2**63 else None


def _format_epoch_micros(micros: int | None) -> str | None:
    return (
        None
        if micros is None
        else (
            datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)
        ).isoformat()
    )
