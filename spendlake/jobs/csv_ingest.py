"""CSV export ingestion, plus helpers for the two end-to-end runs that print a table summary."""

import json
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, posexplode_outer, when

from spendlake.errors import BrokenExport, MissingColumns
from spendlake.functions.measures import row_count
from spendlake.jobs.ingest import IngestPaths, RawBatch, ingest
from spendlake.jobs.serving import read_serving_rows
from spendlake.operators import exports
from spendlake.operators.merge import (
    keep_first,
    prefilter_stored_events,
    filter_new_events,
)
from spendlake.operators.metrics import summary
from spendlake.operators.validation import DEFAULT_DIALECT, Dialect, validate
from spendlake.scaling.concurrency import run_concurrently
from spendlake.sources.csv_files import write_csv
from spendlake.sources.event_table import current_events, require_own_types
from spendlake.sources.export_files import list_exports, read_records
from spendlake.sources.location import HadoopPath
from spendlake.sources.publish import recover_interrupted_commits
from spendlake.sources.reports import QualityReport
from spendlake.sources.result_tables import save_table
from spendlake.sources.sample_events import DEFAULT_ROWS, DEFAULT_SEED, sample_events
from spendlake.workspace import Materializer, scratch_space

_LOG = logging.getLogger(__name__)


def get_rejected_exports_path(paths: IngestPaths) -> str:
    """Return the path of the report that lists rejected exports with their rejection reason and missing columns."""
    return f"{paths.quarantine.rstrip('/')}-refused-files"


def build_export_batch(
    records: DataFrame, headers: DataFrame, dialect: Dialect = DEFAULT_DIALECT
) -> RawBatch:
    """Combine the records of accepted exports into one batch, with export and line number as the ordering keys."""
    extra_columns, record_count = (
        headers.where("accepted")
        .select("data_records", posexplode_outer("extra").alias("place", "name"))
        .agg(
            collect_set("name"),
            F.sum(when(col("place") > 0, 0).otherwise(col("data_records"))),
        )
        .first()
    )
    return RawBatch(
        exports.split_rows(
            records,
            headers,
            {
                name: exports.normalize_column_name(name)
                for name in sorted(extra_columns)
            },
        ),
        order=(exports.EXPORT, exports.LINE_NO),
        provenance=(exports.SHAPE,),
        malformed=col(exports.SHAPE) == "long",
        dialect=dialect,
        size=record_count or 0,
    )


def ingest_records(
    records: DataFrame,
    paths: IngestPaths,
    strict_headers: bool = False,
    dialect: Dialect = DEFAULT_DIALECT,
    ledger: str | None = None,
    listing: DataFrame | None = None,
) -> QualityReport:
    """Ingest exports from a DataFrame of numbered records, scanning the input only once.

    An export that is empty, has an unterminated quote or lacks a required column is rejected entirely and listed at
    ``get_rejected_exports_path``; the rest are ingested. With ``strict_headers``, raises ``ValidationError`` instead,
    before anything is published. If ``ledger`` is set, each export's status and counts are written there last.
    """
    spark = records.sparkSession
    recover_interrupted_commits(spark, paths.table)
    require_own_types(spark, paths.table)
    with scratch_space(spark, "exports") as materialize:
        records, headers = _read_records_and_headers(records, listing, materialize)
        if strict_headers:
            _require_accepted(headers)
        batch, _ = run_concurrently(
            spark,
            lambda: build_export_batch(records, headers, dialect),
            lambda: _report_rejected_exports(headers, get_rejected_exports_path(paths)),
        )
        if ledger is None:
            return ingest(batch, paths)
        ledger_df = materialize(
            exports.build_export_ledger(
                headers, batch.valid_rows(), get_new_rows(batch, paths.table)
            )
        )
        report = ingest(batch, paths)
        save_table(ledger_df, ledger)
        return report


def get_new_rows(batch: RawBatch, table: str) -> DataFrame:
    """Return the valid, deduplicated rows that would be inserted into the table, each with its source export."""
    stored = prefilter_stored_events(
        current_events(batch.rows.sparkSession, table),
        batch.rows,
        batch_rows=batch.size,
    )
    return filter_new_events(keep_first(batch.valid_rows(), batch.order), stored)


def _read_records_and_headers(
    records: DataFrame, listing: DataFrame | None, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    records = materialize(records)
    return records, materialize(exports.read_headers(records, listing))


def _report_rejected_exports(headers: DataFrame, path: str) -> None:
    observation = Observation()
    rejected_df = (
        exports.build_header_report(headers, "status")
        .where(~col("accepted"))
        .drop("accepted")
    )
    write_csv(rejected_df.observe(observation, row_count("files")), path)
    if rejected_count := observation.get["files"]:
        _LOG.warning(
            "%d exports lack required columns or are cut off, and were refused; see %s",
            rejected_count,
            path,
        )


def _require_accepted(headers: DataFrame) -> None:
    if first_rejected := headers.where(~col("accepted")).orderBy("export_id").first():
        if first_rejected.status == exports.MISSING_COLUMNS:
            raise MissingColumns(first_rejected.missing)
        raise BrokenExport(first_rejected.export_id, first_rejected.status)


def validate_csv(
    spark: SparkSession, source: str, dialect: Dialect = DEFAULT_DIALECT
) -> None:
    """Validate the exports, raising ``ValidationError`` on the first failed file, header or row check."""
    with scratch_space(spark, "exports") as materialize:
        records, headers = _read_records_and_headers(
            read_records(spark, source, keep=materialize),
            list_exports(spark, source),
            materialize,
        )
        _require_accepted(headers)
        validate(exports.split_rows(records, headers, extras={}), dialect)


def ingest_csv(
    spark: SparkSession,
    source: str,
    paths: IngestPaths,
    strict_headers: bool = False,
    dialect: Dialect = DEFAULT_DIALECT,
    ledger: str | None = None,
) -> QualityReport:
    """Run ``ingest_records`` on all files under a directory in path order, or on a single file in strict mode."""
    is_strict = strict_headers or HadoopPath.of(spark, source).is_file()
    with scratch_space(spark, "export-lines") as materialize:
        records = read_records(spark, source, keep=materialize)
        return ingest_records(
            records, paths, is_strict, dialect, ledger, list_exports(spark, source)
        )


def ingest_sample(
    spark: SparkSession,
    raw_path: str,
    paths: IngestPaths,
    num_rows: int = DEFAULT_ROWS,
    seed: int = DEFAULT_SEED,
) -> QualityReport:
    """Overwrite ``raw_path`` with sample events as CSV, then ingest them."""
    write_csv(sample_events(spark, num_rows, seed), raw_path)
    return ingest_csv(spark, raw_path, paths)


def print_summary(spark: SparkSession, table: str) -> DataFrame:
    """Print the table's one-row summary as JSON and return it without recomputing it."""
    summary_df = summary(read_serving_rows(spark, table))
    arrow_table = summary_df.toArrow()
    print(json.dumps(arrow_table.to_pylist()[0], indent=2))
    return spark.createDataFrame(arrow_table, summary_df.schema)
