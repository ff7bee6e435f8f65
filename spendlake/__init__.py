"""Clean, store and analyse advertising events with Spark.

The top-level API covers the common workflow from CSV exports to reports; see the subpackages for everything else.
"""

from spendlake.errors import (
    BrokenExport,
    DatasetNotReady,
    ForeignTable,
    MissingColumns,
    NoValidEvents,
    ValidationError,
)
from spendlake.jobs.csv_ingest import ingest_csv, validate_csv
from spendlake.jobs.ingest import IngestPaths, RawBatch, ingest
from spendlake.jobs.serving import MetricsService, MetricsSnapshot
from spendlake.operators.metrics import (
    between_dates,
    entity_lookup,
    entity_metrics,
    summary,
)
from spendlake.operators.validation import Dialect, validate
from spendlake.session import build_session
from spendlake.sources.reports import QualityReport
from spendlake.sources.sample_events import sample_events

__all__ = [
    "BrokenExport",
    "DatasetNotReady",
    "Dialect",
    "ForeignTable",
    "IngestPaths",
    "MetricsService",
    "MetricsSnapshot",
    "MissingColumns",
    "NoValidEvents",
    "QualityReport",
    "RawBatch",
    "ValidationError",
    "between_dates",
    "build_session",
    "ingest",
    "ingest_csv",
    "sample_events",
    "summary",
    "validate",
    "validate_csv",
]
