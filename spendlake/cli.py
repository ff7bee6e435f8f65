"""Clean, store and analyse advertising events. Without a command, runs the demo."""

import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from spendlake.errors import DatasetNotReady
from spendlake.functions.text import MISSING_TOKENS
from spendlake.jobs.csv_ingest import (
    ingest_csv,
    ingest_sample,
    print_summary,
    validate_csv,
)
from spendlake.jobs.ingest import IngestPaths
from spendlake.jobs.maintenance import migrate_table, compact, repair_table
from spendlake.jobs.retention import expire_events
from spendlake.jobs.serving import read_serving_rows
from spendlake.operators.metrics import (
    DEFAULT_LOOKUP_LIMIT,
    between_dates,
    entity_lookup,
)
from spendlake.operators.validation import Dialect
from spendlake.plans.catalog import all_plans
from spendlake.session import build_session
from spendlake.sources.csv_files import write_csv
from spendlake.sources.reports import QualityReport
from spendlake.sources.result_tables import save_table
from spendlake.sources.sample_events import DEFAULT_ROWS, DEFAULT_SEED, sample_events
from spendlake.streaming.export_folder import ExportFolderIngest, watch_folder

_OPTIONS = {
    "--input": {
        "default": "data/raw/events.csv",
        "help": "a CSV export, or a folder of them",
    },
    "--table": {
        "default": "data/processed/events",
        "help": "the date-partitioned event table",
    },
    "--quarantine": {
        "default": "data/processed/rejected-events.csv",
        "help": "where rejected rows go",
    },
    "--report": {
        "default": "data/processed/data-quality-report.json",
        "help": "where the quality report goes",
    },
    "--rows": {
        "type": int,
        "default": DEFAULT_ROWS,
        "help": "how many sample events to make",
    },
    "--seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "which sample events to make",
    },
    "--strict-headers": {
        "action": "store_true",
        "help": "fail if any file would be refused",
    },
    "--lenient-timestamps": {
        "action": "store_true",
        "help": "also take dates such as 'April 13, 2026 7:05 AM'",
    },
    "--missing-tokens": {
        "nargs": "*",
        "default": MISSING_TOKENS,
        "help": "the texts that stand for no value",
    },
    "--ledger": {"help": "save each file's status and counts here, as Parquet"},
    "--order": {
        "nargs": "+",
        "default": ["event_timestamp"],
        "help": "the columns that tell which copy came first",
    },
    "--before": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the first UTC date to keep",
    },
    "--source": {"help": "only this channel"},
    "--entity-id": {"help": "only this campaign"},
    "--limit": {
        "type": int,
        "default": DEFAULT_LOOKUP_LIMIT,
        "help": "at most this many rows, 1 to 1000",
    },
    "--dates": {
        "type": date.fromisoformat,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "help": "only these UTC dates",
    },
    "--state": {
        "required": True,
        "help": "folder for the stream's progress, quarantine and ledger",
    },
    "--every": {"help": 'keep running and look this often, such as "1 minute"'},
    "--output": {
        "help": "save the result as Parquet here instead of showing its first rows"
    },
    "plan": {
        "choices": all_plans(),
        "metavar": "plan",
        "help": "a name from the list of plans",
    },
    "data_dir": {"help": "the folder with the input tables"},
}
_OUTPUT_OPTIONS = ("--table", "--quarantine", "--report")
_DIALECT_OPTIONS = ("--lenient-timestamps", "--missing-tokens")
_INGEST_OPTIONS = (
    "--input",
    *_OUTPUT_OPTIONS,
    "--strict-headers",
    *_DIALECT_OPTIONS,
    "--ledger",
)


def _get_ingest_paths(args: Namespace) -> IngestPaths:
    return IngestPaths(args.table, args.quarantine, args.report)


def _dialect(args: Namespace) -> Dialect:
    return Dialect(
        tuple(args.missing_tokens), lenient_timestamps=args.lenient_timestamps
    )


def _ingest_from_options(spark: SparkSession, args: Namespace) -> QualityReport:
    return ingest_csv(
        spark,
        args.input,
        _get_ingest_paths(args),
        args.strict_headers,
        _dialect(args),
        args.ledger,
    )


def _demo(spark: SparkSession, args: Namespace) -> None:
    """Write sample events as CSV, ingest them and print the summary."""
    ingest_sample(spark, args.input, _get_ingest_paths(args), args.rows, args.seed)
    print_summary(spark, args.table)


def _generate(spark: SparkSession, args: Namespace) -> None:
    """Write sample events as CSV."""
    write_csv(sample_events(spark, args.rows, args.seed), args.input)


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Validate CSV exports without modifying any data, failing on the first rule violation."""
    validate_csv(spark, args.input, _dialect(args))


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest CSV exports and print the quality report."""
    print(_ingest_from_options(spark, args).to_json())


def _load(spark: SparkSession, args: Namespace) -> None:
    """Ingest CSV exports and print the summary of the resulting table."""
    _ingest_from_options(spark, args)
    print_summary(spark, args.table)


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Ingest the exports added to a folder since the last run."""
    job = ExportFolderIngest(spark, args.state, args.table, dialect=_dialect(args))
    job.start(watch_folder(spark, args.input), args.every).awaitTermination()


def _summary(spark: SparkSession, args: Namespace) -> None:
    """Print the table's summary as JSON."""
    print_summary(spark, args.table)


def _entities(spark: SparkSession, args: Namespace) -> None:
    """Print the top campaigns and channels by spend as JSON."""
    events = read_serving_rows(spark, args.table)
    if args.dates:
        events = between_dates(events, *args.dates)
    top_entities = entity_lookup(
        events, source=args.source, entity_id=args.entity_id, limit=args.limit
    )
    print(json.dumps([row.asDict() for row in top_entities.collect()], indent=2))


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Migrate an event table written by pandas or another tool so that ingest can append to it."""
    migrate_table(spark, args.table)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the table's small files."""
    compact(spark, args.table).groupBy().sum("files_before", "files_after").show()


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Quarantine the table's invalid rows, deduplicate by ID, and recompute dates, rates and stored totals."""
    repair_table(spark, args.table, args.quarantine, args.order)


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Remove date partitions before the retention cutoff."""
    expire_events(spark, args.table, args.before)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in plan on a folder of tables."""
    result = all_plans()[args.plan](spark, args.data_dir)
    if args.output:
        save_table(result, args.output)
    else:
        result.show()


_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], None], tuple[str, ...]]
] = {
    "demo": (_demo, ("--input", *_OUTPUT_OPTIONS, "--rows", "--seed")),
    "generate": (_generate, ("--input", "--rows", "--seed")),
    "validate": (_validate, ("--input", *_DIALECT_OPTIONS)),
    "ingest": (_ingest, _INGEST_OPTIONS),
    "load": (_load, _INGEST_OPTIONS),
    "watch": (_watch, ("--input", "--table", "--state", "--every", *_DIALECT_OPTIONS)),
    "summary": (_summary, ("--table",)),
    "entities": (
        _entities,
        ("--table", "--source", "--entity-id", "--limit", "--dates"),
    ),
    "adopt": (_adopt, ("--table",)),
    "compact": (_compact, ("--table",)),
    "repair": (_repair, ("--table", "--quarantine", "--order")),
    "expire": (_expire, ("--table", "--before")),
    "run": (_run, ("plan", "data_dir", "--output")),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="spendlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("plans", help="List the ready-made plans.")
    for name, (handler, option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in option_names:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. On invalid input or missing data, print the error and return exit code 1."""
    raw_args = sys.argv[1:] if argv is None else argv
    args = _build_parser().parse_args(raw_args or ["demo"])
    if args.command == "plans":
        print(
            "\n".join(f"{name}: {plan.__doc__}" for name, plan in all_plans().items())
        )
        return 0
    try:
        args.handler(SparkSession.getActiveSession() or build_session(), args)
    except (ValueError, DatasetNotReady, AnalysisException) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
