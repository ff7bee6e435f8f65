"""Run one corpus operator over the documents of a data folder."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from spendlake.llm import queries
from spendlake.session import build_session
from spendlake.sources.result_tables import save_table

REPORTS = {
    "rules": queries.rule_verdicts,
    "score": queries.quality_scores,
    "duplicates": queries.duplicate_classes,
    "repeats": queries.repeated_passages,
    "pii": queries.personal_data_findings,
    "secrets": queries.secret_findings,
    "mix": queries.temperature_mix,
    "pack": queries.packed_sequences,
    "shard": queries.shard_assignments,
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m spendlake.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="report", required=True)
    for name, report_fn in REPORTS.items():
        subparser = subparsers.add_parser(
            name, help=report_fn.__doc__, description=report_fn.__doc__
        )
        subparser.add_argument(
            "data_dir",
            help="the folder with documents.parquet and, to score, labels.parquet",
        )
        subparser.add_argument(
            "--output",
            help="save the result as Parquet here instead of showing its first rows",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the requested report and show or save the result."""
    args = _build_parser().parse_args(argv)
    result_df = REPORTS[args.report](spark or build_session(), args.data_dir)
    if args.output:
        save_table(result_df, args.output)
    else:
        result_df.show()
