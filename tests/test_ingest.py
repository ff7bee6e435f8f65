"""Tests for ingesting raw rows: published outputs, reports and failure recovery."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path
from random import Random

import pytest

from spendlake.errors import MissingColumns, NoValidEvents
from spendlake.jobs import ingest as ingest_module
from spendlake.jobs.attempts import ingest_with_audit
from spendlake.jobs.backlog import read_backlog_reports, ingest_backlog
from spendlake.jobs.ingest import IngestPaths, RawBatch, ingest, preview_ingest
from spendlake.operators import merge
from spendlake.sources.csv_files import read_csv
from tests.support import make_events_df, snapshot_files, make_raw_df, shuffles, values


def run_ingest(spark, paths, *rows):
    return ingest(RawBatch(make_raw_df(spark, *rows)), paths)


@pytest.mark.parametrize("rows", [[], [{"cost": -1}]])
def test_batch_without_valid_rows_fails_only_if_table_is_missing(spark, paths, rows):
    with pytest.raises(NoValidEvents, match="No valid events to write"):
        run_ingest(spark, paths, *rows)
    assert not Path(paths.table).exists() and not Path(paths.report).exists()
    assert read_csv(spark, paths.quarantine).count() == len(rows)
    run_ingest(spark, paths, {})
    report = run_ingest(spark, paths, *rows)
    assert (report.records_read, report.records_inserted, report.records_written) == (
        len(rows),
        0,
        1,
    )


def test_missing_columns_fail_before_any_write(spark, paths, tmp_path):
    with pytest.raises(MissingColumns):
        ingest(RawBatch(make_raw_df(spark, {}).drop("cost")), paths)
    assert not snapshot_files(tmp_path)


def test_rejects_nested_output_paths():
    with pytest.raises(ValueError, match="must not lie within"):
        IngestPaths(table="lake/events", quarantine="lake/", report="report.json")


def test_quarantine_is_overwritten_with_header_only_when_no_rows_are_rejected(
    spark, paths
):
    run_ingest(spark, paths, {}, {"cost": -1})
    run_ingest(spark, paths, {})
    (lines,) = {
        tuple(file.read_text().splitlines())
        for file in Path(paths.quarantine).glob("*.csv")
    }
    assert len(lines) == 1 and lines[0].endswith(",rejection_reason")


def test_failed_table_write_leaves_table_and_report_unchanged(
    spark, paths, monkeypatch
):
    run_ingest(spark, paths, {"event_id": "a"})
    table_before = snapshot_files(paths.table)
    report_before = Path(paths.report).read_text()
    original_write = ingest_module.write_date_folders

    def write_then_fail(events_df, output_dir):
        original_write(events_df, output_dir)
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(ingest_module, "write_date_folders", write_then_fail)
        run_ingest(spark, paths, {"event_id": "b"})
    assert (snapshot_files(paths.table), Path(paths.report).read_text()) == (
        table_before,
        report_before,
    )
    assert run_ingest(spark, paths, {"event_id": "b"}).records_written == 2


def test_backlog_resumes_from_first_incomplete_batch(spark, paths, tmp_path):
    raw_df = make_raw_df(
        spark,
        {"batch_no": 10, "event_id": "a", "cost": 1},
        {"batch_no": 9, "event_id": "a"},
        {"batch_no": 11},
    )
    runs_dir = str(tmp_path / "runs")
    assert [
        len(ingest_backlog(raw_df, paths.table, runs_dir, limit))
        for limit in (1, None, None)
    ] == [1, 2, 0]
    assert values(
        read_backlog_reports(spark, runs_dir),
        "batch_no",
        "records_inserted",
        "total_cost",
    ) == [
        (9, 1, 20),
        (10, 0, 20),
        (11, 1, 40),
    ]


def fail(*_):
    raise OSError("made-up crash")


def test_backlog_counts_are_correct_after_crash_between_table_and_report_writes(
    spark, paths, tmp_path, monkeypatch
):
    raw_df = make_raw_df(spark, {}, {}, {"batch_no": 2})
    runs_dir = str(tmp_path / "runs")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(ingest_module, "write_report", fail)
        ingest_backlog(raw_df, paths.table, runs_dir)
    ingest_backlog(raw_df, paths.table, runs_dir)
    assert values(
        read_backlog_reports(spark, runs_dir), "records_existing", "records_inserted"
    ) == [(0, 2), (2, 1)]


def test_backlog_stops_at_batch_that_would_leave_table_empty(spark, paths, tmp_path):
    with pytest.raises(NoValidEvents):
        ingest_backlog(
            make_raw_df(spark, {"cost": -1}, {"batch_no": 2}),
            paths.table,
            str(tmp_path / "runs"),
        )
    assert (tmp_path / "runs/quarantine/batch_no=1").exists()
    assert not Path(paths.table).exists() and not (tmp_path / "runs/reports").exists()


def test_audit_records_table_state_after_failed_and_successful_attempts(spark, paths):
    class FailingBatch(RawBatch):
        to_events = fail

    run_ingest(spark, paths, {"event_id": "old", "event_timestamp": "2026-01-01"})
    raw_df = make_raw_df(spark, {}, {})
    attempts_df = ingest_with_audit(
        spark, [FailingBatch(raw_df), RawBatch(raw_df), RawBatch(raw_df)], paths
    )
    assert values(attempts_df, *attempts_df.columns) == [
        (1, "failed", 0, 1, 1, 1, 20),
        (2, "succeeded", 2, 3, 3, 2, 60),
        (3, "succeeded", 0, 3, 3, 2, 60),
    ]


def test_preview_matches_report_even_when_totals_overflow(spark, paths):
    batch = RawBatch(
        make_raw_df(
            spark, *[{"impressions": "1e308", "cost": "1e308"}] * 2, {"event_id": "r1"}
        )
    )
    report = ingest(batch, paths)
    assert (report.total_impressions, report.total_clicks, report.total_cost) == (
        None,
        20,
        None,
    )
    assert (
        replace(
            preview_ingest(batch, make_events_df(spark)),
            generated_at=report.generated_at,
        )
        == report
    )


def treat_batches_as_large(monkeypatch):
    monkeypatch.setattr(ingest_module, "LARGE_BATCH_ROWS", 1)
    monkeypatch.setattr(merge, "LARGE_TABLE_ROWS", 1)


def test_large_batch_shuffles_full_rows_once_and_not_on_rerun(
    spark, paths, monkeypatch
):
    treat_batches_as_large(monkeypatch)
    # Use random hex strings as paths so that shuffle compression cannot shrink them.
    landing_paths = [Random(seed).randbytes(500).hex() for seed in range(500)]
    for expected_inserted, max_shuffle_ratio in ((500, 1.5), (0, 0.2)):
        with shuffles(spark) as shuffle_writes:
            report = run_ingest(
                spark, paths, *({"landing_path": path} for path in landing_paths)
            )
        assert (report.records_after_deduplication, report.records_inserted) == (
            500,
            expected_inserted,
        )
        assert sum(
            shuffle.size for shuffle in shuffle_writes
        ) < max_shuffle_ratio * sum(map(len, landing_paths))
