"""Test that streaming jobs keep exactly-once semantics when Spark replays a micro-batch after a crash."""

import os
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col
from spendlake.sources import result_tables
from spendlake.sources.csv_files import read_csv
from spendlake.sources.location import HadoopPath
from spendlake.streaming.export_folder import ExportFolderIngest, watch_folder
from spendlake.streaming.ingest import StreamIngest
from spendlake.streaming.job import StreamJob
from spendlake.streaming.quality import StreamQualityAlerts, StreamRepairTracking
from spendlake.streaming.replay import replay_rows
from spendlake.streaming.sessions import StreamSessions
from spendlake.streaming.totals import StreamSpendMilestones
from tests.support import (
    HEADER,
    make_events_df,
    snapshot_files,
    make_df,
    make_raw_df,
    parse_utc,
    values,
)


def process_increment(job: StreamJob, landing_dir: Path, batch_df) -> None:
    batch_df.write.mode("append").parquet(str(landing_dir))
    job.catch_up(job.spark.readStream.schema(batch_df.schema).parquet(str(landing_dir)))


@pytest.fixture
def crashing_twice(monkeypatch):
    """Crash the second micro-batch midway through publishing, and again just before its checkpoint commit."""
    original_catch_up = StreamJob.catch_up
    original_move = HadoopPath.move_to
    call_counter = count()

    def catch_up_after_crashes(job, stream):
        move_counter = count()
        original_process = job.process

        def move_or_crash(source, target):
            if next(move_counter) == 3:
                raise OSError("made-up crash")
            original_move(source, target)

        def process_and_crash(batch_df, batch_id):
            original_process(batch_df, batch_id)
            raise OSError("made-up crash")

        faults = [
            (HadoopPath, "move_to", move_or_crash),
            (job, "process", process_and_crash),
        ]
        for first_fault in (0, 1) if next(call_counter) == 1 else ():
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made-up crash"
            ):
                for fault in faults[first_fault:]:
                    patch.setattr(*fault)
                original_catch_up(job, stream)
        original_catch_up(job, stream)

    monkeypatch.setattr(StreamJob, "catch_up", catch_up_after_crashes)


def test_quarantine_and_ledger_are_written_exactly_once_after_crashes(
    spark, tmp_path, paths, crashing_twice
):
    raw_df = make_raw_df(spark, *[{}, {"cost": -1}, {"event_id": "again"}] * 3)
    job = StreamIngest(spark, str(tmp_path / "job"), paths.table)
    assert replay_rows(job, raw_df, col("arrival_id")).count() == 4
    assert values(read_csv(spark, job.quarantine), "arrival_id") == [
        ("2",),
        ("5",),
        ("8",),
    ]
    ledger_df = job.ledger.read()
    assert values(ledger_df, "increment", *ledger_df.columns[:3]) == [
        (0, 3, 1, 2),
        (1, 3, 1, 1),
        (2, 3, 1, 1),
    ]


def test_folder_ingest_handles_special_characters_in_names_and_empty_files(
    spark, tmp_path, paths
):
    landing_dir = tmp_path / "landing"
    job = ExportFolderIngest(spark, str(tmp_path / "job"), paths.table)
    landing_dir.mkdir()
    (landing_dir / "empty.csv").touch()
    for names in ([], ["a.csv"], ["[a].csv", "*.csv", "{a}?.csv", "100%20+é#.csv"]):
        for name in names:
            (landing_dir / name).write_text(
                f"{HEADER}\n{name},spring,search,view,NO,100,10,20,2026-03-02\n"
            )
        job.catch_up(watch_folder(spark, str(landing_dir)))
    assert values(job.result(), "records_read", "records_inserted") == [(1, 1)] * 5


def test_late_event_merges_sessions_across_week_boundary(spark, tmp_path):
    job = StreamSessions(spark, str(tmp_path / "job"))
    for timestamps, expected_sessions in (
        (["03-01T23:20", "03-02T00:20"], 2),
        (["03-01T23:50"], 1),
        (["03-02T00:50:00.000001"], 2),
    ):
        process_increment(
            job,
            tmp_path / "landing",
            make_events_df(
                spark, *({"event_timestamp": f"2026-{ts}"} for ts in timestamps)
            ),
        )
        assert job.result().count() == expected_sessions
    assert values(job.result(), "session_start", "session_end", "events")[0] == (
        parse_utc("2026-03-01T23:20"),
        parse_utc("2026-03-02T00:20"),
        3,
    )


def test_late_event_does_not_rewrite_other_week_partitions(spark, tmp_path):
    job = StreamSessions(spark, str(tmp_path / "job"))
    process_increment(
        job,
        tmp_path / "landing",
        make_events_df(spark, {}, {"event_timestamp": "2026-04-01"}),
    )
    files_before = snapshot_files(tmp_path / "job/sessions")
    process_increment(
        job,
        tmp_path / "landing",
        make_events_df(spark, {"event_timestamp": "2000-01-01"}),
    )
    assert (
        files_before.items() < snapshot_files(tmp_path / "job/sessions").items()
        and job.result().count() == 3
    )


def test_repair_window_is_exactly_one_week_and_open_rejections_are_not_rewritten(
    spark, tmp_path
):
    received_at_by_file = {
        1: "2026-04-01T00:00",
        2: "2026-04-08T00:00",
        3: "2026-04-08T00:00:00.000001",
    }
    file_arrivals = [
        (file_id, None, parse_utc(ts)) for file_id, ts in received_at_by_file.items()
    ]
    file_arrivals = make_df(
        spark, file_arrivals, "file_id bigint, feed string, received_at timestamp"
    )
    job = StreamRepairTracking(spark, str(tmp_path / "job"), file_arrivals)
    process_increment(
        job, tmp_path / "landing", make_raw_df(spark, *[{"cost": -1}] * 3)
    )
    files_before = snapshot_files(tmp_path / "job/rejections")
    repairs = [
        {"arrival_id": 10 + i, "event_id": f"r{i}", "file_id": 1 + i} for i in (1, 2)
    ]
    process_increment(job, tmp_path / "landing", make_raw_df(spark, *repairs))
    assert values(job.result(), "event_id", "hours_to_repair") == [
        ("r1", 168),
        ("r2", None),
        ("r3", None),
    ]
    assert files_before.items() < snapshot_files(tmp_path / "job/rejections").items()


def test_log_compaction_preserves_deduplication_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(result_tables, "MAX_LOG_FOLDERS", 2)
    job = StreamSpendMilestones(spark, str(tmp_path / "job"))
    for arrival_id, event_id in enumerate("abac"):
        process_increment(
            job,
            tmp_path / "landing",
            make_raw_df(
                spark, {"arrival_id": arrival_id, "event_id": event_id, "cost": 40}
            ),
        )
    assert values(job.result(), "milestone", "event_id", "running_cost") == [
        (100, "c", 120)
    ]
    assert [
        len(list(tmp_path.glob(f"job/{log}/increment=*")))
        for log in ("accepted", "spend")
    ] == [2, 2]
    assert len(list(tmp_path.glob("job/accepted/_index-*"))) == 1


def test_alert_is_cleared_when_invalid_rate_drops(spark, tmp_path):
    file_arrivals = make_df(
        spark,
        [(1, None, parse_utc("2026-04-13T07:00"))] * 2,
        "file_id bigint, feed string, received_at timestamp",
    )
    job = StreamQualityAlerts(spark, str(tmp_path / "job"), file_arrivals)
    process_increment(
        job, tmp_path / "landing", make_raw_df(spark, *[{"cost": -1}] * 3, *[{}] * 17)
    )
    assert (
        values(job.result(), "feed", "records_read", "invalid_share")
        == [(None, 20, 0.15)] * 4
    )
    process_increment(job, tmp_path / "landing", make_raw_df(spark, *[{}] * 10))
    assert job.result().isEmpty()


def test_milestone_reached_by_rounding_is_emitted_once(spark, tmp_path):
    job = StreamSpendMilestones(spark, str(tmp_path / "job"))
    for i, cost in enumerate([99.996, 0.001, 9_999]):
        process_increment(
            job,
            tmp_path / "landing",
            make_raw_df(spark, {"arrival_id": i, "event_id": i, "cost": cost}),
        )
    assert values(job.result(), "milestone", "arrival_id") == [
        (100, 0),
        (1_000, 2),
        (10_000, 2),
    ]
