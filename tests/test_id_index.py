"""Tests that the index finds existing IDs, regardless of age, without a full scan."""

from itertools import count

import pytest

from spendlake.jobs.accepted_events import accept_new_events
from spendlake.sources import id_index, result_tables
from spendlake.sources.id_index import IdIndex
from spendlake.sources.location import HadoopPath
from tests.support import make_events_df, snapshot_files, make_df, make_raw_df, values


class SimulatedCrash(BaseException):
    """Simulates a process crash with no opportunity to roll back."""


def ids(spark, *event_ids):
    return make_df(spark, [(event_id,) for event_id in event_ids], "event_id string")


def collect_accepted_ids(
    spark, journal_dir, increment, event_ids, stored_df=None
) -> str:
    raw_df = make_raw_df(spark, *({"event_id": event_id} for event_id in event_ids))
    return "".join(
        event_id
        for (event_id,) in values(
            accept_new_events(raw_df, increment, str(journal_dir), stored_df),
            "event_id",
        )
    )


def test_lookup_reads_only_buckets_of_existing_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(id_index, "IDS_PER_BUCKET", 100)
    index = IdIndex.write(
        ids(spark, *map(str, range(2_000))),
        HadoopPath.of(spark, str(tmp_path / "index")),
    )
    assert index.ids().count() == 2_000 and len(index.ids().inputFiles()) == 20

    candidates_df = index.candidates(ids(spark, "7", "7", "1999", "new", None))
    assert {("7",), ("1999",)} <= set(values(candidates_df, "event_id")) and len(
        candidates_df.inputFiles()
    ) <= 2
    assert index.candidates(ids(spark, "new", "007", " 7")).inputFiles() == []


def test_empty_index_returns_no_candidates(spark, tmp_path):
    index = IdIndex.write(ids(spark), HadoopPath.of(spark, str(tmp_path / "index")))
    assert index.ids().isEmpty() and index.candidates(ids(spark, "a")).isEmpty()


def test_compaction_preserves_ids_and_stored_ids_are_indexed_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(id_index, "IDS_PER_BUCKET", 1)
    monkeypatch.setattr(result_tables, "MAX_LOG_FOLDERS", 2)
    journal_dir = tmp_path / "journal"
    stored_df = make_events_df(spark, {"event_id": "s"})
    assert collect_accepted_ids(spark, journal_dir, 0, "as", stored_df) == "a"
    initial_snapshot = snapshot_files(journal_dir / "_stored")
    # Increment 2 arrives out of order, after the adjacent increments have been indexed.
    for increment, event_ids, expected_new_ids in (
        (1, "ab", "b"),
        (3, "bc", "c"),
        (4, "d", "d"),
        (5, "ae", "e"),
        (2, "cef", "f"),
    ):
        assert (
            collect_accepted_ids(spark, journal_dir, increment, event_ids, stored_df)
            == expected_new_ids
        )
    assert collect_accepted_ids(spark, journal_dir, 6, "abcdefgs", stored_df) == "g"
    assert (
        snapshot_files(journal_dir / "_stored") == initial_snapshot
        and len(list(journal_dir.glob("_index-*"))) < 3
    )


@pytest.mark.parametrize("fatal_move", range(5))
def test_crash_during_indexing_loses_no_ids(spark, tmp_path, monkeypatch, fatal_move):
    monkeypatch.setattr(result_tables, "MAX_LOG_FOLDERS", 2)
    journal_dir = tmp_path / "journal"
    original_move = HadoopPath.move_to
    move_counter = count()
    assert [
        collect_accepted_ids(spark, journal_dir, *increment)
        for increment in enumerate("ab")
    ] == ["a", "b"]

    def move_or_crash(source, target):
        if next(move_counter) >= fatal_move:
            raise SimulatedCrash
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(HadoopPath, "move_to", move_or_crash)
        collect_accepted_ids(spark, journal_dir, 2, "abc")
    assert collect_accepted_ids(spark, journal_dir, 2, "abc") == "c"
