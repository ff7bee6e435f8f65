"""Test that publishing is atomic and retains the data it replaces."""

from itertools import count

import pytest

from spendlake.sources.location import HadoopPath
from spendlake.sources.publish import (
    METADATA_FOLDER,
    appending,
    recover_interrupted_commits,
    replacing,
    replacing_partitions,
)
from spendlake.sources.result_tables import (
    MAX_LOG_FOLDERS,
    AppendOnlyTable,
    ResultTable,
)
from tests.support import values

EXISTING_FILES = {"day=1/a": "old 1", "day=2/a": "old 2", "day=3/a": "old 3"}
STAGED_FILES = {"day=2/b": "new 2", "day=4/b": "new 4"}


class SimulatedCrash(BaseException):
    """Simulate a killed process, so completed moves are not rolled back."""


def replacing_days(spark, path):
    return replacing_partitions(spark, path, superseded=["day=2", "day=3"])


EXPECTED_FILES_BY_MODE = {
    replacing: STAGED_FILES,
    replacing_days: {"day=1/a": "old 1"} | STAGED_FILES,
    appending: EXISTING_FILES | STAGED_FILES,
}


def read_data_files(folder) -> dict[str, str]:
    return {
        str(file.relative_to(folder)): file.read_text() for file in folder.rglob("[ab]")
    }


def publish_files(write_mode, spark, table_path, files) -> None:
    with write_mode(spark, str(table_path)) as staging_dir:
        for name, text in files.items():
            (staging_dir / name).write_text(text)


def inject_move_failure(
    monkeypatch, failure_index: int, error_type: type[BaseException]
) -> None:
    move_counter = count()
    original_move = HadoopPath.move_to

    def move_or_fail(source, target):
        if next(move_counter) == failure_index:
            raise error_type()
        original_move(source, target)

    monkeypatch.setattr(HadoopPath, "move_to", move_or_fail)


@pytest.mark.parametrize("way", EXPECTED_FILES_BY_MODE)
def test_failure_at_any_move_rolls_back_table(spark, tmp_path, monkeypatch, way):
    table_path = tmp_path / "table"
    publish_files(replacing, spark, table_path, EXISTING_FILES)
    for failure_index in count():
        with monkeypatch.context() as patch:
            inject_move_failure(patch, failure_index, OSError)
            try:
                publish_files(way, spark, table_path, STAGED_FILES)
                break
            except OSError:
                assert read_data_files(table_path) == EXISTING_FILES
    assert (
        failure_index >= 2
        and read_data_files(table_path) == EXPECTED_FILES_BY_MODE[way]
    )
    assert not list((tmp_path / METADATA_FOLDER / "staging").iterdir())
    assert set(EXISTING_FILES.values()) <= set(read_data_files(tmp_path).values())


@pytest.mark.parametrize(
    ("way", "moves"), [(replacing, 4), (replacing_days, 6), (appending, 4)]
)
def test_commit_interrupted_at_any_move_is_recovered(
    spark, tmp_path, monkeypatch, way, moves
):
    for failure_index in range(moves):
        table_path = tmp_path / f"table-{failure_index}"
        publish_files(replacing, spark, table_path, EXISTING_FILES)
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            inject_move_failure(patch, failure_index, SimulatedCrash)
            publish_files(way, spark, table_path, STAGED_FILES)
        recover_interrupted_commits(spark, str(table_path))
        assert read_data_files(table_path) == (
            EXPECTED_FILES_BY_MODE[way] if failure_index else EXISTING_FILES
        )


def test_result_table_recovers_interrupted_commit_only_on_write(
    spark, tmp_path, monkeypatch
):
    table = ResultTable(
        spark, str(tmp_path / "totals"), "amount bigint, day int", "day"
    )
    amounts_df = spark.range(1).selectExpr("1 AS day", "5L AS amount")
    table.add_to_totals(0, amounts_df, [])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_move_failure(patch, 1, SimulatedCrash)
        table.add_to_totals(1, amounts_df, [])
    assert table.read().first().amount == 5
    table.add_to_totals(1, amounts_df, [])
    assert table.read().first().amount == 10


@pytest.mark.parametrize("way", EXPECTED_FILES_BY_MODE)
def test_failed_write_publishes_nothing(spark, tmp_path, way):
    with pytest.raises(RuntimeError), way(
        spark, str(tmp_path / "table")
    ) as staging_dir:
        (staging_dir / "day=1/a").write_text("half")
        raise RuntimeError()
    assert not (tmp_path / "table").exists() and not read_data_files(tmp_path)


@pytest.mark.parametrize("summed_by", [(), ["name"]])
def test_log_compaction_merges_small_partitions_and_skips_large_ones(
    spark, tmp_path, summed_by
):
    log = AppendOnlyTable(
        spark, str(tmp_path / "log"), "name bigint, amount bigint", summed_by
    )
    for batch_id in range(MAX_LOG_FOLDERS + 1):
        batch_df = spark.range(2 if batch_id else 20_000, numPartitions=1)
        log.append_once(
            batch_id, batch_df.selectExpr("xxhash64(id) AS name", "1L AS amount")
        )
    rows_before = values(log.read(), "increment", "name")
    sums_before = log.read().groupBy("name").sum("amount").collect()
    log.compact(before=MAX_LOG_FOLDERS)
    assert {folder.name for folder in tmp_path.glob("log/increment=*")} == {
        f"increment={n}" for n in (0, 15, 16)
    }
    assert sorted(log.read().groupBy("name").sum("amount").collect()) == sorted(
        sums_before
    )
    assert (
        log.read().count() == 20_004
        if summed_by
        else values(log.read(), "increment", "name") == rows_before
    )
