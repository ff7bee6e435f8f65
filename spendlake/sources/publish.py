"""A staged commit protocol for publishing output without losing existing data.

Spark writes to a staging directory. Completed output is marked ready with a single rename and then moved to the
target in parallel. If a move fails, the others are rolled back. If the process crashes after the output is marked
ready, the next writer completes the commit.

This module never deletes published data. Replaced or expired data is moved to ``.spendlake/retired``
next to the output, where it can be restored, or purged by storage lifecycle rules. A run deletes only its
own staging directory. The protocol assumes a single writer per output.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession

from spendlake.sources.location import HadoopPath

METADATA_FOLDER = ".spendlake"

# Each staging directory has one subdirectory, whose name records the commit state.
_WRITING, _CLOSED = "writing", "closed"
_READY_WHOLE = "ready-whole"
_READY_PARTITIONS = "ready-partitions"
_READY_ADDITIONS = "ready-additions"
_SUCCESS_MARKER = "_SUCCESS"

_MAX_CONCURRENT_CALLS = 16

Move = tuple[HadoopPath, HadoopPath]


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[HadoopPath]:
    """Yield a staging path for a file or directory that replaces ``path`` on success."""
    target = HadoopPath.of(spark, path)
    with _staging_folder(target) as run_dir:
        yield run_dir / _WRITING / target.name
        _commit_staged_output(run_dir, _READY_WHOLE, target)


@contextmanager
def replacing_partitions(
    spark: SparkSession, path: str, superseded: Iterable[str] = ()
) -> Iterator[HadoopPath]:
    """Yield a staging path for partitions that overwrite the matching partitions in ``path`` on success.

    Partitions listed in ``superseded`` are dropped even if no replacement is written.
    """
    target = HadoopPath.of(spark, path)
    with _staging_folder(target) as run_dir:
        staging_path = run_dir / _WRITING
        yield staging_path
        staging_path.make_folder()
        for name in set(superseded) - set(staging_path.entries()):
            (staging_path / name).make_folder()
        _commit_staged_output(run_dir, _READY_PARTITIONS, target)


def drop_partitions(
    spark: SparkSession, path: str, partition_names: Iterable[str]
) -> None:
    """Drop the given partitions from ``path``, rolling all of them back on failure."""
    with replacing_partitions(spark, path, superseded=partition_names):
        pass


@contextmanager
def appending(spark: SparkSession, path: str) -> Iterator[HadoopPath]:
    """Yield a staging path for partitions whose files are appended to ``path`` on success.

    Unlike Spark's append mode, a failed write leaves no temporary files in the table directory that a later
    job could accidentally commit.
    """
    target = HadoopPath.of(spark, path)
    with _staging_folder(target) as run_dir:
        is_new = not target.exists()
        staging_path = (
            run_dir / _WRITING / target.name if is_new else run_dir / _WRITING
        )
        yield staging_path
        staging_path.make_folder()
        _commit_staged_output(
            run_dir, _READY_WHOLE if is_new else _READY_ADDITIONS, target
        )


def recover_interrupted_commits(spark: SparkSession, path: str) -> None:
    """Complete any commit left unfinished by a crashed writer.

    The context managers above do this on entry. A writer that reads ``path`` before then must call it explicitly.
    Readers must not call it, as it could interfere with a commit in progress.
    """
    _recover_interrupted_commits(HadoopPath.of(spark, path))


def _recover_interrupted_commits(target: HadoopPath) -> None:
    staging_root = _get_metadata_path(target, "staging")
    for name in staging_root.entries():
        if name.rpartition("@")[0] == target.name:
            for state in _get_ready_states(staging_root / name):
                with _rollback_on_failure() as move_all:
                    _swap_into_target(staging_root / name, state, target, move_all)


def _get_metadata_path(target: HadoopPath, subdir: str) -> HadoopPath:
    return target.parent / METADATA_FOLDER / subdir


def _get_ready_states(run_dir: HadoopPath) -> set[str]:
    return {_READY_WHOLE, _READY_PARTITIONS, _READY_ADDITIONS} & set(run_dir.entries())


@contextmanager
def _staging_folder(target: HadoopPath) -> Iterator[HadoopPath]:
    _recover_interrupted_commits(target)
    run_dir = (
        _get_metadata_path(target, "staging")
        / f"{target.name}@{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex}"
    )
    run_dir.make_folder()
    try:
        yield run_dir
    finally:
        if not _get_ready_states(run_dir):
            run_dir.delete()


def _commit_staged_output(run_dir: HadoopPath, state: str, target: HadoopPath) -> None:
    # Marking the output ready is the first move, so a rollback also prevents recovery from committing it.
    with _rollback_on_failure() as move_all:
        move_all([(run_dir / _WRITING, run_dir / state)])
        _swap_into_target(run_dir, state, target, move_all)


def _swap_into_target(
    run_dir: HadoopPath,
    state: str,
    target: HadoopPath,
    move_all: Callable[[list[Move]], None],
) -> None:
    """Move the remaining contents of the ready directory to the target and mark the run closed."""
    ready_dir = run_dir / state
    destination = target.parent if state == _READY_WHOLE else target
    staged_names = _exclude_success_marker(ready_dir.entries())
    existing_names = [name for name in staged_names if (destination / name).exists()]
    entries_by_name = dict(
        zip(
            staged_names,
            _parallel_map(lambda name: (ready_dir / name).entries(), staged_names),
        )
    )
    # An empty directory is a tombstone for a partition to drop.
    names_to_publish = [
        name
        for name in staged_names
        if entries_by_name[name] or (ready_dir / name).is_file()
    ]
    if state == _READY_ADDITIONS:
        files_to_append = [
            f"{name}/{file}"
            for name in existing_names
            for file in _exclude_success_marker(entries_by_name[name])
        ]
        names_to_publish = (
            sorted(set(names_to_publish) - set(existing_names)) + files_to_append
        )
    else:
        retired_dir = _get_metadata_path(target, "retired") / run_dir.name
        move_all([(destination / name, retired_dir / name) for name in existing_names])
    move_all([(ready_dir / name, destination / name) for name in names_to_publish])
    move_all([(ready_dir, run_dir / _CLOSED)])


def _exclude_success_marker(names: list[str]) -> list[str]:
    return [name for name in names if name != _SUCCESS_MARKER]


@contextmanager
def _rollback_on_failure() -> Iterator[Callable[[list[Move]], None]]:
    """Yield a function that runs independent moves in parallel. Roll back all completed moves if the block raises."""
    completed_moves: list[Move] = []

    def apply_move(move: Move) -> None:
        move[0].move_to(move[1])
        completed_moves.append(move)

    try:
        yield lambda moves: _parallel_map(apply_move, moves)
    except Exception:
        for source, destination in reversed(completed_moves):
            destination.move_to(source)
        raise


def _parallel_map(func: Callable, items: Sequence) -> list:
    """Run I/O-bound file system calls concurrently. No call is still running when this returns or raises."""
    if len(items) < 2:
        return [func(item) for item in items]
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        return list(pool.map(func, items))
