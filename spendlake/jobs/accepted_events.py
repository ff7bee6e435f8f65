"""Journal of the events already included in incremental aggregates, used to prevent double counting.

Recent increments are stored as full rows. For older increments and the stored events, only the IDs are retained, in a
few indexes, so that a new increment does not have to scan the full history.
"""

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame

from spendlake.operators.merge import (
    keep_first,
    prefilter_stored_events,
    filter_new_events,
)
from spendlake.operators.validation import valid_rows
from spendlake.schema import METRICS, PLACEMENT_KEYS
from spendlake.sources.id_index import IdIndex
from spendlake.sources.location import HadoopPath
from spendlake.sources.publish import replacing_partitions
from spendlake.sources.result_tables import (
    AppendOnlyTable,
    select_compaction_candidates,
)

_SCHEMA = """
    event_id string, arrival_id bigint, entity_id string, source string,
    impressions double, clicks double, cost double, event_timestamp timestamp
"""

# The leading underscore makes Spark skip index directories when reading the journal's rows.
_INDEX_PREFIX = "_index-"


def accept_new_events(
    raw: DataFrame, increment: int, journal_path: str, stored: DataFrame | None = None
) -> DataFrame:
    """Return the first valid record for each ID that is neither in ``stored`` nor accepted in another increment.

    The result is persisted before use, so replaying an increment returns the same events. IDs are retained
    indefinitely, in a table rather than in streaming state, because duplicates can arrive arbitrarily late.
    ``stored`` is read only the first time.
    """
    journal = AppendOnlyTable(raw.sparkSession, journal_path, _SCHEMA)
    _compact_old_increments(journal, before=increment)
    indexes = _list_indexes(journal) + (
        [] if stored is None else [_get_stored_index(journal, stored)]
    )
    seen_ids = reduce(
        DataFrame.union,
        (index.candidates(raw) for index in indexes),
        journal.read().select("event_id"),
    )
    valid_df = valid_rows(raw).select(
        "event_id", "arrival_id", *PLACEMENT_KEYS, *METRICS, "event_timestamp"
    )
    return journal.append_once(
        increment,
        filter_new_events(keep_first(valid_df), prefilter_stored_events(seen_ids, raw)),
    )


def _list_indexes(journal: AppendOnlyTable) -> list[IdIndex]:
    root = HadoopPath.of(journal.spark, journal.path)
    return [
        IdIndex(journal.spark, root / name)
        for name in root.entries()
        if name.startswith(_INDEX_PREFIX)
    ]


def _get_stored_index(journal: AppendOnlyTable, stored: DataFrame) -> IdIndex:
    index_dir = HadoopPath.of(journal.spark, journal.path) / "_stored"
    if not index_dir.exists():
        with replacing_partitions(journal.spark, journal.path) as staging_dir:
            IdIndex.write(stored, staging_dir / index_dir.name)
    return IdIndex(journal.spark, index_dir)


def _compact_old_increments(journal: AppendOnlyTable, before: int) -> None:
    """Once enough completed increments accumulate, compact them and the smaller indexes into one index in one commit."""
    if not (increment_dirs := journal.piled_up(before)):
        return
    candidates = select_compaction_candidates(
        [*increment_dirs, *(index.folder for index in _list_indexes(journal))]
    )
    index_dirs = [path for path in candidates if path.name.startswith(_INDEX_PREFIX)]
    recent_ids = journal.spark.read.schema("event_id string").parquet(
        *map(str, increment_dirs)
    )
    ids = reduce(
        DataFrame.union,
        (IdIndex(journal.spark, path).ids() for path in index_dirs),
        recent_ids,
    )
    with replacing_partitions(
        journal.spark, journal.path, [path.name for path in increment_dirs + index_dirs]
    ) as staging_dir:
        IdIndex.write(ids, staging_dir / f"{_INDEX_PREFIX}{uuid4().hex}")
