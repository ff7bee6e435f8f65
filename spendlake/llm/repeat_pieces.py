"""Task-level functions for repeated substring detection: extract segments from texts and compare them.

A *segment* is a run of consecutive windows together with its bytes. Tasks return two kinds of rows under one schema.
A resolved row has no ``content`` and records that its windows occur elsewhere, and whether they occur ``earlier``. An
unresolved row is a segment that still has to be compared with the other segments that share its ``key``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from spendlake.llm.anchors import WindowRuns, iter_window_runs
from spendlake.llm.arrays import (
    counts_to_offsets,
    dense_rank,
    hash_ranges,
    merge_ranges,
    is_run_start,
    find_true_runs,
)
from spendlake.llm.suffix_order import longest_previous_factors, iter_suffix_arrays
from spendlake.llm.texts import TextBuffer, iter_slices

FINDINGS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "start": pa.int32(),
        "windows": pa.int32(),
        "earlier": pa.bool_(),
        "key": pa.int64(),
        "lead": pa.int32(),
        "content": pa.binary(),
    }
)

Batches = Iterator[pa.RecordBatch]


def list_keys(batches: Batches, window: int) -> Batches:
    """Yield the ``key`` of each window run, at most twice per text, which is enough to detect a repeat."""
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            for runs in iter_window_runs(TextBuffer.of(batch["text"][rows]), window):
                order = np.lexsort((runs.key, runs.owner))
                is_first = is_run_start(runs.owner[order], runs.key[order])
                selected = order[is_first | np.roll(is_first, 1)]
                text_hash = batch["text_hash"][rows].take(runs.owner[selected])
                yield pa.record_batch(
                    {"text_hash": text_hash, "key": runs.key[selected]}
                )


def cut_pieces(batches: Batches, window: int) -> Batches:
    """Extract the segments of each text whose key is in its ``keys``, deduplicating nearby segments locally."""
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            docs = batch[rows]
            texts = TextBuffer.of(docs["text"])
            keys = docs["keys"].flatten().to_numpy()
            for runs in iter_window_runs(texts, window):
                is_candidate = np.isin(runs.key, keys)
                if is_candidate.any():
                    yield from _deduplicate_pieces(
                        docs, texts, runs.only(is_candidate), window
                    )


def _deduplicate_pieces(
    docs: pa.RecordBatch, texts: TextBuffer, runs: WindowRuns, window: int
) -> Batches:
    content = _extract_substrings(
        texts.data, texts.bounds[runs.owner] + runs.start, runs.windows + window - 1
    )
    content_id = content.dictionary_encode().indices.to_numpy()
    position = _rank_corpus_positions(docs, runs.owner, runs.start)
    order = np.lexsort((position, content_id))
    originals = order[is_run_start(content_id[order])]
    duplicates = np.flatnonzero(position > position[originals[content_id]])
    for indices, earlier in (
        (duplicates, True),
        (originals[np.unique(content_id[duplicates])], False),
    ):
        resolved = runs.only(indices)
        doc_index, start, end = merge_ranges(
            resolved.owner, resolved.start, resolved.start + resolved.windows
        )
        yield _build_findings_batch(
            docs,
            doc_index,
            start=start,
            windows=end - start,
            earlier=np.full(len(doc_index), earlier),
        )
    yield _build_unresolved_batch(docs, runs.only(originals), content.take(originals))


def compare_pieces(batches: Batches, window: int, cell: int) -> Batches:
    """Find duplicate windows within each group of segments. The input must be sorted by ``group``.

    A ``partial`` group holds only some of its key's segments. Its windows without an earlier occurrence are emitted
    as unresolved segments of at most ``cell`` windows, keyed on all the bytes that those windows share.
    """
    for segments in _rebatch_by_group(batches):
        group = np.cumsum(is_run_start(segments["group"].to_numpy()))
        start, windows, lead = (
            segments[name].to_numpy() for name in ("start", "windows", "lead")
        )
        position = _rank_corpus_positions(
            segments, np.arange(len(segments)), start + lead
        )

        # Align all anchors in one matrix column so that equal windows start in the same column.
        width = (int(lead.max()) // cell + 1) * cell
        left_pad = width - 1 - lead
        matrix = np.zeros((len(segments), width + window - 1), np.uint8)
        matrix[_range_mask(left_pad, windows + window - 1, matrix.shape[1])] = (
            _to_byte_array(segments["content"])
        )
        is_window = _range_mask(left_pad, windows, width)
        is_duplicate, is_source = _mark_duplicate_windows(
            matrix, is_window, group, position, window
        )

        origin = start - left_pad
        for mask, earlier in ((is_duplicate, True), (is_source & ~is_duplicate, False)):
            row, column, count = find_true_runs(mask)
            yield _build_findings_batch(
                segments,
                row,
                start=origin[row] + column,
                windows=count,
                earlier=np.full(len(row), earlier),
            )

        # Duplicate input rows produce identical segments at the same position, so keep only one of each.
        _, distinct = np.unique(
            dense_rank(group, position, start, windows), return_index=True
        )
        partial_rows = distinct[
            segments["partial"].to_numpy(zero_copy_only=False)[distinct]
        ]
        is_unresolved = is_window[partial_rows] & ~is_duplicate[partial_rows]
        if is_unresolved.any():
            yield _split_unresolved_pieces(
                segments.take(partial_rows),
                matrix[partial_rows],
                is_unresolved,
                origin[partial_rows],
                window,
                cell,
            )


def _mark_duplicate_windows(
    matrix: np.ndarray,
    is_window: np.ndarray,
    group: np.ndarray,
    position: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the windows whose longest previous factor spans a full window, and of those factors' sources."""
    by_column = is_window.T.copy()
    is_duplicate = np.zeros_like(by_column)
    is_source = np.zeros_like(by_column)
    candidate_rows = np.flatnonzero(np.bincount(group)[group] > 1)
    if len(candidate_rows):
        for column, order, lcp in iter_suffix_arrays(
            matrix[candidate_rows], group[candidate_rows], window
        ):
            rows = candidate_rows.take(order)
            # Drop rows that have only padding here, since they are not suffixes of any text.
            present = np.flatnonzero(by_column[column].take(rows))
            if len(present) < 2:
                continue
            rows = rows.take(present)
            lcp = np.append(
                0, np.minimum.reduceat(lcp[: present[-1] + 1], present[:-1] + 1)
            )
            factor_length, source = longest_previous_factors(position.take(rows), lcp)
            duplicates = np.flatnonzero(factor_length >= window)
            is_duplicate[column, rows.take(duplicates)] = True
            is_source[column, rows.take(source.take(duplicates))] = True
    return is_duplicate.T, is_source.T


def _split_unresolved_pieces(
    segments: pa.RecordBatch,
    matrix: np.ndarray,
    is_unresolved: np.ndarray,
    origin: np.ndarray,
    window: int,
    cell: int,
) -> pa.RecordBatch:
    """Split unresolved windows along a grid aligned to the anchor. Each cell's last column becomes its new anchor."""
    cell_index, offset, count = find_true_runs(is_unresolved.reshape(-1, cell))
    row, column = np.divmod(cell_index * cell + offset, is_unresolved.shape[1])
    lead = cell - 1 - offset
    flat_index = row * matrix.shape[1] + column
    key = hash_ranges(
        matrix.ravel(), flat_index + lead, flat_index - offset + window
    ).view(np.int64)
    content = _extract_substrings(matrix.ravel(), flat_index, count + window - 1)
    return _build_unresolved_batch(
        segments, WindowRuns(row, origin[row] + column, count, lead, key), content
    )


def _rebatch_by_group(batches: Batches) -> Batches:
    """Rebatch the rows so that no group is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = int(
            np.searchsorted(combined["group"].to_numpy(), combined["group"][-1].as_py())
        )
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def _rank_corpus_positions(
    docs: pa.RecordBatch, rows: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return dense ranks in corpus order: by ``doc_id``, then ``text_hash``, then offset."""
    return dense_rank(
        docs["doc_id"].to_numpy()[rows], docs["text_hash"].to_numpy()[rows], offsets
    )


def _range_mask(starts: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    columns = np.arange(width, dtype=starts.dtype)
    return (columns >= starts[:, None]) & (columns < (starts + lengths)[:, None])


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    min_start = starts.min()
    max_length = lengths.max()
    padded = np.concatenate(
        [data[min_start : (starts + lengths).max()], np.zeros(max_length, np.uint8)]
    )
    content = sliding_window_view(padded, max_length)[starts - min_start][
        np.arange(max_length) < lengths[:, None]
    ]
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(lengths).astype(np.int32)),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _to_byte_array(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), np.uint8)


def _build_unresolved_batch(
    docs: pa.RecordBatch, runs: WindowRuns, content: pa.Array
) -> pa.RecordBatch:
    return _build_findings_batch(
        docs,
        runs.owner,
        start=runs.start,
        windows=runs.windows,
        key=runs.key,
        lead=runs.lead,
        content=content,
    )


def _build_findings_batch(
    docs: pa.RecordBatch, rows: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    columns |= {name: docs[name].take(rows) for name in ("doc_id", "text_hash")}
    return pa.record_batch(
        {name: columns.get(name, pa.nulls(len(rows))) for name in FINDINGS_SCHEMA.names}
    ).cast(FINDINGS_SCHEMA)
