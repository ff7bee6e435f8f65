"""Minimizers (Roberts et al. 2004) for routing identical substrings to the same task without enumerating suffixes.

A *window* is a fixed-length substring of one text. Its *anchor* is the position of its minimizer, the n-gram with
the smallest hash. Identical windows have the same minimizer at the same offset, and adjacent windows usually share
an anchor, so a text splits into a small number of *runs* of windows with one anchor each.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from spendlake.llm.arrays import hash_ranges, is_run_start
from spendlake.llm.texts import TextBuffer

MAX_WINDOW = 2048

# Positions within a chunk fit in the low 16 bits of a 32-bit word; the high 16 bits hold the hash.
_CHUNK_BYTES = 1 << 16
_HASH_MULTIPLIER = 0x9E3779B1
_WINDOW_RUNS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class WindowRuns:
    """Runs of ``windows`` consecutive windows starting at byte offset ``start`` in the text at index ``owner``.

    Each run's anchor is ``lead`` bytes after ``start``, and ``key`` is the hash of the n-gram at that position.
    """

    owner: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    key: np.ndarray

    def only(self, rows: np.ndarray) -> Self:
        return type(self)(
            self.owner[rows],
            self.start[rows],
            self.windows[rows],
            self.lead[rows],
            self.key[rows],
        )


def iter_window_runs(texts: TextBuffer, window: int) -> Iterator[WindowRuns]:
    """Yield bounded batches of runs that together cover every window of the texts exactly once."""
    ngram_size = 1 << (max(window // 3, 1).bit_length() - 1)
    num_windows = len(texts.data) - window + 1
    step = _CHUNK_BYTES - window
    run_starts, anchors = [], []
    for start in range(0, num_windows, step):
        end = min(start + step, num_windows)
        chunk_anchors = _find_anchor_positions(
            texts.data[start : end + window - 1], ngram_size, window
        )
        run_offsets = np.flatnonzero(is_run_start(chunk_anchors))
        run_starts.append(start + run_offsets)
        anchors.append(start + chunk_anchors[run_offsets].astype(np.int64))
        if end == num_windows or sum(map(len, run_starts)) >= _WINDOW_RUNS_PER_BATCH:
            yield _clip_to_text_bounds(
                texts,
                np.concatenate(run_starts),
                np.concatenate(anchors),
                end,
                ngram_size,
                window,
            )
            run_starts, anchors = [], []


def _find_anchor_positions(
    chunk: np.ndarray, ngram_size: int, window: int
) -> np.ndarray:
    """Return the position of the leftmost minimizer of ``ngram_size`` bytes for each window in a chunk."""
    hashes = (chunk.astype(np.uint32) + 1) * _HASH_MULTIPLIER
    span = 1
    while span < ngram_size:
        left = hashes[:-span]
        hashes = ((left ^ (left >> 15)) + hashes[span:]) * _HASH_MULTIPLIER
        span = span * 2
    minima = hashes & 0xFFFF0000 | np.arange(len(hashes), dtype=np.uint32)
    span = 1
    while span < window - ngram_size + 1:
        shift = min(span, window - ngram_size + 1 - span)
        minima = np.minimum(minima[:-shift], minima[shift:])
        span = span + shift
    return minima & 0xFFFF


def _clip_to_text_bounds(
    texts: TextBuffer,
    run_starts: np.ndarray,
    anchors: np.ndarray,
    end: int,
    ngram_size: int,
    window: int,
) -> WindowRuns:
    """Split runs at text boundaries and drop windows that cross a boundary."""
    boundaries = np.concatenate([texts.bounds, texts.bounds - window])
    starts = np.sort(
        np.concatenate(
            [run_starts, boundaries[(boundaries > run_starts[0]) & (boundaries < end)]]
        )
    )
    counts = np.diff(starts, append=end)
    text_ids = np.searchsorted(texts.bounds, starts, side="right") - 1
    in_bounds = (counts > 0) & (starts + window < texts.bounds[text_ids + 1])
    starts = starts[in_bounds]
    counts = counts[in_bounds]
    text_ids = text_ids[in_bounds]
    run_anchors = anchors[np.searchsorted(run_starts, starts, side="right") - 1]
    keys = hash_ranges(
        texts.data[run_starts[0] : end + window],
        run_anchors - run_starts[0],
        run_anchors - run_starts[0] + ngram_size,
    )
    return WindowRuns(
        text_ids,
        starts - texts.bounds[text_ids],
        counts,
        run_anchors - starts,
        keys.view(np.int64),
    )
