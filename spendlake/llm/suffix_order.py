"""Suffix arrays, longest common prefix (LCP) arrays and longest previous factors for text chunks within one task.

The longest previous factor (LPF) of a suffix is the longest prefix that it shares with a suffix that starts earlier.
Of all earlier suffixes, the best match is the nearest one before or after it in suffix order: the previous or the
next smaller position in the suffix array (Crochemore and Ilie 2008).
"""

from collections.abc import Iterator

import numpy as np

from spendlake.llm.arrays import is_run_start


def iter_suffix_arrays(
    chunks: np.ndarray, groups: np.ndarray, depth: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(column, suffix array, LCP array)`` for each byte matrix column with at least ``depth`` bytes remaining.

    Rows are sorted by group, then by the suffix starting at that column. ``lcp[i]`` is the LCP length of row
    ``order[i]`` and its predecessor, capped at ``depth``, or 0 at a group boundary. Only the rightmost such column
    needs a full sort. Each remaining column is induced from its right neighbour by a stable sort on one byte.
    """
    last_column = chunks.shape[1] - depth
    keys = np.hstack(
        [groups.astype(">u4")[:, None].view(np.uint8), chunks[:, last_column:]]
    )
    order = np.argsort(keys.view(f"S{depth + 4}").ravel(), kind="stable")
    sorted_suffixes = chunks[order, last_column:]
    mismatches = np.ones((len(order), depth + 1), bool)
    mismatches[1:, :depth] = sorted_suffixes[1:] != sorted_suffixes[:-1]
    lcp = np.where(is_run_start(groups[order]), 0, mismatches.argmax(axis=1)).astype(
        np.int32
    )
    yield last_column, order, lcp

    group_keys = groups[order].astype(np.int32) << 8
    columns = chunks[:, :last_column].T.copy()
    for column in reversed(range(last_column)):
        keys = group_keys | columns[column].take(order)
        permutation = np.argsort(keys, kind="stable")
        order = order.take(permutation)
        keys = keys.take(permutation)
        # For adjacent rows with equal keys, the LCP is 1 plus the minimum LCP between their previous ranks.
        range_min_lcp = np.minimum.reduceat(np.append(lcp, lcp[:1]), permutation + 1)[
            :-1
        ]
        lcp = np.zeros_like(lcp)
        lcp[1:] = np.minimum(range_min_lcp + 1, depth) * (keys[1:] == keys[:-1])
        yield column, order, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sorted suffix's LPF length and the index of its earlier match, valid only where the LPF is not 0."""
    left_lcp, left_index = _find_previous_smaller(positions, lcp)
    right_lcp, right_index = _find_previous_smaller(
        positions[::-1], np.roll(lcp[::-1], 1)
    )
    right_lcp = right_lcp[::-1]
    right_index = len(positions) - 1 - right_index[::-1]
    return np.maximum(left_lcp, right_lcp), np.where(
        left_lcp >= right_lcp, left_index, right_index
    )


def _find_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's LCP with the nearest preceding suffix that has a smaller position, and that suffix's index.

    Uses a vectorized backward galloping search, with block sizes that double and then halve. A search stops early
    once its LCP reaches 0, which ``lcp[0] == 0`` guarantees at the start of the array.
    """
    match_lcp = lcp.copy()
    cursor = np.arange(-1, len(positions) - 1)

    def skip_block(
        active: np.ndarray,
        block_size: int,
        min_position: np.ndarray,
        min_lcp: np.ndarray,
    ) -> np.ndarray:
        active = active[match_lcp[active] > 0]
        active = active[min_position[cursor[active]] >= positions[active]]
        match_lcp[active] = np.minimum(match_lcp[active], min_lcp[cursor[active]])
        cursor[active] -= block_size
        return active

    levels, block_size, minima = [], 1, (positions, lcp)
    active = np.flatnonzero(lcp)
    while len(active := skip_block(active, block_size, *minima)):
        levels.append((active, block_size, *minima))
        minima = [
            np.concatenate(
                [mins[:block_size], np.minimum(mins[block_size:], mins[:-block_size])]
            )
            for mins in minima
        ]
        block_size *= 2
    for level in reversed(levels):
        skip_block(*level)
    return match_lcp, cursor
