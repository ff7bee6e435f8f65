"""NumPy building blocks for work inside a task: hashes, ragged arrays and ranges."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of several consecutive groups starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_range(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes, each member's group and its place in that group."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - counts_to_offsets(counts)[group]


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first or differs from the row before."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return differs


def dense_rank(*columns: np.ndarray) -> np.ndarray:
    """Each row's rank from 0 in the order of the columns; equal rows share one."""
    order = np.lexsort(columns[::-1])
    rank = np.empty(len(order), np.int32)
    rank[order] = np.cumsum(is_run_start(*(column[order] for column in columns))) - 1
    return rank


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each range, read eight at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_from = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        (eight_from[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long = np.flatnonzero(lengths > 8)
    further_reads = (lengths[long] - 1) // 8
    owner, place = ragged_range(further_reads)
    at = starts[long][owner] + 8 * (place + 1)
    further = eight_from[at] & _LOW_BYTE_MASKS[np.minimum(ends[long][owner] - at, 8)]
    hashes[long] += np.add.reduceat(
        mix64(further ^ mix64(place.astype(np.uint64) + 1)),
        counts_to_offsets(further_reads)[:-1],
    )
    return hashes


def merge_ranges(
    owner: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join each owner's ranges where they overlap or touch. The result is ordered by owner and start."""
    shift = owner.astype(np.int64) << 32
    opens = np.sort(shift + starts)
    closes = np.sort(shift + ends)
    after_gap = np.ones(len(opens), bool)
    after_gap[1:] = opens[1:] > closes[:-1]
    opens = opens[after_gap]
    closes = closes[np.roll(after_gap, -1)]
    return opens >> 32, opens & 0xFFFFFFFF, closes & 0xFFFFFFFF


def find_true_runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, first column and length of every unbroken run of marks in a matrix."""
    row, column = np.nonzero(np.diff(marks, axis=1, prepend=False, append=False))
    return row[::2], column[::2], column[1::2] - column[::2]


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow column of lists."""
    rows, columns = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * columns, matrix.ravel()
    )
