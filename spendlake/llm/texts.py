"""Flat byte buffers of text for vectorized word splitting and shingling."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.types import DataType

from spendlake.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    hash_ranges,
    mix64,
    ragged_range,
)

SHINGLE_WORDS = 5

_SLICE_BYTES = 1 << 20
_SLICE_ROWS = 1024


@dataclass(frozen=True)
class WordRanges:
    """Byte ranges of the words in a batch of texts. Text ``i`` spans words ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class TextBuffer:
    """Concatenated, newline-terminated texts. Text ``i`` starts at byte offset ``bounds[i]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        texts = _to_bytes(column)
        data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        return cls(
            data,
            counts_to_offsets(np.array([len(text) + 1 for text in texts], np.int64)),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self) -> WordRanges:
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return WordRanges(starts, ends, np.searchsorted(starts, self.bounds))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each ``width``-word shingle. Shorter or empty texts yield one shingle."""
        words = self.words()
        word_counts = np.diff(words.bounds)
        # Zero-pad each text so that a short text's shingle cannot include words from the next text.
        padded_hashes = np.zeros(len(words.starts) + width * len(self), np.uint64)
        word_positions = np.arange(len(words.starts)) + np.repeat(
            np.arange(len(self)) * width, word_counts
        )
        padded_hashes[word_positions] = hash_ranges(self.data, words.starts, words.ends)
        shingle_hashes = padded_hashes.copy()
        for shift in range(1, width):
            shingle_hashes *= GOLDEN_GAMMA
            shingle_hashes[:-shift] += padded_hashes[shift:]
        text_indices, offsets = ragged_range(np.maximum(word_counts - width + 1, 1))
        return text_indices, mix64(
            shingle_hashes[words.bounds[text_indices] + text_indices * width + offsets]
            + 1
        )


def _to_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


def decode_texts(column: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode texts to Python strings, substituting the replacement character for invalid UTF-8."""
    return [text.decode(errors="replace") for text in _to_bytes(column)]


def iter_slices(column: pa.Array) -> Iterator[slice]:
    """Yield slices of a batch, limited by byte size and row count. Individual texts are never split."""
    offsets = counts_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())
    start = 0
    while start < len(column):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + _SLICE_BYTES, side="right"))
            - 1
        )
        end = min(max(byte_limit_end, start + 1), start + _SLICE_ROWS)
        yield slice(start, end)
        start = end


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    result_type: DataType | str,
    text: Column | str,
) -> Column:
    """Apply ``func`` to slices of a text column in an Arrow UDF, producing one value per text."""

    def apply_in_slices(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(column[row_slice]) for row_slice in iter_slices(column)]
        )

    # Marked nondeterministic only to stop the optimizer from inlining the UDF into filters and evaluating it twice.
    return arrow_udf(apply_in_slices, result_type).asNondeterministic()(
        text_or_empty(text)
    )


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))
