"""Word vectors by random indexing (Kanerva et al. 2000; Sahlgren 2005), pooled per document.

Every term has a sparse random index vector, and its context vector is the sum of its neighbours' index vectors
over the whole corpus. Each word maps to two terms: its spelling and its word shape (length, and first and last
character class), which generalizes to out-of-vocabulary words. Terms are hashed into a fixed number of buckets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm.arrays import hash_ranges, mix64
from spendlake.llm.texts import TextBuffer, iter_slices, text_or_empty

_SPELLING_BUCKETS = 1 << 14
_SHAPE_BUCKETS = 1 << 10
_NUM_TERMS = _SPELLING_BUCKETS + _SHAPE_BUCKETS
_DIMENSIONS = 32
_LONG_WORD_LENGTH = 12
_WORDS_PER_BATCH = 4096

POOLED_FEATURES = 3 * 2 * _DIMENSIONS + 1

_CHARACTER_CLASS = np.arange(256, dtype=np.uint64)
for _first, _last in ("09", "AZ", "az", "\x80\xff"):
    _CHARACTER_CLASS[ord(_first) : ord(_last) + 1] = ord(_first)


@dataclass(frozen=True)
class WordVectors:
    """Embedding table in which each term's vector is the sum of its L2-normalized index and context vectors."""

    table: np.ndarray

    @classmethod
    def learn(cls, docs: DataFrame) -> Self:
        """Fit vectors from word co-occurrences across the corpus. Each task emits one table of partial sums."""
        columns = [f"d{dimension}" for dimension in range(_DIMENSIONS)]

        def sum_context_vectors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((_NUM_TERMS, _DIMENSIONS), np.int64)
            index_positions = _index_vector_positions()
            for batch in batches:
                for row_slice in iter_slices(batch[0]):
                    _accumulate_context_vectors(
                        sums, index_positions, TextBuffer.of(batch[0][row_slice])
                    )
            nonzero_terms = np.flatnonzero(sums.any(axis=1))
            yield pa.record_batch(
                [nonzero_terms, *sums[nonzero_terms].T], ["term", *columns]
            )

        schema = ", ".join(f"{name} bigint" for name in ["term", *columns])
        partial_sums = docs.select(text_or_empty().alias("text")).mapInArrow(
            sum_context_vectors, schema
        )
        totals = (
            partial_sums.groupBy("term")
            .agg(*(F.sum(name).alias(name) for name in columns))
            .toArrow()
        )
        table = np.zeros((_NUM_TERMS, _DIMENSIONS))
        table[totals["term"].to_numpy()] = np.column_stack(
            [totals[name].to_numpy() for name in columns]
        )
        table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)
        for sign, positions in _index_vector_positions().items():
            table[np.arange(_NUM_TERMS), positions] += sign * 0.5**0.5
        return cls(table.astype(np.float32))

    def pool(self, texts: TextBuffer) -> np.ndarray:
        """Return each text's word vector mean, standard deviation and adjacent-word variation, plus log word count."""
        terms, bounds = _extract_terms(texts)
        moments = np.zeros((3, len(texts), 2 * _DIMENSIONS))
        for text_index, (text_start, text_end) in enumerate(pairwise(bounds.tolist())):
            for start in range(text_start, text_end, _WORDS_PER_BATCH):
                with_lookahead = self.table.take(
                    terms[start : min(start + _WORDS_PER_BATCH + 1, text_end)], axis=0
                )
                with_lookahead = with_lookahead.reshape(len(with_lookahead), -1)
                batch_vectors = with_lookahead[:_WORDS_PER_BATCH]
                moments[0, text_index] += batch_vectors.sum(axis=0)
                moments[1, text_index] += np.einsum(
                    "wd,wd->d", batch_vectors, batch_vectors
                )
                moments[2, text_index] += np.einsum(
                    "wd,wd->d", with_lookahead[1:], with_lookahead[:-1]
                )
        word_counts = np.diff(bounds)[:, None]
        mean, mean_square, mean_lag_product = moments / np.maximum(word_counts, 1)
        variation = np.hstack([mean_square - mean**2, mean_square - mean_lag_product])
        return np.hstack(
            [mean, np.sqrt(np.maximum(variation, 0)), np.log1p(word_counts)]
        ).astype(np.float32)


def _index_vector_positions() -> dict[int, np.ndarray]:
    """Return the positions of the +1 and -1 entries in each term's index vector, keyed by sign."""
    hashes = mix64(np.arange(1, _NUM_TERMS + 1, dtype=np.uint64))
    positive = hashes % _DIMENSIONS
    negative = (positive + 1 + (hashes >> 32) % (_DIMENSIONS - 1)) % _DIMENSIONS
    return {1: positive.astype(np.uint8), -1: negative.astype(np.uint8)}


def _extract_terms(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return the spelling and shape term IDs of each word, and the word offsets of each text."""
    words = texts.words()
    word_shape = np.minimum(words.ends - words.starts, _LONG_WORD_LENGTH).astype(
        np.uint64
    )
    for byte_offsets in (words.starts, words.ends - 1):
        word_shape = word_shape << 8 | _CHARACTER_CLASS[texts.data[byte_offsets]]
    spelling = hash_ranges(texts.data, words.starts, words.ends)
    terms = np.column_stack(
        [
            spelling & (_SPELLING_BUCKETS - 1),
            _SPELLING_BUCKETS + (mix64(word_shape) & (_SHAPE_BUCKETS - 1)),
        ]
    )
    return terms.view(np.int64), words.bounds


def _accumulate_context_vectors(
    sums: np.ndarray, index_positions: dict[int, np.ndarray], texts: TextBuffer
) -> None:
    terms, bounds = _extract_terms(texts)
    has_previous_word = np.ones(len(terms) + 1, bool)
    has_previous_word[bounds] = False
    right_indices = np.flatnonzero(has_previous_word)
    left = terms.take(right_indices - 1, axis=0).ravel()
    right = terms.take(right_indices, axis=0).ravel()
    for term, neighbour in ((left, right), (right, left)):
        row_start = term * _DIMENSIONS
        for sign, positions in index_positions.items():
            np.add.at(sums.reshape(-1), row_start + positions[neighbour], sign)
