"""Tag spans of words with a conditional random field (CRF) over word shapes.

Each line is a sequence. A word's features are its shape (``Anna`` is ``Aa``, ``555-0142`` is ``999-9999``), its
spelling if frequent in the training data, and its trailing punctuation, plus the same attributes of its neighbours.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from spendlake.llm.arrays import (
    counts_to_offsets,
    hash_ranges,
    ragged_range,
    is_run_start,
)
from spendlake.llm.crf import OUTSIDE_LABEL, LinearChainCRF
from spendlake.llm.spans import Span
from spendlake.llm.texts import TextBuffer, text_or_empty

# Relative token positions used as features for each attribute: shape, spelling and trailing punctuation.
_CONTEXT_OFFSETS = ((-2, -1, 0, 1, 2), (-2, -1, 0, 1, 2), (-1, 0))
_CONTEXT_RADIUS = 2
_LINE_EDGE, _UNKNOWN, _FIRST_KNOWN = range(3)
_MIN_OCCURRENCES = 5

# Long lines are decoded in windows, with enough overlap that spans do not depend on the window boundaries.
_WINDOW_WORDS, _OVERLAP_WORDS = 192, 32
_WORDS_PER_BATCH = 1 << 16

_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))


def _character_shape(character: str) -> str:
    if character.isalpha():
        return "A" if character.isupper() else "a"
    return "9" if character.isdigit() else character if character.isascii() else "~"


_SHAPES = np.frombuffer(
    "".join(map(_character_shape, map(chr, range(1 << 16)))).encode(), np.uint8
)
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@dataclass(frozen=True)
class _Tokens:
    """Tokens of a batch of texts, excluding trailing punctuation. Offsets are in code points from the batch start."""

    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    line: np.ndarray
    attributes: tuple[np.ndarray, ...]

    @classmethod
    def of(cls, texts: Sequence[str]) -> Self:
        code_points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        text_starts = counts_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        char_classes = _SHAPES.take(code_points, mode="clip")
        words = TextBuffer(char_classes, text_starts).words()
        has_trailing_punct = _IS_PUNCTUATION[char_classes[words.ends - 1]] & (
            words.ends - words.starts > 1
        )
        ends = words.ends - has_trailing_punct

        is_letter = (char_classes == ord("a")) | (char_classes == ord("A"))
        shapes = TextBuffer(
            char_classes.compress(is_run_start(char_classes) | ~is_letter), text_starts
        )
        shape_words = shapes.words()
        attributes = (
            hash_ranges(
                shapes.data, shape_words.starts, shape_words.ends - has_trailing_punct
            ),
            hash_ranges(_LOWER_CASE.take(code_points, mode="clip"), words.starts, ends),
            char_classes[words.ends - 1] * has_trailing_punct,
        )
        is_line_start = np.zeros(len(ends) + 1, bool)
        is_line_start[
            np.searchsorted(words.starts, np.flatnonzero(char_classes == ord("\n")))
        ] = True
        is_line_start[0] = False
        return cls(
            text_starts, words.starts, ends, np.cumsum(is_line_start[:-1]), attributes
        )

    def features(
        self, vocabularies: Sequence[np.ndarray]
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps token indices to feature IDs, with one row per feature template."""
        positions = np.arange(len(self.line)) + _CONTEXT_RADIUS * self.line
        templates, first_id = [], 0
        for values, vocabulary, offsets in zip(
            self.attributes, vocabularies, _CONTEXT_OFFSETS
        ):
            index = (
                pc.index_in(values, pa.array(vocabulary))
                .fill_null(_UNKNOWN - _FIRST_KNOWN)
                .to_numpy()
            )
            padded = np.full(
                positions.max(initial=0) + 2 * _CONTEXT_RADIUS + 1, _LINE_EDGE
            )
            padded[positions + _CONTEXT_RADIUS] = index + _FIRST_KNOWN
            for offset in offsets:
                templates.append((padded[_CONTEXT_RADIUS + offset :], first_id))
                first_id += len(vocabulary) + _FIRST_KNOWN

        def get_feature_ids(token_indices: np.ndarray) -> np.ndarray:
            token_positions = positions.take(token_indices)
            return np.stack(
                [
                    shifted.take(token_positions) + base_id
                    for shifted, base_id in templates
                ]
            )

        return get_feature_ids


@dataclass(frozen=True)
class SpanTagger:
    """A CRF tagger with BIO labels: label 2k + 1 begins a span of ``kinds[k]``, and label 2k + 2 continues it."""

    kinds: tuple[str, ...]
    _known: tuple[np.ndarray, ...]
    _chain: LinearChainCRF

    @classmethod
    def fit(cls, labelled_df: DataFrame, max_training_rows: int = 20_000) -> Self:
        """Train on at most ``max_training_rows`` short rows of ``text`` and its ``spans`` (kind, start, end).

        Null spans and spans with a null field are ignored. A tagger trained without any spans predicts none.
        """
        training_df = labelled_df.select(text_or_empty().alias("text"), "spans")
        rows = (
            training_df.orderBy(xxhash64("text", "spans"))
            .limit(max_training_rows)
            .collect()
        )
        tokens = _Tokens.of([row.text for row in rows])
        spans = [
            Span(span.kind, offset + span.start, offset + span.end)
            for row, offset in zip(rows, tokens.text_starts)
            for span in row.spans or ()
            if span and None not in tuple(span)
        ]
        kinds = tuple(sorted({span.kind for span in spans}))
        labels = np.full(len(tokens.starts), OUTSIDE_LABEL)
        for kind, start, end in spans:
            span_labels = labels[
                np.searchsorted(tokens.ends, start, side="right") : np.searchsorted(
                    tokens.starts, end
                )
            ]
            span_labels[:] = 2 * kinds.index(kind) + 2
            span_labels[:1] -= 1

        value_counts = (
            np.unique(values, return_counts=True) for values in tokens.attributes
        )
        vocabularies = tuple(
            values[counts >= _MIN_OCCURRENCES] for values, counts in value_counts
        )
        feature_count = sum(
            (len(values) + _FIRST_KNOWN) * len(offsets)
            for values, offsets in zip(vocabularies, _CONTEXT_OFFSETS)
        )
        features = tokens.features(vocabularies)(np.arange(len(labels)))
        crf = LinearChainCRF.fit(
            features,
            labels,
            np.bincount(tokens.line),
            (feature_count, 2 * len(kinds) + 1),
        )
        return cls(kinds, vocabularies, crf)

    def tag(self, texts: Sequence[str]) -> Iterator[tuple[int, Span]]:
        """Yield ``(text_index, span)`` for each predicted span."""
        tokens = _Tokens.of(texts)
        labels = self._labels(tokens)
        kind_ids = (labels - 1) // 2
        is_span_start = is_run_start(kind_ids, tokens.line) | (labels % 2 == 1)
        first_tokens, last_tokens = (
            np.flatnonzero(is_boundary & (labels != OUTSIDE_LABEL))
            for is_boundary in (is_span_start, np.roll(is_span_start, -1))
        )
        text_indices = (
            np.searchsorted(
                tokens.text_starts, tokens.starts[first_tokens], side="right"
            )
            - 1
        )
        offsets = tokens.text_starts[text_indices]
        spans = np.column_stack(
            [
                text_indices,
                kind_ids[first_tokens],
                tokens.starts[first_tokens] - offsets,
                tokens.ends[last_tokens] - offsets,
            ]
        )
        for text_index, kind_id, start, end in spans.tolist():
            yield text_index, Span(self.kinds[kind_id], start, end)

    def _labels(self, tokens: _Tokens) -> np.ndarray:
        line_bounds = counts_to_offsets(np.bincount(tokens.line))
        line, window = ragged_range((np.diff(line_bounds) - 1) // _WINDOW_WORDS + 1)
        core_start = line_bounds[line] + window * _WINDOW_WORDS
        start = np.maximum(core_start - _OVERLAP_WORDS, line_bounds[line])
        lengths = (
            np.minimum(
                core_start + _WINDOW_WORDS + _OVERLAP_WORDS, line_bounds[line + 1]
            )
            - start
        )

        labels = np.full(len(tokens.line), OUTSIDE_LABEL)
        get_feature_ids = tokens.features(self._known)
        for batch in np.split(
            np.arange(len(line)),
            np.flatnonzero(np.diff(core_start // _WORDS_PER_BATCH)) + 1,
        ):
            window_indices, offsets = ragged_range(lengths[batch])
            token_indices = start[batch][window_indices] + offsets
            token_core_start = core_start[batch][window_indices]
            decoded = self._chain.decode(get_feature_ids(token_indices), lengths[batch])
            is_core = (token_indices >= token_core_start) & (
                token_indices < token_core_start + _WINDOW_WORDS
            )
            labels[token_indices[is_core]] = decoded[is_core]
        return labels
