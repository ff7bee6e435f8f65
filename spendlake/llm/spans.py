"""Detect, format and redact text spans. A span is a range of code points with an exclusive end."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, isnotnull, transform, when

from spendlake.llm.texts import map_texts, decode_texts

SPAN_LIST_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class Detector:
    """Finds the leftmost non-overlapping matches of ``pattern`` that pass ``check``.

    ``hint`` is a simpler prefilter pattern that must match every text containing such a match. Arrow evaluates it in
    linear time, so Python scans only the candidate texts.
    """

    kind: str
    pattern: str
    hint: str
    check: Callable[["regex.Match"], bool] = bool

    def matches(
        self, column: pa.Array, texts: Sequence[str]
    ) -> Iterator[tuple[int, "regex.Match"]]:
        """Yield ``(text_index, match)`` for each match. ``texts`` holds the decoded strings of ``column``."""
        compiled = regex.compile(self.pattern, regex.ASCII)
        is_candidate = pc.match_substring_regex(column, self.hint).to_numpy(
            zero_copy_only=False
        )
        for index in np.flatnonzero(is_candidate).tolist():
            for match in filter(self.check, compiled.finditer(texts[index])):
                yield index, match


def sort_spans(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """Sort spans by start, then by position in ``kinds``, then by end."""
    return sorted(
        spans, key=lambda span: (span.start, kinds.index(span.kind), span.end)
    )


def redact_column(
    find_spans: Callable[[pa.Array], list[list[Span]]], text: Column | str
) -> Column:
    """Redact the spans that ``find_spans`` returns for each text, preserving nulls."""

    def redact(column: pa.Array) -> pa.Array:
        return pa.array(
            map(redacted, decode_texts(column), find_spans(column)), pa.string()
        )

    return when(isnotnull(text), map_texts(redact, "string", text))


def redacted(text: str, spans: Iterable[Span]) -> str:
    """Replace each span in ``text`` with ``[KIND]``. Spans must be sorted by start; overlapping spans are merged."""
    parts, last_end = [], 0
    for span in spans:
        if span.start >= last_end:
            parts += text[last_end : span.start], f"[{span.kind.upper()}]"
        last_end = max(last_end, span.end)
    return "".join([*parts, text[last_end:]])


def filter_spans_by_kind(spans: Column | str, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column | str) -> Column:
    """Format an array of spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", *(span[name] for name in Span._fields))
        ),
        ",",
    )
