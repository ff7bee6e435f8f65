"""PII detection and redaction using validated regex matches, plus a trained tagger for what regexes cannot match."""

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.pandas.types import from_arrow_type

from spendlake.llm.span_tagger import SpanTagger
from spendlake.llm.spans import (
    SPAN_LIST_TYPE,
    Detector,
    Span,
    sort_spans,
    redact_column,
)
from spendlake.llm.texts import map_texts, decode_texts


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdecimal()]


def _is_card_number(digits: list[int]) -> bool:
    """Return whether the digits have a typical card number length and pass the Luhn check."""
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


# The lookbehinds do not affect which strings match. They prevent the search from restarting inside a run that
# just failed to match, which would take quadratic time.
PATTERNS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint=r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        check=lambda match: all(float(octet) <= 255 for octet in match[0].split(".")),
    ),
    Detector(
        "card",
        r"[0-9]++(?:[ -][0-9]++)*+",
        hint="[0-9]([ -]?[0-9]){13}",
        check=lambda match: _is_card_number(_extract_digits(match[0])),
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        check=lambda match: 10 <= len(_extract_digits(match[0])) <= 15,
    ),
)
PATTERN_KINDS = tuple(detector.kind for detector in PATTERNS)

# Tagger label for card numbers, which the regex misses next to other digits. These must also pass _is_card_number.
ACCOUNT = "account"


@dataclass(frozen=True)
class PiiScanner:
    """Detects PII as all ``PATTERNS`` matches, plus any ``tagger`` spans not already covered by a match.

    Each text is scanned independently and in full, without a shuffle, so duplicate rows get identical results and no
    ID is required. Null and empty texts have no spans.
    """

    tagger: SpanTagger

    def spans(self, text: Column | str = "text") -> Column:
        """Return an array of ``Span`` per text, sorted by start offset and then by kind, ``PATTERN_KINDS`` first."""
        return map_texts(
            lambda column: pa.array(self._scan(column), SPAN_LIST_TYPE),
            from_arrow_type(SPAN_LIST_TYPE),
            text,
        )

    def redact(self, text: Column | str = "text") -> Column:
        """Replace each detected span with ``[KIND]``, preserving nulls."""
        return redact_column(self._scan, text)

    def _scan(self, column: pa.Array) -> list[list[Span]]:
        texts = decode_texts(column)
        kinds = (*PATTERN_KINDS, *self.tagger.kinds)
        pattern_spans = [[] for _ in texts]
        tagger_spans = [[] for _ in texts]
        for detector in PATTERNS:
            for index, match in detector.matches(column, texts):
                pattern_spans[index].append(Span(detector.kind, *match.span()))
        for index, span in self.tagger.tag(texts):
            if span.kind != ACCOUNT or _is_card_number(
                _extract_digits(texts[index][span.start : span.end])
            ):
                tagger_spans[index].append(span)
        return [
            sort_spans(matched + _filter_uncovered_spans(tagged, matched), kinds)
            for matched, tagged in zip(pattern_spans, tagger_spans)
        ]


def _filter_uncovered_spans(
    spans: list[Span], covering_spans: list[Span]
) -> list[Span]:
    covering_spans = sorted(covering_spans, key=lambda span: span.start)
    starts = [span.start for span in covering_spans]
    max_ends = [0, *accumulate((span.end for span in covering_spans), max)]
    return [
        span for span in spans if max_ends[bisect_right(starts, span.start)] < span.end
    ]
