"""Detect credentials in text using fixed patterns and a guess-cost estimate for values that follow a keyword.

Fixed patterns miss passwords with unusual characters or in other contexts, such as URLs, command lines and prose.
Looser contextual patterns catch those, but also match placeholders and ordinary words. The guess cost filters out
these false positives. Its dictionary is the corpus's own frequent words, so it works for any language in the corpus.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from spendlake.llm.guess_cost import (
    MAX_WORD_LENGTH,
    MIN_WORD_LENGTH,
    find_min_cost_segmentation,
    guess_bits,
)
from spendlake.llm.spans import Detector, sort_spans, redact_column
from spendlake.llm.texts import map_texts, iter_slices, decode_texts, text_or_empty

# Each pattern captures the part used to estimate guess cost in a group named ``value``.
PATTERNS = (
    Detector(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        hint="(?i)passw|secret|token|api_?key",
        check=lambda match: len(match["value"]) >= 6,
    ),
    Detector(
        "access",
        r"AKIA(?P<value>[A-Z0-9]+)",
        hint="AKIA",
        check=lambda match: len(match[0]) >= 20,
    ),
    Detector("hex", r"(?P<value>[0-9a-f]{24,})", hint="[0-9a-f]{24}"),
)
PATTERN_KINDS = tuple(detector.kind for detector in PATTERNS)
CREDENTIAL = "credential"

_CUE_PATTERN = "(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|private|secret|auth)[_-]?key)"
_VALUE_PATTERN = r"""(?:"(?P<value>[^"\n]++)"|'(?P<value>[^'\n]++)'|(?P<value>[^\s"',;]*[^\s"',;.]))"""
_CREDENTIAL_DETECTORS = (
    Detector(
        CREDENTIAL,
        rf"""(?i){_CUE_PATTERN}["']?[ \t]*+(?:=>|:=|[:=])[ \t]*+{_VALUE_PATTERN}""",
        hint=f"(?i){_CUE_PATTERN}",
    ),
    Detector(
        CREDENTIAL,
        rf"(?i)(?:--{_CUE_PATTERN}|authorization: *+(?:bearer|basic)) ++{_VALUE_PATTERN}",
        hint="(?i)--[a-z]|ion:",
    ),
    Detector(CREDENTIAL, r"://[^\s:/@]++:(?P<value>[^\s/@]++)@", hint="://"),
    # In prose, a letters-only value is just the rest of the sentence.
    Detector(
        CREDENTIAL,
        rf"(?i)\b{_CUE_PATTERN} is:? {_VALUE_PATTERN}",
        f"(?i){_CUE_PATTERN} is",
        lambda match: not match["value"].isalpha(),
    ),
)
# Matches the start of values that only reference a secret: variables, template placeholders and function calls.
_PLACEHOLDER_PATTERN = re.compile(
    r"\$[{(]|\$[A-Z_]+\Z|\{\{|%\(|<.*>\Z|\[[A-Z]+\]|[a-z_.]+[(\[](?:\)?\Z|[\w.]+[)\]]\Z)"
)

# Common passwords and placeholder words, roughly in the order an attacker would try them.
WELL_KNOWN_WORDS = (
    *(
        "password",
        "admin",
        "secret",
        "changeme",
        "letmein",
        "welcome",
        "login",
        "test",
        "default",
        "example",
    ),
    *(
        "your",
        "here",
        "token",
        "key",
        "api",
        "pass",
        "user",
        "root",
        "guest",
        "none",
        "null",
        "true",
        "false",
    ),
    *(
        "sample",
        "dummy",
        "placeholder",
        "redacted",
        "hidden",
        "required",
        "optional",
        "string",
        "value",
        "insert",
    ),
    *(
        "iloveyou",
        "monkey",
        "dragon",
        "master",
        "sunshine",
        "princess",
        "football",
        "shadow",
        "hunter",
        "hello",
    ),
    *("love", "spring", "summer", "autumn", "winter"),
)

_CHUNK_CHARS = 1024

_FINDING_LIST_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "bits": pa.float64(),
            "parts": pa.string(),
        }
    )
)


class Finding(NamedTuple):
    """A detected span, with its value's guess cost in ``bits`` and segment kinds in ``parts``, such as word+date."""

    kind: str
    start: int
    end: int
    bits: float
    parts: str


def get_frequent_words(docs: DataFrame, count: int = 30_000) -> list[str]:
    """Return the top ``count`` alphabetic words, lowercased and sorted by descending frequency, then alphabetically."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pa.chunked_array(
                pc.ascii_split_whitespace(batch[0][rows]).flatten()
                for rows in iter_slices(batch[0])
            )
            distinct_words, counts = words.value_counts().flatten()
            normalized = pc.utf8_lower(pc.ascii_trim(distinct_words, "\"'(),.:;!?"))
            yield pa.record_batch({"word": normalized, "uses": counts}).filter(
                pc.utf8_is_alpha(normalized)
            )

    word_counts = (
        docs.select(make_valid_utf8(text_or_empty()).alias("text"))
        .mapInArrow(count_words, "word string, uses bigint")
        .where(length("word").between(MIN_WORD_LENGTH, MAX_WORD_LENGTH))
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        # In a small corpus, a leaked password must not become a dictionary word by occurring once or twice.
        .where(col("uses") > 2)
    )
    # Unlike ``collect``, ``toArrow`` merges the per-task top-N results on an executor.
    return (
        word_counts.orderBy(desc("uses"), "word")
        .limit(count)
        .toArrow()["word"]
        .to_pylist()
    )


@dataclass(frozen=True)
class SecretScanner:
    """Reports every match of ``PATTERNS``, plus a ``credential`` for each contextual match that is hard to guess.

    The threshold is ``min_bits``, or ``min_phrase_bits`` for values made only of words and repeats, like placeholders.
    Each text is scanned in full and independently, without a shuffle. Null and empty texts have no findings.
    """

    word_ranks: Mapping[str, int]
    min_bits: float = 20.0
    min_phrase_bits: float = 50.0

    @classmethod
    def knowing(cls, words: Iterable[str] = (), **thresholds: float) -> Self:
        """Create a scanner whose dictionary is ``WELL_KNOWN_WORDS``, then ``words`` (see ``get_frequent_words``)."""
        ranked_words = dict.fromkeys([*WELL_KNOWN_WORDS, *words])
        return cls(
            {word: rank for rank, word in enumerate(ranked_words, start=1)},
            **thresholds,
        )

    def findings(self, text: Column | str = "text") -> Column:
        """Return an array of ``Finding`` per text, sorted by start and then by kind in ``PATTERN_KINDS`` order."""
        return map_texts(
            lambda column: pa.array(self._scan(column), _FINDING_LIST_TYPE),
            from_arrow_type(_FINDING_LIST_TYPE),
            text,
        )

    def redact(self, text: Column | str = "text") -> Column:
        """Replace each finding with ``[KIND]``, preserving nulls."""
        return redact_column(self._scan, text)

    def _scan(self, column: pa.Array) -> list[list[Finding]]:
        texts = decode_texts(column)
        findings_by_text: list[set[Finding]] = [set() for _ in texts]
        for detector in PATTERNS:
            for index, match in detector.matches(column, texts):
                findings_by_text[index].add(
                    self._rated(detector.kind, match.span(), match["value"])
                )
        for detector in _CREDENTIAL_DETECTORS:
            for index, match in detector.matches(column, texts):
                finding = self._rated(CREDENTIAL, match.span("value"), match["value"])
                is_phrase = set(finding.parts.split("+")) <= {"word", "repeat"}
                meets_threshold = finding.bits >= (
                    self.min_phrase_bits if is_phrase else self.min_bits
                )
                if meets_threshold and not _PLACEHOLDER_PATTERN.match(match["value"]):
                    findings_by_text[index].add(finding)
        return [
            sort_spans(findings, (*PATTERN_KINDS, CREDENTIAL))
            for findings in findings_by_text
        ]

    def _rated(self, kind: str, span: tuple[int, int], value: str) -> Finding:
        """Build a scored ``Finding``. Long values are scored in chunks; repeats of a chunk add only log2(count) bits."""
        chunk_counts = Counter(
            value[start : start + _CHUNK_CHARS]
            for start in range(0, len(value), _CHUNK_CHARS)
        )
        bits, segment_kinds = 0.0, []
        for chunk, count in chunk_counts.items():
            segments = find_min_cost_segmentation(chunk, self.word_ranks)
            bits += guess_bits(segments) + math.log2(count)
            segment_kinds += (segment.kind for segment in segments)
        return Finding(kind, *span, bits, "+".join(segment_kinds))
