"""Password guess estimation by minimum-cost segmentation into known patterns (based on Wheeler 2016).

Costs are measured in bits (log2 of the number of guesses), so they are additive across segments.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import chain, groupby, pairwise
from typing import NamedTuple

# An attacker must also guess which of the six kinds each segment is.
SEGMENT_BITS = math.log2(6)

MAX_WORD_LENGTH = 24
MIN_WORD_LENGTH = 3

_SEPARATORS = " _-."
_LEET_SUBSTITUTIONS = str.maketrans("4@3105$7", "aaeiosst")
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.punctuation + " ",
)
_OTHER_ALPHABET_SIZE = 100

# US keyboard rows as (unshifted keys, shifted keys, indent in half-key widths).
_KEYBOARD_ROWS = (
    ("1234567890-=", "!@#$%^&*()_+", 0),
    ("qwertyuiop[]", "QWERTYUIOP{}", 1),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 2),
    ("zxcvbnm,./", "ZXCVBNM<>?", 3),
)
_KEY_POSITIONS = {
    key: complex(2 * column + indent, row)
    for row, (unshifted, shifted, indent) in enumerate(_KEYBOARD_ROWS)
    for keys in (unshifted, shifted)
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {2, -2, 1 + 1j, 1 - 1j, -1 + 1j, -1 - 1j}

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
# Maps each date pattern to the number of dates it can represent.
_DATE_PATTERN_GUESSES = {
    _YEAR: 200,
    rf"{_YEAR}([-./]?){_MONTH}\2{_DAY}": 200 * 366 * 4,
    rf"(?:{_DAY}([-./]?){_MONTH}\2|{_MONTH}([-./]?){_DAY}\3){_YEAR}": 200 * 366 * 8,
    rf"(?:{_DAY}([-./]?){_MONTH}\2|{_MONTH}([-./]?){_DAY}\3)[0-9]{{2}}": 100 * 366 * 8,
}
_REPEAT_PATTERN = re.compile(r"(.{1,16}?)\1++", re.DOTALL)


class Segment(NamedTuple):
    """A span of a password and its cost. ``kind`` is word, date, repeat, walk, sequence or brute."""

    kind: str
    start: int
    end: int
    bits: float


def guess_bits(segments: list[Segment]) -> float:
    return sum(segment.bits + SEGMENT_BITS for segment in segments)


def find_min_cost_segmentation(
    value: str, word_ranks: Mapping[str, int]
) -> list[Segment]:
    """Return the segmentation of ``value`` that minimises ``guess_bits``, in time linear in its length."""
    matches_by_end = defaultdict(list)
    for match in find_pattern_matches(value, word_ranks):
        matches_by_end[match.end].append(match)
    bits_per_char = brute_force_bits(value)
    min_costs, last_segments = [0.0], []
    # All brute-force spans have the same cost per character, so only the best start so far needs tracking.
    brute_start = 0
    for end in range(1, len(value) + 1):
        if (
            min_costs[end - 1]
            < min_costs[brute_start] + (end - 1 - brute_start) * bits_per_char
        ):
            brute_start = end - 1
        brute = Segment("brute", brute_start, end, (end - brute_start) * bits_per_char)
        best = min(
            [*matches_by_end.pop(end, ()), brute],
            key=lambda segment: min_costs[segment.start] + segment.bits,
        )
        min_costs.append(min_costs[best.start] + best.bits + SEGMENT_BITS)
        last_segments.append(best)

    segments, end = [], len(value)
    while end:
        segments.append(last_segments[end - 1])
        end = segments[-1].start
    return segments[::-1]


def brute_force_bits(value: str) -> float:
    """Return the cost per character of the smallest standard alphabet that covers ``value``."""
    chars = set(value)
    if not chars <= set(string.digits) and chars <= set("0123456789abcdef"):
        return 4.0
    size = sum(
        len(alphabet) for alphabet in _ALPHABETS if not chars.isdisjoint(alphabet)
    )
    return math.log2(
        max(size + _OTHER_ALPHABET_SIZE * bool(chars.difference(*_ALPHABETS)), 1)
    )


def find_pattern_matches(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Return every segment of ``value`` that matches a known pattern."""
    return chain(
        _match_words(value, ranks),
        _match_dates(value),
        _match_repeats(value, ranks),
        _match_keyboard_walks(value),
        _match_sequences(value),
    )


def _match_words(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    lowercased = "".join(char.lower()[0] for char in value)
    for variant in dict.fromkeys(
        [lowercased, lowercased.translate(_LEET_SUBSTITUTIONS)]
    ):
        for start in range(len(value)):
            for end in range(
                start + MIN_WORD_LENGTH, min(start + MAX_WORD_LENGTH, len(value)) + 1
            ):
                if rank := ranks.get(variant[start:end]):
                    substitutions = sum(
                        a != b
                        for a, b in zip(variant[start:end], lowercased[start:end])
                    )
                    yield Segment(
                        "word",
                        start,
                        end,
                        math.log2(rank) + substitutions + _case_bits(value[start:end]),
                    )
    for index, char in enumerate(value):
        if char in _SEPARATORS:
            yield Segment("word", index, index + 1, math.log2(len(_SEPARATORS)))


def _case_bits(word: str) -> int:
    if word == word.lower():
        return 0
    return 1 if word in (word.upper(), word.capitalize()) else len(word)


def _match_dates(value: str) -> Iterator[Segment]:
    for pattern, guesses in _DATE_PATTERN_GUESSES.items():
        for match in re.finditer(f"(?=({pattern}))", value):
            yield Segment("date", *match.span(1), math.log2(guesses))


def _match_repeats(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    for match in _REPEAT_PATTERN.finditer(value):
        unit_bits = (
            guess_bits(find_min_cost_segmentation(match[1], ranks)) - SEGMENT_BITS
        )
        yield Segment(
            "repeat",
            *match.span(),
            unit_bits + math.log2(len(match[0]) / len(match[1])),
        )


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield runs of four or more adjacent keys. Each turn adds the cost of guessing its position and direction."""
    steps = [
        _KEY_POSITIONS.get(curr, math.nan) - _KEY_POSITIONS.get(prev, math.nan)
        for prev, curr in pairwise(value)
    ]
    for is_walk, start, end in _iter_runs(
        [step in _ADJACENT_KEY_OFFSETS for step in steps]
    ):
        if is_walk and end - start >= 3:
            turns = sum(prev != curr for prev, curr in pairwise(steps[start:end]))
            bits = math.log2(len(_KEY_POSITIONS)) + (turns + 1) * math.log2(
                len(_ADJACENT_KEY_OFFSETS) * (end - start)
            )
            yield Segment("walk", start, end + 1, bits)


def _match_sequences(value: str) -> Iterator[Segment]:
    """Yield ascending or descending runs of three or more consecutive characters, such as abc or 987."""
    for step, start, end in _iter_runs(
        [ord(curr) - ord(prev) for prev, curr in pairwise(value)]
    ):
        if abs(step) == 1 and end - start >= 2:
            yield Segment(
                "sequence",
                start,
                end + 1,
                math.log2(2 * len(string.ascii_lowercase) * (end - start)),
            )


def _iter_runs(values: list) -> Iterator[tuple]:
    """Yield ``(value, start, end)`` for each run of equal values."""
    start = 0
    for value, run in groupby(values):
        end = start + len(list(run))
        yield value, start, end
        start = end
