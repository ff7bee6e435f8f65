"""Lenient fallback parsing for timestamps that match none of the standard formats.

The time and zone are extracted from anywhere in the string. The remainder is normalized to three
tokens and parsed as a date. Ambiguous input, such as a two-digit year or a non-UTC zone
abbreviation, parses to null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    coalesce,
    concat,
    format_string,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rpad,
    size,
    timestamp_micros,
    transform,
    translate,
    trim,
    try_to_date,
    when,
)

from spendlake.functions.timestamps import null_if_year_out_of_range

# Date formats after separators are normalized to single spaces, as (regex, Spark datetime pattern) pairs.
_DATE_TOKEN_FORMATS = (
    (r"\d{4} \d\d? \d\d?", "yyyy M d"),
    (r"\d{4} [a-z]{3} \d\d?", "yyyy MMM d"),
    (r"[a-z]{3} \d\d? \d{4}", "MMM d yyyy"),
    (r"\d\d? [a-z]{3} \d{4}", "d MMM yyyy"),
    (r"(?:0?\d|1[0-2]) \d\d? \d{4}", "M d yyyy"),
    (r"\d\d \d\d? \d{4}", "d M yyyy"),
)

# Regex replacements, applied in order, that normalize a lowercase date string to the formats above.
_DATE_REWRITES = (
    (
        r"\b(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?\b|\b(?:at|of|the)\b",
        " ",
    ),
    (r"(?<=\d)(?:st|nd|rd|th)\b", ""),
    (
        r"\b(?=(?:january|february|march|april|june|july|august|sept|september|october|november|december)\b)"
        r"([a-z]{3})[a-z]+",
        "$1",
    ),
    (r"[\s,./-]+", " "),
)

_DOTTED_DAY_FIRST_REWRITE = (r"\b(\d\d?)\.(\d\d?)\.(\d{4})\b", "$3 $2 $1")

_COMPACT_TIMESTAMP_PATTERN = r"\A(\d{4})(\d\d)(\d\d)[t_ ]?(\d\d)(\d\d)(\d\d)(?!\d)"
_TIME_PATTERN = (
    r"(?:\A|[\st:_])(\d\d?):(\d\d)(?::(\d\d)(?:[.,](\d{1,9}))?)?(?:\s*([ap])\.?m\b\.?)?"
    r"(?:\s*(?:utc|gmt|z))?(?:\s*([+-]\d\d?)(?::?(\d\d))?\b)?"
)


def parse_epoch(text: Column) -> Column:
    """Parse Unix epoch seconds, milliseconds or microseconds, inferring the unit from length. Covers 2001 to 2096."""
    digits = translate(trim(text), ".", "")
    micros = rpad(digits, len("1000000000000000"), "0").try_cast("bigint")
    return when(
        trim(text).rlike(r"\A[1-3]\d{9}(?:\d{3}|\d{6}|\.\d{1,9})?\z"),
        timestamp_micros(micros),
    )


def parse_lenient_timestamp(raw: Column) -> Column:
    """Parse email-style, long-form, 12-hour and dot-separated formats. Ambiguous dates are parsed month-first."""
    return join_date_and_time(**split_date_and_time(raw, dotted_day_first=False))


def split_date_and_time(
    raw: Column, dotted_day_first: bool = True
) -> dict[str, Column]:
    """Extract ``date_tokens`` and ``time_text`` (an ISO time with offset) as kwargs for ``join_date_and_time``."""
    text = regexp_replace(
        lower(trim(raw)), _COMPACT_TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:$6"
    )
    date_tokens = regexp_replace(text, _TIME_PATTERN, " ")
    if dotted_day_first:
        date_tokens = regexp_replace(date_tokens, *_DOTTED_DAY_FIRST_REWRITE)
    for pattern, replacement in _DATE_REWRITES:
        date_tokens = regexp_replace(date_tokens, pattern, replacement)
    time_matches = regexp_extract_all(text, lit(_TIME_PATTERN), 0)
    iso_times = transform(array_append(time_matches, "0:00"), _format_iso_time)
    return {
        "date_tokens": trim(date_tokens),
        "time_text": when(size(time_matches) <= 1, iso_times[0]),
    }


def _format_iso_time(raw_time: Column) -> Column:
    def extract(group: int, default: str) -> Column:
        value = regexp_extract(raw_time, _TIME_PATTERN, group)
        return when(value == "", default).otherwise(value)

    hour = extract(1, "0").cast("int")
    am_pm = extract(5, "")
    hour_24 = when(am_pm == "", hour).when(
        hour.between(1, 12), hour % 12 + when(am_pm == "p", 12).otherwise(0)
    )
    return format_string(
        "%d:%s:%s.%s%s:%s",
        hour_24,
        extract(2, "00"),
        extract(3, "00"),
        extract(4, "0"),
        extract(6, "+00"),
        extract(7, "00"),
    )


def join_date_and_time(date_tokens: Column, time_text: Column) -> Column:
    """Combine the date and time into a timestamp, or return null if either is invalid."""
    day = coalesce(
        *(
            when(date_tokens.rlike(rf"\A{regex}\z"), try_to_date(date_tokens, fmt))
            for regex, fmt in _DATE_TOKEN_FORMATS
        )
    )
    return null_if_year_out_of_range(
        concat(day.cast("string"), lit(" "), time_text).try_cast("timestamp")
    )
