"""Column expressions for parsing and bucketing timestamps in UTC, regardless of the session time zone."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    pmod,
    rpad,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    translate,
    trim,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from spendlake.functions.numbers import null_if_out_of_range

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Supported date formats, as (regex, Spark datetime pattern) pairs.
# The first match takes precedence, so ambiguous dates are parsed month-first.
DATE_FORMATS = (
    (r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    (r"\d{8}", "yyyyMMdd"),
    (r"\d{4}/\d\d?/\d\d?", "yyyy/M/d"),
    (r"(?:0?\d|1[0-2])/\d\d?/\d{4}", "M/d/yyyy"),
    (r"\d\d/\d\d?/\d{4}", "d/M/yyyy"),
    (r"[A-Za-z]{3} \d\d?, \d{4}", "MMM d, yyyy"),
    (r"\d\d? [A-Za-z]{3} \d{4}", "d MMM yyyy"),
)

_OPTIONAL_TIME = r"(?: \d\d:\d\d(?::\d\d)?)?"
_ISO_WITH_SECONDS = (
    r"\A\d\d\d\d-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,9})?(?:Z|[+-]\d\d:\d\d)?\z"
)
_ISO_WITHOUT_SECONDS = r"\A\d\d\d\d-\d\d-\d\d[T ]\d\d:\d\d(?:Z|[+-]\d\d:\d\d)?\z"

# The last timestamp of year 0 and the first of year 10000, in Unix epoch microseconds.
_BEFORE_YEAR_1 = -62_135_596_800_000_001
_AFTER_YEAR_9999 = 253_402_300_800_000_000


def parse_timestamp(
    raw: Column, date_formats: Sequence[tuple[str, str]] = DATE_FORMATS
) -> Column:
    """Parse a string into a microsecond-precision timestamp, or return null if no supported format matches.

    ISO strings may include fractional seconds and an offset, which defaults to UTC. Each format is checked by regex
    before parsing, since Spark's cast would interpret "12:30:00" as a time today and "123456" as a year.
    """
    text = trim(raw)
    utc_text = concat(text, lit("Z"))
    has_offset = text.endswith("Z") | substring(text, -len("+00:00"), 1).isin("+", "-")
    with_offset = when(has_offset, text).otherwise(utc_text)
    timestamp = when(
        text.rlike(_ISO_WITH_SECONDS), with_offset.try_cast("timestamp")
    ).when(
        text.rlike(_ISO_WITHOUT_SECONDS),
        try_to_timestamp(with_offset, lit("yyyy-MM-dd['T'][ ]HH:mmXXX")),
    )
    for regex, fmt in date_formats:
        timestamp = timestamp.when(
            text.rlike(rf"\A{regex}{_OPTIONAL_TIME}\z"),
            try_to_timestamp(utc_text, lit(f"{fmt}[ HH:mm[:ss]]X")),
        )
    return null_if_year_out_of_range(timestamp)


def null_if_year_out_of_range(timestamp: Column) -> Column:
    """Null out timestamps outside UTC years 1 to 9999, the range supported by partition paths and reports."""
    low, high = (
        timestamp_micros(lit(bound)) for bound in (_BEFORE_YEAR_1, _AFTER_YEAR_9999)
    )
    return null_if_out_of_range(timestamp, low, high)


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the timestamp's hour in UTC, from 0 to 23."""
    return (
        pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
    ).cast("int")


def utc_midnight(day: date) -> Column:
    """Return midnight UTC on the given date as a constant, which allows predicate pushdown."""
    return lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, lit(SECONDS_PER_HOUR)))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return date_sub(day, weekday(day))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Text like ``2026-04-13T09:05:00+00:00``, with six fraction digits unless they are all zero."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    text = translate(
        timestamp_add("MICROSECOND", unix_micros(timestamp), epoch).cast("string"),
        " ",
        "T",
    )
    padded = when(
        text.contains("."), rpad(text, len("2026-04-13T09:05:00.000000"), "0")
    ).otherwise(text)
    return concat(padded, lit("+00:00"))
