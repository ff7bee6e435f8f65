"""Validation of raw rows before they are loaded into the event table.

Two modes share one ordered list of rules. Quarantine mode records all rejection reasons for each
invalid row and loads the valid rows. Strict mode fails the whole input if any row is invalid.
"""

from dataclasses import dataclass
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, when

from spendlake.errors import MissingColumns, ValidationError
from spendlake.functions.freeform_timestamps import parse_lenient_timestamp
from spendlake.functions.measures import row_count
from spendlake.functions.numbers import parse_number
from spendlake.functions.text import (
    MISSING_TOKENS,
    is_present,
    join_labels,
    null_if_missing,
)
from spendlake.functions.timestamps import DATE_FORMATS, parse_timestamp
from spendlake.scaling.evaluation import with_columns_once
from spendlake.schema import DIMENSIONS, EVENT_FIELDS, METRICS

REASON_SEPARATOR = "; "
MALFORMED_ROW = "malformed row"

# Temporary columns that hold the parsed values alongside the raw strings during validation.
_PARSED_COLUMNS = {
    name: f"_parsed_{name}" for name in ("event_id", *METRICS, "event_timestamp")
}


@dataclass(frozen=True)
class Dialect:
    """A feed's missing-value tokens and date formats. Omit tokens that are real values, e.g. "NA" for Namibia.

    With ``lenient_timestamps``, strings that match none of the date formats fall back to a lenient parser.
    """

    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    date_forms: tuple[tuple[str, str], ...] = DATE_FORMATS
    lenient_timestamps: bool = False


DEFAULT_DIALECT = Dialect()

# Published tables treat only null as missing, so the string "NULL" is a valid ID.
STORED_DIALECT = Dialect(missing_tokens=())


@dataclass(frozen=True)
class ValidationRule:
    """A row-level rule with its rejection reason, strict-mode error message and failure condition."""

    reason: str
    message: str
    broken: Column


@cache
def _build_rules() -> tuple[ValidationRule, ...]:
    parsed_cols = {name: col(column) for name, column in _PARSED_COLUMNS.items()}
    rules = [
        ValidationRule(
            "missing event_id",
            "event_id must be present",
            parsed_cols["event_id"].isNull(),
        )
    ]
    for metric in METRICS:
        rules.append(
            ValidationRule(
                f"invalid {metric}",
                f"{metric} must be numeric",
                parsed_cols[metric].isNull(),
            )
        )
        rules.append(
            ValidationRule(
                f"invalid {metric}", f"{metric} must be >= 0", parsed_cols[metric] < 0
            )
        )
    too_many_clicks = parsed_cols["clicks"] > parsed_cols["impressions"]
    rules.append(
        ValidationRule(
            "clicks greater than impressions",
            "clicks must be <= impressions",
            too_many_clicks,
        )
    )
    invalid_timestamp = parsed_cols["event_timestamp"].isNull()
    rules.append(
        ValidationRule(
            "invalid event_timestamp",
            "event_timestamp must be parseable",
            invalid_timestamp,
        )
    )
    return tuple(rules)


@cache
def _build_parsers(dialect: Dialect) -> dict[str, Column]:
    string_cols = {name: col(name).cast("string") for name in EVENT_FIELDS}
    timestamp = parse_timestamp(string_cols["event_timestamp"], dialect.date_forms)
    if dialect.lenient_timestamps:
        timestamp = coalesce(
            timestamp, parse_lenient_timestamp(string_cols["event_timestamp"])
        )
    return {
        "event_id": when(
            is_present(string_cols["event_id"], dialect.missing_tokens),
            string_cols["event_id"],
        ),
        **{
            name: null_if_missing(string_cols[name], dialect.missing_tokens)
            for name in DIMENSIONS
        },
        **{name: parse_number(string_cols[name]) for name in METRICS},
        "event_timestamp": timestamp,
    }


def require_columns(raw: DataFrame) -> DataFrame:
    """Return ``raw`` if it has all nine event columns (case-sensitive); otherwise raise ``MissingColumns``."""
    if missing_columns := set(EVENT_FIELDS) - set(raw.columns):
        raise MissingColumns(missing_columns)
    return raw


def _with_parsed_values(raw: DataFrame, dialect: Dialect) -> DataFrame:
    parsers = _build_parsers(dialect)
    if dict(require_columns(raw).dtypes)["event_timestamp"] == "timestamp":
        parsers = {**parsers, "event_timestamp": col("event_timestamp")}
    # Keep the ID as a plain projection so that filters on it can be pushed down ahead of parsing.
    with_id = raw.withColumn(_PARSED_COLUMNS["event_id"], parsers["event_id"])
    return with_columns_once(
        with_id,
        {
            _PARSED_COLUMNS[name]: parsers[name]
            for name in (*METRICS, "event_timestamp")
        },
    )


def tag_rejections(
    raw: DataFrame, malformed: Column | None = None, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Add ``rejection_reason``, listing all failures in rule order (empty if valid). Raw values are preserved.

    ``malformed`` flags rows that the source has already marked as corrupt; that reason is listed last.
    """
    reasons: dict[str, Column] = {}
    for rule in _build_rules():
        reasons[rule.reason] = (
            reasons[rule.reason] | rule.broken
            if rule.reason in reasons
            else rule.broken
        )
    if malformed is not None:
        reasons[MALFORMED_ROW] = malformed
    parsed = _with_parsed_values(raw.drop("rejection_reason"), dialect)
    return parsed.withColumn(
        "rejection_reason", join_labels(REASON_SEPARATOR, reasons)
    ).drop(*_PARSED_COLUMNS.values())


def is_rejected() -> Column:
    """Return a predicate matching rows that ``tag_rejections`` tagged with a rejection reason."""
    return col("rejection_reason") != ""


def rejected_rows(
    raw: DataFrame, malformed: Column | None = None, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Return the invalid rows with their raw values and ``rejection_reason``."""
    return tag_rejections(raw, malformed, dialect).where(is_rejected())


def _passes_rules() -> Column:
    # A comparison is null only when a value failed to parse, which a separate rule already catches.
    return ~reduce(or_, (rule.broken for rule in _build_rules()))


def _apply_parsed_values(parsed: DataFrame, dialect: Dialect) -> DataFrame:
    typed_cols = {
        name: (
            col(_PARSED_COLUMNS[name])
            if name in _PARSED_COLUMNS
            else _build_parsers(dialect)[name]
        )
        for name in EVENT_FIELDS
    }
    return parsed.withColumns(typed_cols).drop(*_PARSED_COLUMNS.values())


def flag_valid_rows(raw: DataFrame, dialect: Dialect = DEFAULT_DIALECT) -> DataFrame:
    """Add ``is_valid`` and parse the nine event fields. Missing or unparseable values become null."""
    return _apply_parsed_values(
        _with_parsed_values(raw, dialect).withColumn("is_valid", _passes_rules()),
        dialect,
    )


def valid_rows(raw: DataFrame, dialect: Dialect = DEFAULT_DIALECT) -> DataFrame:
    """Return the rows that pass all rules, with the nine event fields parsed. Does not deduplicate."""
    return _apply_parsed_values(
        _with_parsed_values(raw, dialect).where(_passes_rules()), dialect
    )


def select_raw_ids(raw: DataFrame) -> DataFrame:
    """Select ``event_id``, converting missing or blank IDs to null. No other column is read."""
    return raw.select(_build_parsers(DEFAULT_DIALECT)["event_id"].alias("event_id"))


def validate_groups_strictly(
    raw: DataFrame, *keys: str, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Return a pass/fail result per group, reporting the first rule that any of its rows violates."""
    first_failure = coalesce(
        *(when(bool_or(rule.broken), rule.message) for rule in _build_rules())
    )
    return (
        _with_parsed_values(raw, dialect)
        .groupBy(*keys)
        .agg(row_count("records_read"), first_failure.alias("error_message"))
        .select(
            *keys,
            "records_read",
            col("error_message").isNull().alias("passed"),
            "error_message",
        )
    )


def validate(raw: DataFrame, dialect: Dialect = DEFAULT_DIALECT) -> None:
    """Raise ``ValidationError`` for the first rule that any row violates. Does not modify the data."""
    result = validate_groups_strictly(raw, dialect=dialect).first()
    if not result.passed:
        raise ValidationError(result.error_message)
