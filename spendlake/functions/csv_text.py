"""Column expressions for splitting CSV text into records and fields.

Fields are comma-delimited. A field that starts with a double quote extends to the closing quote and can
contain commas, line breaks and escaped (doubled) quotes. Other quotes and all backslashes are literals.

Spark's CSV reader applies one header to all files in a read, cannot distinguish a short record from one
with empty trailing fields, and cannot split files in multiline mode. All three limitations affect exports,
so they are read as text and parsed with these expressions. Every quantifier is possessive,
which keeps matching linear and avoids stack overflows on long fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_QUOTED_PART = rf'(?:"{_QUOTED_TEXT}"?+)?+'
_FIELD_IN_RECORD = rf"{_QUOTED_PART}[^,]*+"
_FIELD_IN_FILE = rf"{_QUOTED_PART}[^,\n]*+"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte order mark (U+FEFF)."""
    return regexp_replace(text, "\\A\ufeff", "")


def strip_carriage_return(record: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )


def split_records(file_text: Column) -> Column:
    """Split file contents into an array of records without their trailing line feeds."""
    record_pattern = (
        rf'(?!\z)([^"\n]*+|{_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+)(?:\n|\z)'
    )
    return regexp_extract_all(file_text, lit(record_pattern), 1)


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted values, preserving an empty trailing field."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"({_FIELD_IN_RECORD}),"), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"')
    inner = field.substr(lit(2), length(field) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def ends_inside_quotes(text: Column) -> Column:
    """Check whether the text ends in an unterminated quoted field. The text must start at a record boundary."""
    return text.contains('"') & text.rlike(
        rf'\A(?:{_FIELD_IN_RECORD},)*+"{_QUOTED_TEXT}\z'
    )
