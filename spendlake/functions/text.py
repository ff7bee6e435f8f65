"""Column expressions for normalizing strings and handling missing or blank values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, regexp_replace, translate, trim, when

# Missing-value markers written by spreadsheets and dataframe tools. Matched exactly.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_VISIBLE_CHARACTER = r"[^\p{IsWhite_Space}\x1c-\x1f]"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def quoted_col(column_name: str) -> Column:
    """Reference a column by its literal name, since export headers can contain dots or backticks."""
    return col("`" + column_name.replace("`", "``") + "`")


def null_if_missing(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace missing-value tokens with null, leaving other values unchanged."""
    return when(~text.isin(*tokens), text)


def is_blank(text: Column) -> Column:
    """Check whether the text contains only Unicode whitespace or ASCII separator control characters."""
    return ~text.rlike(_VISIBLE_CHARACTER)


def is_present(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Check that the text is neither missing nor blank. Never returns null."""
    return text.isNotNull() & ~text.isin(*tokens) & ~is_blank(text)


def normalize_text(text: Column) -> Column:
    """Trim spaces and lowercase ASCII letters. Other letters keep their case, regardless of locale."""
    return translate(trim(text), _UPPER_CASE, _UPPER_CASE.lower())


def fold_id(text: Column) -> Column:
    """Apply ``normalize_text`` and strip leading zeros from all-digit IDs."""
    return regexp_replace(normalize_text(text), r"\A(?=\d++\z)0+(?=\d)", "")


def join_labels(separator: str, conditions: dict[str, Column]) -> Column:
    """Concatenate the labels whose condition is true, in order. Returns an empty string if none match."""
    return concat_ws(
        separator, *(when(condition, label) for label, condition in conditions.items())
    )
