"""Column expressions for parsing, dividing and rounding numbers."""

import json
import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    from_json,
    get,
    greatest,
    least,
    lit,
    nullif,
    pmod,
    rint,
    shiftright,
    sort_array,
    try_divide,
    when,
)

# Spark's cast alone would also accept "1d", "0x1p3", "inf" and "NaN".
_DECIMAL_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"


def null_if_out_of_range(value: Column, low: Column, high: Column) -> Column:
    """Return the value if it is strictly between the bounds, else null. Unlike ``when``, evaluates it only once."""
    return nullif(nullif(least(greatest(value, low), high), low), high)


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation into a finite double, returning null for anything else."""
    number = when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    return null_if_out_of_range(number, lit(-math.inf), lit(math.inf))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def round_money(amount: Column | str) -> Column:
    """Round a monetary amount to two decimal places."""
    return F.round(amount, 2)


def to_cents(amount: Column) -> Column:
    """Convert a monetary amount to integer cents."""
    return F.round(amount * 100).try_cast("bigint")


def whole_count(total: Column | str) -> Column:
    """Round a sum of possibly fractional counts to an integer using half-even rounding."""
    return rint(total).try_cast("bigint")


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact beyond the 53-bit precision of a double."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def array_median(values: Column) -> Column:
    """Return the median of a small array, or null if it is empty. Averages the middle two values for even sizes."""
    sorted_values = sort_array(values)
    size = F.size(values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def constant_array(values: Iterable[object], element_type: str) -> Column:
    """Build an array literal, sending the values in one JVM call instead of one per element as ``lit`` does."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
