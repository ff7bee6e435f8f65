"""Aggregate and rate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, equal_null, lit, try_divide, when

from spendlake.schema import METRICS


def sum_columns(*names: str) -> list[Column]:
    """Sum each column without rounding, preserving its name so that the result can be re-aggregated."""
    return [F.sum(name).alias(name) for name in names]


def sum_metrics() -> list[Column]:
    """Sum impressions, clicks and cost without rounding."""
    return sum_columns(*METRICS)


def row_count(alias: str) -> Column:
    """Count the rows in each group."""
    return count(lit(1)).alias(alias)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two totals, returning 0 if the denominator is 0. Otherwise, nulls propagate."""
    return when(equal_null(denominator, lit(0)), 0.0).otherwise(
        try_divide(numerator, denominator)
    )


def rate_columns() -> dict[str, Column]:
    """Compute click-through rate and cost per click from summed metrics, not by averaging per-event rates."""
    return {"ctr": ratio("clicks", "impressions"), "cpc": ratio("cost", "clicks")}
