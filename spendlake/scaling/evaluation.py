"""Helpers that prevent expensive expressions from being evaluated more than once per row."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns that downstream filters reuse instead of recomputing.

    Catalyst inlines a projected expression into every filter that references it. A generator blocks this
    pushdown, even if it yields a single row, and still runs within whole-stage codegen.
    """
    struct_col = struct(*(expr.alias(name) for name, expr in columns.items()))
    return (
        df.withColumn("_once", struct_col)
        .select("*", inline(array("_once")))
        .drop("_once")
    )
