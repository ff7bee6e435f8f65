"""Exact weighted quantiles without sorting or collecting an entire group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    floor,
    lag,
    log2,
    when,
)

from spendlake.functions.measures import row_count, sum_columns
from spendlake.scaling.groups import OrderedGroupWindow
from spendlake.scaling.joins import lookup
from spendlake.workspace import checkpoint, materialize

# Doubles span about 2,100 powers of two, so a group's histogram has at most about 135,000 bins.
_BINS_PER_DOUBLING = 64


def weighted_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    weight: Column,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return, per group, the smallest value whose cumulative weight fraction reaches each probability.

    Values must be non-negative and weights positive. The result has one column per entry of ``probabilities``,
    plus ``row_count`` and ``total_weight``. The first pass builds a logarithmic histogram for each group
    and finds the bins containing the quantiles; the second pass sorts only the values in those bins.
    """
    binned_df = df.select(
        *keys, value.alias("value"), weight.alias("weight")
    ).withColumn("bin", floor(log2("value") * _BINS_PER_DOUBLING))
    bin_keys = [*keys, "bin"]
    quantile_bins_df = materialize(
        _find_quantile_bins(binned_df, keys, probabilities), "quantile-bins"
    )
    candidates_df = (
        lookup(binned_df, quantile_bins_df.select(bin_keys), bin_keys, "left_semi")
        .groupBy(*bin_keys, "value")
        .agg(*sum_columns("weight"))
    )
    running_weights = OrderedGroupWindow.of(
        checkpoint(candidates_df), bin_keys, ["value"]
    ).with_running_sums(in_bin=col("weight"))

    def build_quantile_expr(name: str, prob: float) -> Column:
        meets_threshold = col("below") + col("in_bin") >= prob * col("total_weight")
        # Fall back to the bin's maximum if floating-point summation order leaves its sum just below the threshold.
        bin_max = F.max(when(col(name), col("value")))
        return coalesce(
            F.min(when(col(name) & meets_threshold, col("value"))), bin_max
        ).alias(name)

    return (
        lookup(running_weights.rows(), quantile_bins_df, bin_keys)
        .groupBy(*keys, "row_count", "total_weight")
        .agg(*(build_quantile_expr(name, prob) for name, prob in probabilities.items()))
    )


def _find_quantile_bins(
    binned_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the bins containing a quantile, with the total weight of preceding bins and one flag per quantile."""
    bin_window = Window.partitionBy(*keys).orderBy("bin")
    total = col("total_weight")
    quantile_flags = {
        name: (col("below") < prob * total) & (col("through") >= prob * total)
        for name, prob in probabilities.items()
    }
    group_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        binned_df.groupBy(*keys, "bin")
        .agg(row_count("row_count"), *sum_columns("weight"))
        .select(
            *keys,
            "bin",
            F.sum("row_count").over(group_window).alias("row_count"),
            F.sum("weight").over(group_window).alias("total_weight"),
            F.sum("weight").over(bin_window).alias("through"),
        )
        .withColumn("below", lag("through", default=0).over(bin_window))
        .withColumns(quantile_flags)
        .where(array_contains(array(*quantile_flags), True))
    )
