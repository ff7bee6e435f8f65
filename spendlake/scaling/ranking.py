"""Distributed ranking that avoids processing an entire table or group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, monotonically_increasing_id, shiftright

from spendlake.functions.numbers import constant_array
from spendlake.workspace import checkpoint

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    For ``n`` up to 1000, Spark applies the group limit in every task before the shuffle, so a skewed
    group shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def sort_with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], row_number_col: str
) -> DataFrame:
    """Sort by ``order_by`` and add consecutive row numbers starting at 1, using one distributed sort."""
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(row_number_col, monotonically_increasing_id())
    )
    partition_id = shiftright(row_number_col, _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    local_index = col(row_number_col).bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.withColumn(
        row_number_col,
        get(constant_array(list(offsets), "bigint"), partition_id) + local_index,
    )
