"""Skew-tolerant window functions for groups of any size.

A Spark window sorts each group in one task. ``OrderedGroupWindow`` does the same for ordinary groups, but
range-partitions a hot key's rows into consecutive slices, evaluates each slice in a separate task and
propagates one small aggregate per slice to the group's other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    first,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from spendlake.scaling.joins import lookup
from spendlake.workspace import checkpoint

MIN_HOT_ROWS_SETTING = "spark.spendlake.minHotRows"
DEFAULT_MIN_HOT_ROWS = 10_000

_SAMPLES_PER_HOT_KEY = 50
_MIN_TASKS = 8
_SLICE = "_slice"
_UNSLICED = -1


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys with more than one task's share of rows, or None if there are none.

    Key frequencies are estimated from a small sample. The predicate only controls partitioning, so
    an inaccurate estimate affects performance but never correctness.
    """
    conf = df.sparkSession.conf
    num_tasks = max(int(conf.get("spark.sql.shuffle.partitions")), _MIN_TASKS)
    min_rows = int(conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))
    sample_fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    key_hash = xxhash64(*keys)
    sample_df = df.select(key_hash.alias("key_hash")).sample(sample_fraction, seed=0)
    # Fewer than num_tasks keys can exceed one task's share, and the rollup's grand total sorts first.
    top_counts = (
        sample_df.rollup("key_hash").count().orderBy(desc("count")).take(num_tasks + 1)
    )
    if not top_counts:
        return None
    threshold = max(top_counts[0]["count"] / num_tasks, min_rows * sample_fraction)
    hot_hashes = [
        row.key_hash
        for row in top_counts
        if row.key_hash is not None and row["count"] > threshold
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class OrderedGroupWindow:
    """A window over ordered groups of rows. Create it with ``of`` and get the result with ``rows``."""

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _has_slices: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        key_source: DataFrame | None = None,
    ) -> Self:
        """Create a window over ``df`` partitioned by ``keys``. With no keys, all rows form one group.

        The ``order_by`` columns sort ascending, nulls first, and must uniquely identify rows within a group.
        If given, ``key_source`` is sampled for hot keys instead: a cheaper DataFrame with similar keys.
        """
        is_hot = (
            find_hot_keys(df if key_source is None else key_source, keys)
            if keys
            else lit(True)
        )
        if is_hot is None:
            return cls(df, tuple(keys), tuple(order_by), False)
        hot_df = (
            df.where(is_hot)
            .repartitionByRange(*keys, *order_by)
            .withColumn(_SLICE, spark_partition_id())
        )
        non_hot_df = df.where(~is_hot).withColumn(_SLICE, lit(_UNSLICED))
        # Range boundaries are resampled on each evaluation; checkpoint to keep slice assignments stable.
        return cls(
            checkpoint(hot_df).unionByName(non_hot_df),
            tuple(keys),
            tuple(order_by),
            True,
        )

    def rows(self) -> DataFrame:
        """Return the DataFrame with all columns added so far."""
        return self._rows.drop(_SLICE)

    def where(self, condition: Column) -> Self:
        """Filter the rows used by subsequent window operations."""
        return replace(self, _rows=self._rows.where(condition))

    def with_totals(self, **exprs: Column) -> Self:
        """Add the sum of each expression over the whole group."""
        return self._with_windowed(
            exprs,
            within_slice=lambda expr, window: F.sum(expr).over(
                _unbounded_frame(window)
            ),
            summarize=F.sum,
            carry=lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
            combine=lambda local, carried: coalesce(carried, local),
        )

    def with_running_sums(self, **exprs: Column) -> Self:
        """Add the running sum of each expression within the group. Values must not be null."""
        return self._with_windowed(
            exprs,
            within_slice=lambda expr, window: F.sum(expr).over(
                _cumulative_frame(window)
            ),
            summarize=F.sum,
            carry=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
            combine=lambda local, carried: local + coalesce(carried, lit(0)),
        )

    def with_lowest(self, **exprs: Column) -> Self:
        """Add the running minimum of each expression within the group."""
        return self._with_windowed(
            exprs,
            within_slice=lambda expr, window: F.min(expr).over(
                _cumulative_frame(window)
            ),
            summarize=F.min,
            carry=lambda summary, window: F.min(summary).over(_preceding_frame(window)),
            combine=least,
        )

    def with_first(self, **exprs: Column) -> Self:
        """Add the first non-null value of each expression from the start of the group to the current row."""
        return self._with_windowed(
            exprs,
            within_slice=lambda expr, window: first(expr, ignorenulls=True).over(
                _cumulative_frame(window)
            ),
            summarize=lambda expr: min_by(
                expr, when(expr.isNotNull(), struct(*self._order))
            ),
            carry=lambda summary, window: first(summary, ignorenulls=True).over(
                _preceding_frame(window)
            ),
            combine=lambda local, carried: coalesce(carried, local),
        )

    def with_latest(self, **exprs: Column) -> Self:
        """Add the last non-null value of each expression in the group up to the current row (forward fill)."""
        return self._with_windowed(
            exprs,
            within_slice=lambda expr, window: last(expr, ignorenulls=True).over(
                _cumulative_frame(window)
            ),
            summarize=lambda expr: max_by(
                expr, when(expr.isNotNull(), struct(*self._order))
            ),
            carry=lambda summary, window: last(summary, ignorenulls=True).over(
                _preceding_frame(window)
            ),
            combine=coalesce,
        )

    def with_previous(self, **exprs: Column) -> Self:
        """Add each expression's value from the previous row (lag), or null for the group's first row."""
        return self._with_neighbour(exprs, lag, max_by)

    def with_next(self, **exprs: Column) -> Self:
        """Add each expression's value from the next row (lead), or null for the group's last row."""
        return self._with_neighbour(exprs, lead, min_by)

    def _with_neighbour(
        self, exprs: dict[str, Column], offset_fn: Callable, boundary_agg: Callable
    ) -> Self:
        # Wrap values in a struct to distinguish a null value from a missing adjacent row within the slice.
        wrapped = self._with_windowed(
            {name: struct(expr.alias("value")) for name, expr in exprs.items()},
            within_slice=lambda expr, window: offset_fn(expr).over(window),
            summarize=lambda expr: boundary_agg(expr, struct(*self._order)),
            carry=lambda summary, window: offset_fn(summary).over(window),
            combine=coalesce,
        )
        return replace(
            wrapped,
            _rows=wrapped._rows.withColumns(
                {name: col(name)["value"] for name in exprs}
            ),
        )

    def _with_windowed(
        self,
        exprs: dict[str, Column],
        within_slice: Callable[[Column, WindowSpec], Column],
        summarize: Callable[[Column], Column],
        carry: Callable[[Column, WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> Self:
        slice_keys = (*self._keys, _SLICE) if self._has_slices else self._keys
        slice_window = Window.partitionBy(*slice_keys).orderBy(*self._order)
        local_exprs = {
            name: within_slice(expr, slice_window) for name, expr in exprs.items()
        }
        if not self._has_slices:
            return replace(self, _rows=self._rows.withColumns(local_exprs))

        carry_cols = {name: f"_carried_{name}" for name in exprs}
        cross_slice_window = Window.partitionBy(*self._keys).orderBy(_SLICE)
        # Safe to broadcast: at most one row per range partition plus one per hot key, regardless of data size.
        summaries_df = (
            self._rows.where(col(_SLICE) != _UNSLICED)
            .groupBy(*slice_keys)
            .agg(
                *(
                    summarize(expr).alias(carry_cols[name])
                    for name, expr in exprs.items()
                )
            )
            .withColumns(
                {
                    column: carry(col(column), cross_slice_window)
                    for column in carry_cols.values()
                }
            )
        )
        joined_df = lookup(
            self._rows.withColumns(local_exprs),
            broadcast(summaries_df),
            slice_keys,
            "left",
        )
        combined_exprs = {
            name: combine(col(name), col(carry_cols[name])) for name in exprs
        }
        return replace(
            self, _rows=joined_df.withColumns(combined_exprs).drop(*carry_cols.values())
        )
