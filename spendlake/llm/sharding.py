"""Partition rows with similar metadata into shards of near-equal byte size, using a k-d tree (Bentley 1975).

All nodes at the same depth are split together. A node's weighted median is found by iterative histogram refinement,
so rows are never sorted or collected, and only one summary row per node reaches the driver. The fitted tree is a
plain column expression, so assigning rows to shards needs no shuffle.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    shiftleft,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, TimestampType

from spendlake.functions.numbers import constant_array, null_if_out_of_range
from spendlake.llm.frames import (
    join_lookup,
    count_or_zero,
    evaluate_once,
    unique_column_name,
)
from spendlake.workspace import cached

# A row's sort key packs its coordinate, a hash of all its dimension values, and a hash of its ID. This lets a split
# separate rows that tie in one or all dimensions, while rows at the same point stay adjacent.
_COORDINATE_BITS = 22
_POINT_BITS = 16
_ID_BITS = 24
_TIEBREAK_BITS = _POINT_BITS + _ID_BITS
_HISTOGRAM_BITS = 8
_NUM_STRIPES = 64

_SPLIT_SCHEMA = "struct<dimension: int, cut: bigint, right: int>"
_SEARCH_SCHEMA = (
    "struct<dimension: int, low: bigint, high: bigint, goal: double, shift: int>"
)


@dataclass(frozen=True)
class _Split:
    """Rows whose key along ``dimension`` exceeds ``cut`` go to node ``right``. A node's ID is that of its first leaf."""

    dimension: int
    cut: int
    right: int


@dataclass(frozen=True)
class _SplitSearch:
    """Search state for a split along ``dimension``, located ``goal`` bytes into the key range ``low`` to ``high``."""

    dimension: int
    low: int
    high: int
    goal: float
    shift: int

    @classmethod
    def between(cls, low: int, high: int, dimension: int, target_bytes: float) -> Self:
        """Create a search whose bins ignore a key's lowest ``shift`` bits. A point spans one bin until no others remain."""
        differing_bits = (low ^ high).bit_length()
        shift = max(
            differing_bits - _HISTOGRAM_BITS,
            _ID_BITS if differing_bits > _ID_BITS else 0,
        )
        return cls(dimension, low, high, target_bytes, shift)


@dataclass(frozen=True)
class KdTree:
    """A fitted partition of the metadata space into ``shards`` leaves."""

    shards: int
    _values: Sequence[Column]
    _ranges: Sequence[tuple[float, float]]
    _levels: Sequence[dict[int, _Split]] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        dimensions: Sequence[Column | str],
        size: Column | str,
        *,
        target_bytes: int | None = None,
        shards: int | None = None,
        tolerance: float = 0.005,
    ) -> Self:
        """Fit a tree with about ``target_bytes`` per leaf, or with exactly ``shards`` leaves.

        A node is split along the dimension in which it spans the largest fraction of the table's range. Numbers and
        timestamps keep their order; other values are categorical. Null and non-finite numbers sort lowest, and a
        null or negative size counts as 0. A node with an odd number of leaves is split proportionally, not in half.

        Each split misses its target by at most ``tolerance`` of a shard or half the largest row, whichever is greater.
        Rows with equal metadata stay together unless that would exceed this bound; rows that also have the same
        ``doc_id``, including null, always do. With fewer rows than shards, some shards are empty.
        """
        if (
            (target_bytes is None) == (shards is None)
            or (target_bytes or shards or 0) < 1
            or not dimensions
        ):
            raise ValueError(
                "Give at least one dimension, and a positive target_bytes or shards but not both"
            )
        values = [_dimension_to_double(df, dimension) for dimension in dimensions]
        names = [f"value_{index}" for index in range(len(values))]
        with cached(
            df.select("doc_id", count_or_zero(size), *values).toDF(
                "doc_id", "size", *names
            )
        ) as points:
            total_bytes, max_row_bytes, *ranges = points.agg(
                F.sum("size"), F.max("size"), *map(_min_max, names)
            ).first()
            shards = shards or max(math.ceil((total_bytes or 0) / target_bytes), 1)
            tree = cls(
                shards,
                [col(name) for name in names],
                [(low or 0.0, high or 0.0) for low, high in ranges],
            )
            leaf_counts = {0: shards} if total_bytes else {}
            while leaf_counts := {
                node: count for node, count in leaf_counts.items() if count > 1
            }:
                with cached(
                    tree.assign(points).select(
                        "shard", "size", tree._sort_keys().alias("keys")
                    )
                ) as assigned_df:
                    splits = _split_nodes(
                        assigned_df,
                        len(names),
                        leaf_counts,
                        tolerance * total_bytes / shards,
                        max_row_bytes,
                    )
                tree = replace(tree, _levels=(*tree._levels, splits))
                left_counts = {node: leaf_counts[node] // 2 for node in splits}
                leaf_counts = left_counts | {
                    split.right: leaf_counts[node] - left_counts[node]
                    for node, split in splits.items()
                }
        return replace(tree, _values=values)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a zero-based ``shard`` column. Rows not seen during fitting are assigned to the leaf they fall in."""
        levels = [_to_node_list(splits, self.shards) for splits in self._levels]

        def find_leaf(keys: Column) -> Column:
            def descend(node: Column, splits: Column) -> Column:
                split = splits[node]
                return when(
                    get(keys, split["dimension"]) > split["cut"], split["right"]
                ).otherwise(node)

            return aggregate(
                constant_array(levels, f"array<{_SPLIT_SCHEMA}>"), lit(0), descend
            )

        return df.withColumn("shard", evaluate_once(self._sort_keys(), find_leaf))

    def _sort_keys(self) -> Column:
        """Return an array column with one sort key per dimension."""
        point_hash = shiftleft(
            pmod(xxhash64(*self._values), lit(1 << _POINT_BITS)), _ID_BITS
        )
        tiebreaker = point_hash + pmod(xxhash64("doc_id"), lit(1 << _ID_BITS))
        coordinates = (
            _quantize_coordinate(value, *bounds)
            for value, bounds in zip(self._values, self._ranges)
        )
        return array(
            *(
                shiftleft(coordinate, _TIEBREAK_BITS) + tiebreaker
                for coordinate in coordinates
            )
        )


def _split_nodes(
    assigned_df: DataFrame,
    num_dimensions: int,
    leaf_counts: dict[int, int],
    tolerance_bytes: float,
    max_row_bytes: int,
) -> dict[int, _Split]:
    """Split each non-empty node in ``leaf_counts``, within ``tolerance_bytes`` of its target where possible."""
    key_ranges = array(
        *(_min_max(col("keys")[index]) for index in range(num_dimensions))
    )
    searches, splits = {}, {}
    for node, node_bytes, ranges in (
        assigned_df.groupBy("shard").agg(F.sum("size"), key_ranges).collect()
    ):
        if node in leaf_counts and node_bytes:
            widths = [
                (high >> _TIEBREAK_BITS) - (low >> _TIEBREAK_BITS)
                for low, high in ranges
            ]
            widest_dim = widths.index(max(widths))
            searches[node] = _SplitSearch.between(
                *ranges[widest_dim],
                widest_dim,
                node_bytes * (leaf_counts[node] // 2) / leaf_counts[node],
            )
    while searches:
        next_searches = {}
        for node, bytes_before, bin_bytes, low, high in _find_quantile_bins(
            assigned_df, searches
        ):
            search = searches[node]
            undershoot = search.goal - bytes_before
            overshoot = bytes_before + bin_bytes - search.goal
            max_error = (
                max(tolerance_bytes, max_row_bytes / 2)
                if low >> _ID_BITS == high >> _ID_BITS
                else tolerance_bytes
            )
            if min(undershoot, overshoot) <= max_error or low == high:
                splits[node] = _Split(
                    search.dimension,
                    low - 1 if undershoot < overshoot else high,
                    node + leaf_counts[node] // 2,
                )
            else:
                next_searches[node] = _SplitSearch.between(
                    low, high, search.dimension, undershoot
                )
        searches = next_searches
    return splits


def _find_quantile_bins(
    assigned_df: DataFrame, searches: dict[int, _SplitSearch]
) -> list[Row]:
    """Return, for each node, the histogram bin in which the cumulative size reaches the target."""
    key = col("key")
    search = get(
        constant_array(_to_node_list(searches, max(searches) + 1), _SEARCH_SCHEMA),
        col("shard"),
    )
    return (
        assigned_df.withColumn("key", get("keys", search["dimension"]))
        .where(key.between(search["low"], search["high"]))
        .groupBy(
            "shard", call_function("shiftright", key, search["shift"]).alias("bin")
        )
        .agg(
            F.sum("size").alias("weight"),
            F.min(key).alias("low"),
            F.max(key).alias("high"),
        )
        .withColumn(
            "before",
            F.sum("weight").over(Window.partitionBy("shard").orderBy("bin"))
            - col("weight"),
        )
        .where(
            (col("before") < search["goal"])
            & (search["goal"] <= col("before") + col("weight"))
        )
        .select("shard", "before", "weight", "low", "high")
        .collect()
    )


def _to_node_list(
    entries: Mapping[int, _Split | _SplitSearch], num_nodes: int
) -> list[dict | None]:
    return [
        asdict(entries[node]) if node in entries else None for node in range(num_nodes)
    ]


def with_slots(sharded_df: DataFrame) -> DataFrame:
    """Add ``slot``, a gapless zero-based row number within each shard, in a pseudorandom order based on ``doc_id``.

    Each shard is hashed into stripes so that tasks can number it in parallel. Rows with the same ID get adjacent slots.
    """
    stripe_col = unique_column_name(sharded_df, "stripe")
    offset_col = unique_column_name(sharded_df, "start")
    stripe_index = pmod(xxhash64("doc_id", "shard"), lit(_NUM_STRIPES))
    striped_df = sharded_df.withColumn(
        stripe_col, struct("shard", stripe_index.alias("place"))
    )
    rows_before = F.sum("count").over(
        Window.partitionBy("key.shard").orderBy("key.place")
    ) - col("count")
    offsets_df = (
        striped_df.groupBy(col(stripe_col).alias("key"))
        .count()
        .withColumn("value", rows_before)
    )
    row_number = F.row_number().over(
        Window.partitionBy(stripe_col).orderBy(xxhash64("doc_id"), "doc_id")
    )
    numbered_df = join_lookup(
        striped_df, col(stripe_col), offsets_df, offset_col
    ).withColumn("slot", col(offset_col) + row_number - 1)
    return numbered_df.drop(stripe_col, offset_col)


def write_shards(df: DataFrame, tree: KdTree, path: str) -> None:
    """Write the rows to a new directory, one Parquet file per shard, using a single shuffle."""
    tree.assign(df).repartitionById(tree.shards, "shard").write.partitionBy(
        "shard"
    ).parquet(path)


def _dimension_to_double(df: DataFrame, dimension: Column | str) -> Column:
    value = col(dimension) if isinstance(dimension, str) else dimension
    if isinstance(df.select(value).schema[0].dataType, NumericType | TimestampType):
        return null_if_out_of_range(value.cast("double"), lit(-math.inf), lit(math.inf))
    return xxhash64(value).cast("double")


def _min_max(value: Column | str) -> Column:
    return struct(F.min(value).alias("low"), F.max(value).alias("high"))


def _quantize_coordinate(value: Column, low: float, high: float) -> Column:
    normalized = least(
        greatest(try_divide(value - low, lit(high - low)), lit(0.0)), lit(1.0)
    )
    return floor(normalized * ((1 << _COORDINATE_BITS) - 1))
