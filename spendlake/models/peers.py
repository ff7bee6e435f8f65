"""Nearest-neighbor search over campaigns by cosine similarity of spend per channel and country.

Campaigns are partitioned into Voronoi cells around about sqrt(n) pivots. Each campaign searches its own
shard first, then probes only the cells that could contain a significantly closer peer. Few cells qualify,
regardless of the number of campaigns. All qualifying cells are probed, so each returned similarity is
within ``tolerance`` of the exact result.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    xxhash64,
)

from spendlake.functions.measures import sum_columns
from spendlake.functions.numbers import constant_array
from spendlake.models.profile_blocks import Cells, find_top_matches, project_profiles
from spendlake.operators.trends import filter_named_campaigns
from spendlake.scaling.ranking import top_n_per_group
from spendlake.schema import MARKET_KEYS
from spendlake.workspace import checkpoint

# Pivots and bounding boxes are sent to every task: at most 4,096 x 256 x 3 doubles, or 25 MB.
_MAX_CELLS = 4_096

# Target number of campaigns held in memory per task. Larger cells are split into shards of about this size.
SHARD_SIZE = 2_000

_PROFILE_SCHEMA = "entity_id string, markets array<bigint>, weights array<double>"
_MATCHES_SCHEMA = "peers array<string>, similarities array<double>"


def find_nearest_peers(
    events: DataFrame,
    count: int = 5,
    tolerance: float = 0.01,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``count`` peers for each campaign with spend, with their exact ``similarity`` and ``peer_rank``."""
    profiles = checkpoint(_build_spend_profiles(events))
    pivots = _sample_pivots(profiles)
    assigned = checkpoint(_assign_cells(profiles, pivots))
    sizes = _cell_sizes(assigned, len(pivots))
    cells = _compute_bounding_boxes(assigned, pivots, sizes)
    local_matches = checkpoint(
        _search_local_shard(assigned, cells, 1 + sizes // shard_size, count, tolerance)
    )

    # Identical profiles are interchangeable, so keep only count + 1: one may be the query campaign itself.
    candidates = checkpoint(
        top_n_per_group(
            assigned, ["markets", "weights"], ["entity_id"], count + 1, "copy_no"
        )
    )
    remote_matches = _search_other_shards(
        local_matches,
        candidates,
        1 + _cell_sizes(candidates, len(pivots)) // shard_size,
        count,
    )
    pairs = (
        local_matches.unionByName(remote_matches, allowMissingColumns=True)
        .select(
            "entity_id",
            inline(arrays_zip("peers", "similarities")).alias(
                "peer_entity_id", "similarity"
            ),
        )
        .where(col("peer_entity_id") != col("entity_id"))
        .groupBy("entity_id", "peer_entity_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    ranked = top_n_per_group(
        pairs, ["entity_id"], [desc("similarity"), "peer_entity_id"], count, "peer_rank"
    )
    return ranked.select("entity_id", "peer_rank", "peer_entity_id", "similarity")


def _build_spend_profiles(events: DataFrame) -> DataFrame:
    market_hash = xxhash64(to_json(struct(*MARKET_KEYS))).alias("market")
    return (
        filter_named_campaigns(events)
        .where(col("cost") > 0)
        .groupBy("entity_id", *MARKET_KEYS)
        .agg(*sum_columns("cost"))
        .groupBy("entity_id")
        .agg(
            sort_array(collect_list(struct(market_hash, "cost"))).alias("spend"),
            sqrt(F.sum(col("cost") ** 2)).alias("length"),
        )
        .select(
            "entity_id",
            col("spend.market").alias("markets"),
            transform("spend.cost", lambda cost: cost / col("length")).alias("weights"),
        )
    )


def _sample_pivots(profiles: DataFrame) -> np.ndarray:
    sample_size = min(_MAX_CELLS, math.isqrt(profiles.count()))
    sample = (
        profiles.orderBy(xxhash64("entity_id")).limit(sample_size).toArrow().to_pandas()
    )
    return (
        np.unique(project_profiles(sample), axis=0) if sample_size else np.zeros((0, 0))
    )


def _assign_cells(profiles: DataFrame, pivots: np.ndarray) -> DataFrame:
    def assign_nearest_pivot(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks:
            yield block.assign(cell=(project_profiles(block) @ pivots.T).argmax(axis=1))

    return profiles.mapInPandas(assign_nearest_pivot, f"{_PROFILE_SCHEMA}, cell int")


def _cell_sizes(assigned: DataFrame, num_cells: int) -> np.ndarray:
    counts = dict(assigned.groupBy("cell").count().collect())
    return np.array([counts.get(cell, 0) for cell in range(num_cells)], "int64")


def _compute_bounding_boxes(
    assigned: DataFrame, pivots: np.ndarray, sizes: np.ndarray
) -> Cells:
    def compute_partition_bounds(
        blocks: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        low = np.ones_like(pivots)
        high = np.zeros_like(pivots)
        counts = np.zeros(len(pivots), "int64")
        for block in blocks:
            cell = block["cell"].to_numpy()
            points = project_profiles(block)
            np.minimum.at(low, cell, points)
            np.maximum.at(high, cell, points)
            np.add.at(counts, cell, 1)
        cell, axis = np.nonzero(high)
        yield pd.DataFrame(
            {
                "cell": cell,
                "axis": axis,
                "low": low[cell, axis],
                "high": high[cell, axis],
                "seen": counts[cell],
            }
        )

    bounds = (
        assigned.mapInPandas(
            compute_partition_bounds,
            "cell int, axis int, low double, high double, seen bigint",
        )
        .groupBy("cell", "axis")
        .agg(
            F.min("low").alias("low"), F.max("high").alias("high"), *sum_columns("seen")
        )
        .toArrow()
        .to_pandas()
    )
    low = np.zeros_like(pivots)
    high = np.zeros_like(pivots)
    high[bounds["cell"], bounds["axis"]] = bounds["high"]
    # Partitions omit a cell's all-zero axes, so an incomplete row count means the lower bound is zero.
    low[bounds["cell"], bounds["axis"]] = bounds["low"].where(
        bounds["seen"] == sizes[bounds["cell"]], 0.0
    )
    return Cells(pivots, low, high)


def _shard_count(shards_per_cell: np.ndarray) -> Column:
    return constant_array(shards_per_cell.tolist(), "int")[col("cell")]


def _shard_id(shards_per_cell: np.ndarray) -> Column:
    return pmod(F.hash("entity_id"), _shard_count(shards_per_cell))


def _search_local_shard(
    assigned: DataFrame,
    cells: Cells,
    shards_per_cell: np.ndarray,
    count: int,
    tolerance: float,
) -> DataFrame:
    """Return each campaign's nearest peers within its own shard and the cells left to probe."""

    def search_shard(shard: pd.DataFrame) -> pd.DataFrame:
        local_cell = shard["cell"].iloc[0]
        matches = find_top_matches(shard, shard, count)
        probe_mask = cells.that_could_exceed(
            project_profiles(shard),
            local_cell,
            np.stack(matches["similarities"]).min(axis=1) + tolerance,
        )
        probe_mask[:, local_cell] &= shards_per_cell[local_cell] > 1
        return matches.assign(
            visits=np.split(
                np.nonzero(probe_mask)[1], np.cumsum(probe_mask.sum(axis=1))[:-1]
            )
        )

    schema = (
        f"{_PROFILE_SCHEMA}, cell int, shard int, {_MATCHES_SCHEMA}, visits array<int>"
    )
    return (
        assigned.withColumn("shard", _shard_id(shards_per_cell))
        .groupBy("cell", "shard")
        .applyInPandas(search_shard, schema)
    )


def _search_other_shards(
    local_matches: DataFrame,
    candidates: DataFrame,
    shards_per_cell: np.ndarray,
    count: int,
) -> DataFrame:
    """Return the nearest peers in each probed shard. Tasks buffer one shard at a time and stream its queries."""
    group_keys = ["cell", "shard", "is_visitor"]

    def search_partition(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer_key, buffer = None, None
        for block in blocks:
            for (cell, shard, is_query), group in block.groupby(group_keys, sort=False):
                if not is_query:
                    buffer = (
                        pd.concat([buffer, group])
                        if buffer_key == (cell, shard)
                        else group
                    )
                    buffer_key = (cell, shard)
                elif buffer_key == (cell, shard):
                    matches = find_top_matches(group, buffer, count)
                    has_better_match = (
                        np.stack(matches["similarities"]).max(axis=1)
                        > matches["worst_at_home"]
                    )
                    yield matches.loc[
                        has_better_match, ["entity_id", "peers", "similarities"]
                    ]

    sharded_candidates = candidates.withColumns(
        {"shard": _shard_id(shards_per_cell), "is_visitor": lit(False)}
    )
    queries = (
        local_matches.withColumn("worst_at_home", array_min("similarities"))
        .select(
            "entity_id",
            "markets",
            "weights",
            "worst_at_home",
            explode("visits").alias("cell"),
        )
        .withColumn(
            "shard", explode(sequence(lit(0), _shard_count(shards_per_cell) - 1))
        )
        .withColumn("is_visitor", lit(True))
    )
    combined = sharded_candidates.unionByName(queries, allowMissingColumns=True)
    sorted_rows = combined.repartition("cell", "shard").sortWithinPartitions(group_keys)
    return sorted_rows.mapInPandas(
        search_partition, f"entity_id string, {_MATCHES_SCHEMA}"
    )
