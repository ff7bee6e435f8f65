"""Connected components of an undirected graph.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which halve long chains in each iteration and never collect a whole component.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    posexplode,
)

from spendlake.scaling.joins import lookup
from spendlake.workspace import Materializer, materialize, scratch_space

_MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(
    edges_df: DataFrame, materializer: Materializer | None = None
) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node in its component. Roots have no row of their own.

    ``edges_df`` has two bigint columns; edge direction and duplicates are ignored. If ``materializer`` is given, the
    result is stored in the caller's scratch space. Otherwise it is materialized and intermediate results are deleted.
    """
    if materializer is None:
        with scratch_space(edges_df.sparkSession, "links") as scratch_materializer:
            return materialize(
                connected_components(edges_df, scratch_materializer), "components"
            )
    node_cols = edges_df.columns
    links_df = materializer(
        _compress_paths_within_partitions(
            edges_df.select(
                greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
            )
        )
    )
    while not _is_forest_of_stars(links_df):
        links_df = materializer(
            _compress_paths_within_partitions(_small_star(_large_star(links_df)))
        )
    return links_df


def _compress_paths_within_partitions(edges_df: DataFrame) -> DataFrame:
    """Link each node to the minimum node reachable within its partition, to reduce the number of iterations."""

    def compress_paths(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [
                batch[col_name].to_numpy()
                for col_name in ("node", "root")
                for batch in buffer
            ]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        pairs = node_indices.reshape(2, -1)
        parents = np.arange(len(nodes))
        while pairs.size:
            np.minimum.at(parents, pairs.max(axis=0), pairs.min(axis=0))
            while not np.array_equal(grandparents := parents[parents], parents):
                parents = grandparents
            pairs = parents[pairs]
            pairs = pairs[:, pairs[0] != pairs[1]]
        roots = nodes[parents]
        return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _MAX_EDGES_IN_MEMORY:
                yield compress_paths(buffer)
                buffer = []
        if buffer:
            yield compress_paths(buffer)

    return edges_df.hint("rebalance", "root").mapInArrow(
        compress_partition, "node bigint, root bigint"
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours_df = (
        edges_df.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .withColumnRenamed("node", "root")
    )
    return lookup(edges_df, min_neighbours_df, ["root"], "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and all of its smaller neighbours to its minimum neighbour."""
    min_neighbours_df = edges_df.groupBy("node").agg(F.min("root").alias("lowest"))
    return (
        lookup(edges_df, min_neighbours_df, ["node"])
        .select(
            explode(array("node", "root")).alias("node"), col("lowest").alias("root")
        )
        .where(col("node") != col("root"))
        .distinct()
    )


def _is_forest_of_stars(edges_df: DataFrame) -> bool:
    """Return True if no node has multiple roots and no root points to another root."""
    endpoints_df = edges_df.select(
        posexplode(array("node", "root")).alias("side", "member")
    )
    degrees_df = endpoints_df.groupBy("member").agg(
        count_if(col("side") == 0).alias("as_node"), count("side").alias("uses")
    )
    return degrees_df.where((col("as_node") > 0) & (col("uses") > 1)).isEmpty()
