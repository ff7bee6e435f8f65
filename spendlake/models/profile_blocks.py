"""Per-task matrix operations on bounded blocks of spend profiles.

Each block stores one sparse, L2-normalized vector per campaign in the ``markets`` and ``weights`` columns.
"""

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle

PROJECTION_DIMENSIONS = 256

_POINT_BATCH_SIZE = 256
_BOX_BATCH_SIZE = 4_096

# Pickle this module by value into task closures so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _to_coo_arrays(block: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = np.repeat(
        np.arange(len(block)), [len(markets) for markets in block["markets"]]
    )
    return (
        rows,
        np.concatenate(list(block["markets"])),
        np.concatenate(list(block["weights"])),
    )


def project_profiles(block: pd.DataFrame) -> np.ndarray:
    """Hash profiles into fixed-width dense vectors. This preserves L2 norms and never lowers cosine similarity."""
    rows, markets, weights = _to_coo_arrays(block)
    squared_weights = np.zeros((len(block), PROJECTION_DIMENSIONS))
    np.add.at(squared_weights, (rows, markets % PROJECTION_DIMENSIONS), weights**2)
    return np.sqrt(squared_weights)


def find_top_matches(
    queries: pd.DataFrame, candidates: pd.DataFrame, count: int
) -> pd.DataFrame:
    """Return the top ``count`` candidates per query by exact cosine similarity, scoring self-matches as -1."""
    market_index = pd.Index(np.unique(_to_coo_arrays(candidates)[1]))

    def to_dense(block: pd.DataFrame) -> np.ndarray:
        rows, markets, weights = _to_coo_arrays(block)
        vectors = np.zeros((len(block), len(market_index) + 1))
        vectors[rows, market_index.get_indexer(markets)] = weights
        return vectors[:, :-1]

    similarities = np.minimum(to_dense(queries) @ to_dense(candidates).T, 1.0)
    self_indices = pd.Index(candidates["entity_id"]).get_indexer(queries["entity_id"])
    similarities[self_indices >= 0, self_indices[self_indices >= 0]] = -1.0
    k = min(count, len(candidates))
    top_indices = np.argpartition(-similarities, k - 1, axis=1)[:, :k]
    peer_ids = candidates["entity_id"].to_numpy()[top_indices]
    return queries.assign(
        peers=list(peer_ids),
        similarities=list(np.take_along_axis(similarities, top_indices, axis=1)),
    )


@dataclass(frozen=True)
class Cells:
    """Voronoi cells of the projected profiles, each with its pivot and bounding box."""

    pivots: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def that_could_exceed(
        self, points: np.ndarray, local_cell: int, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the cells that could exceed the similarity threshold of each point in ``local_cell``.

        Cells are pruned by distance to their boundary with ``local_cell``, then by distance to their bounding box.
        """
        pivot_distances = np.sqrt(
            np.maximum(2 - 2 * self.pivots @ self.pivots[local_cell], 1e-12)
        )
        probe_mask = np.zeros((len(points), len(self.pivots)), bool)
        for rows in _batch_slices(len(points), _POINT_BATCH_SIZE):
            similarities = points[rows] @ self.pivots.T
            boundary_distances = np.clip(
                (similarities[:, [local_cell]] - similarities) / pivot_distances, 0, 1
            )
            probe_mask[rows] = (
                np.sqrt(1 - boundary_distances**2) > thresholds[rows, None]
            )
        pairs = np.flatnonzero(probe_mask)
        for batch in _batch_slices(len(pairs), _BOX_BATCH_SIZE):
            point, cell = np.unravel_index(pairs[batch], probe_mask.shape)
            box_offsets = points[point] - np.clip(
                points[point], self.low[cell], self.high[cell]
            )
            probe_mask[point, cell] = (
                1 - (box_offsets**2).sum(axis=1) / 2 > thresholds[point]
            )
        return probe_mask


def _batch_slices(length: int, batch_size: int) -> list[slice]:
    return [slice(start, start + batch_size) for start in range(0, length, batch_size)]
