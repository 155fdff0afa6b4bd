"""Voronoi partitioning of vectors, with distance bounds derived from per-cell statistics.

Maximum inner product search is reduced to nearest neighbor search (Bachrach et al. 2014). Data is
scaled into the unit ball and mapped onto the unit sphere with an extra coordinate, and queries are
normalized to unit length. A higher inner product then corresponds to a smaller Euclidean distance.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_LLOYD_STEPS = 5
# Safety margin for distance bounds, well above any floating-point rounding error.
_TOLERANCE = 1e-6


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``dim`` columns."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), dim), np.int64)
    value_mask = np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]
    matrix[value_mask] = vectors.flatten().to_numpy()
    return matrix


def as_points(vectors: np.ndarray, max_norm: float | None = None) -> np.ndarray:
    """Map vectors to search points. ``max_norm`` must bound data norms; omit it for queries."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    if max_norm is None:
        return np.hstack([vectors / norms.clip(1), np.zeros_like(norms)])
    return np.hstack(
        [vectors / max_norm, np.sqrt((1 - np.square(norms / max_norm)).clip(0))]
    )


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise Euclidean distances between ``left`` (rows) and ``right`` (columns)."""
    squared_norm_sums = np.square(left).sum(axis=1, keepdims=True) + np.square(
        right
    ).sum(axis=1)
    return np.sqrt((squared_norm_sums - 2 * left @ right.T).clip(0))


def choose_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Return up to ``max_pivots`` centroids from a few k-means iterations on a shuffled sample."""
    pivots = np.unique(sample[:max_pivots], axis=0)
    for _ in range(_LLOYD_STEPS):
        cells = distances(sample, pivots).argmin(axis=1)
        pivots = np.array(
            [sample[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return pivots


@dataclass(frozen=True)
class CellSummaries:
    """Summary statistics with one entry per non-empty data cell.

    For a top-k search, ``nearest`` holds the k + 1 smallest point-to-pivot distances in each cell,
    padded with infinity if the cell has fewer points.
    """

    cells: np.ndarray
    pivots: np.ndarray
    rows: np.ndarray
    radii: np.ndarray
    nearest: np.ndarray

    def min_distances(self, queries: np.ndarray) -> np.ndarray:
        """Return, per cell, the minimum pivot distance of a candidate for any of the queries.

        The summaries give each query a search radius that contains all its results, even if one of
        the points is a self-match. Cells whose boundary is outside that radius are pruned entirely.
        In the remaining cells, the triangle inequality prunes the points near the pivot.
        """
        pivot_distances = distances(queries, self.pivots)
        upper_bounds = (pivot_distances[:, :, None] + self.nearest).reshape(
            len(queries), -1
        )
        k = self.nearest.shape[1] - 1
        search_radius = np.partition(upper_bounds, k, axis=1)[:, [k]] + _TOLERANCE
        inter_pivot_distances = distances(
            self.pivots[pivot_distances.argmin(axis=1)], self.pivots
        )
        squared_distance_gaps = np.square(pivot_distances) - np.square(
            pivot_distances.min(axis=1, keepdims=True)
        )
        boundary_distances = (squared_distance_gaps - _TOLERANCE) / (
            2 * inter_pivot_distances + _TOLERANCE
        )
        return np.where(
            boundary_distances > search_radius, np.inf, pivot_distances - search_radius
        ).min(axis=0)
