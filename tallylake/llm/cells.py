"""Partition vectors into Voronoi cells by direction, and select the cells a search must probe.

Each vector belongs to the cell of its nearest centroid. Every other cell lies beyond a hyperplane
halfway between two centroids, so a query can prune it if that hyperplane is farther away than the
neighbours found so far. This is exact for any centroids; better ones only prune more cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_K_MEANS_ITERATIONS = 8
# Prevents rounding errors from pruning a vector on a cell boundary or tied with a neighbour.
_TOLERANCE = 1e-6


class KMeansPartitioner:
    """Partition vectors into about ``count`` cells by k-means on a ``sample`` of non-zero vectors.

    Each dimensionality has its own cells, or a single cell if it is absent from the sample.
    """

    def __init__(self, sample: pa.Array, count: int) -> None:
        self._pivots = {
            unit_vectors.shape[1]: _k_means(
                unit_vectors, math.ceil(count * len(unit_vectors) / len(sample))
            )
            for _, unit_vectors in _unit_vectors_by_dimension(sample)
        }

    def homes(self, embeddings: pa.Array) -> pa.Array:
        """Return the cell id of each vector's nearest centroid."""
        cell_ids = np.zeros(len(embeddings), np.int32)
        for indices, unit_vectors in _unit_vectors_by_dimension(embeddings):
            cell_ids[indices] = (
                unit_vectors @ self._pivots_for(unit_vectors).T
            ).argmax(axis=1)
        return pa.array(cell_ids)

    def reached(self, queries: pa.StructArray) -> pa.Array:
        """Return the other cells that could contain a match for each query.

        A query is a struct of an embedding, its cell id and a minimum cosine similarity.
        """
        embeddings, cell_ids, thresholds = queries.flatten()
        cell_ids = cell_ids.to_numpy()
        sines = np.sqrt(1 - np.clip(thresholds.to_numpy(), 0, 1) ** 2)
        probe_cells = [None] * len(queries)
        for indices, unit_vectors in _unit_vectors_by_dimension(embeddings):
            centroids = self._pivots_for(unit_vectors)
            centroid_distances = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0))
            for i, cell_id, cosines in zip(
                indices, cell_ids[indices], unit_vectors @ centroids.T
            ):
                should_probe = (
                    cosines[cell_id] - cosines
                    <= sines[i] * centroid_distances[cell_id] + _TOLERANCE
                )
                should_probe[cell_id] = False
                probe_cells[i] = np.flatnonzero(should_probe).astype(np.int32)
        return pa.array(probe_cells, pa.list_(pa.int32()))

    def _pivots_for(self, unit_vectors: np.ndarray) -> np.ndarray:
        return self._pivots.get(unit_vectors.shape[1], np.eye(1, unit_vectors.shape[1]))


def as_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert embeddings of equal dimensionality to a matrix.

    Each row is scaled by a power of two, which prevents overflow and preserves cosine similarity.
    """
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _unit_vectors_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalized vectors for each dimensionality."""
    dims = pc.list_value_length(embeddings).to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        vectors = as_matrix(embeddings.take(indices))
        yield indices, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _k_means(unit_vectors: np.ndarray, count: int) -> np.ndarray:
    """Return spherical k-means centroids, initialized from the first ``count`` vectors.

    A centroid is left unchanged if its assigned vectors sum to approximately zero.
    """
    centroids = unit_vectors[:count].copy()
    for _ in range(_K_MEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (unit_vectors @ centroids.T).argmax(axis=1), unit_vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > _TOLERANCE)
    return centroids
