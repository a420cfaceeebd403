"""Spherical k-means (Dhillon and Modha, 2001): fit unit-length centroids and assign vectors to their nearest cells."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

ITERATIONS = 8

_DOT_PRODUCTS_PER_BATCH = 2**21


def unit_vectors(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert Arrow lists to L2-normalised float64 rows. Each vector must be finite and non-zero."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = list_array.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)
    # Rescale first to avoid overflow or underflow when squaring.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def nearest_cells(
    vectors: np.ndarray, centroids: np.ndarray, num_probes: int
) -> np.ndarray:
    """Return the indices of each unit vector's `num_probes` nearest centroids, by descending cosine similarity."""
    cells = np.empty((len(vectors), min(num_probes, len(centroids))), np.int32)
    batch_size = max(1, _DOT_PRODUCTS_PER_BATCH // len(centroids))
    for start in range(0, len(vectors), batch_size):
        similarities = (
            vectors[start : start + batch_size].astype(np.float32) @ centroids.T
        )
        for probe in range(cells.shape[1]):
            cells[start : start + batch_size, probe] = nearest = similarities.argmax(
                axis=1
            )
            similarities[np.arange(len(nearest)), nearest] = -np.inf
    return cells


def _drop_similar_centroids(centroids: np.ndarray, max_cosine: float) -> np.ndarray:
    keep_mask = np.ones(len(centroids), bool)
    batch_size = max(1, _DOT_PRODUCTS_PER_BATCH // len(centroids))
    for start in range(0, len(centroids), batch_size):
        is_similar = np.tril(
            centroids[start : start + batch_size] @ centroids.T > max_cosine, start - 1
        )
        for row in np.flatnonzero(is_similar.any(axis=1)):
            keep_mask[start + row] = not keep_mask[is_similar[row]].any()
    return centroids[keep_mask]


def fit_centroids(
    sample: np.ndarray, max_cells: int, max_cosine: float, iterations: int = ITERATIONS
) -> np.ndarray:
    """Fit up to `max_cells` centroids to shuffled unit vectors, capping pairwise centroid similarity at `max_cosine`.

    Without the cap, a large cluster of near-duplicates would attract many centroids and be split across their cells.
    """
    centroids = _drop_similar_centroids(
        sample[:max_cells].astype(np.float32), max_cosine
    )
    for _ in range(iterations):
        assignments = nearest_cells(sample, centroids, 1).ravel()
        sums = np.column_stack(
            [np.bincount(assignments, feature, len(centroids)) for feature in sample.T]
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        new_centroids = np.divide(
            sums, norms, out=centroids.astype(np.float64), where=norms > 0
        )
        centroids = _drop_similar_centroids(
            new_centroids.astype(np.float32), max_cosine
        )
    return centroids
