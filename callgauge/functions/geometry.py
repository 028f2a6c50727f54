"""NumPy routines for the bounded-size blocks of vectors processed within a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack equal-length vectors as rows. With `width`, lengths may differ and rows are truncated or zero-padded."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    if width is None:
        return values.reshape(len(vectors), -1)
    lengths = pc.list_value_length(vectors).to_numpy()
    positions = np.arange(len(values)) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths[:, None]] = values[positions < width]
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with one matrix product. Fast, but imprecise near 0."""
    distances = left @ (-2 * right.T)
    distances += np.einsum("ij,ij->i", left, left)[:, None]
    distances += np.einsum("ij,ij->i", right, right)
    return np.maximum(distances, 0, out=distances)


def minkowski_distances(
    left: np.ndarray, right: np.ndarray, order: float
) -> np.ndarray:
    """Compute pairwise Minkowski distances of the given order, which may be infinite."""
    acc, diffs = np.zeros((2, len(left), len(right)))
    for left_coords, right_coords in zip(left.T, np.ascontiguousarray(right.T)):
        np.abs(np.subtract(left_coords[:, None], right_coords, out=diffs), out=diffs)
        if np.isinf(order):
            np.maximum(acc, diffs, out=acc)
        else:
            acc += diffs if order == 1 else diffs**order
    return acc if np.isinf(order) or order == 1 else acc ** (1 / order)


def _cluster_sums(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return one row per cluster with the weighted sum of each coordinate, followed by the total weight."""
    columns = [*(points.T * weights), weights]
    return np.column_stack(
        [np.bincount(labels, column, num_clusters) for column in columns]
    )


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centroids with k-means++. Return fewer than `k` if there are too few distinct points."""
    indices = []
    min_sq_distances = np.full(len(points), np.inf)
    sampling_weights = weights
    while len(indices) < k and sampling_weights.sum() > 0:
        indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        min_sq_distances = np.minimum(
            min_sq_distances, ((points - points[indices[-1]]) ** 2).sum(axis=1)
        )
        sampling_weights = weights * min_sq_distances
    return points[indices]


def fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run weighted k-means once and return the centroids. No cluster is empty."""
    best_centroids = centroids = _init_kmeans_plus_plus(points, weights, k, rng)
    best_inertia = np.inf
    while True:
        sq_distances = squared_distances(points, centroids)
        labels = sq_distances.argmin(axis=1)
        inertia = weights @ sq_distances[np.arange(len(points)), labels]
        sums = _cluster_sums(points, weights, labels, len(centroids))
        if not sums[:, -1].all() or inertia >= best_inertia * (1 - 1e-5):
            return best_centroids
        best_centroids = centroids
        best_inertia = inertia
        centroids = sums[:, :-1] / sums[:, -1:]
