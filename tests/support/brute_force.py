"""NumPy reference implementations for validating the distributed models on small tables."""

from __future__ import annotations

import numpy as np


def standardise(values: np.ndarray) -> np.ndarray:
    """Return z-scores using the population standard deviation; constant columns become 0."""
    has_variance = values.min(axis=0) < values.max(axis=0)
    return (values - values.mean(axis=0)) / np.where(
        has_variance, values.std(axis=0), np.inf
    )


def fit_ridge_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method; return coefficients, then the intercept."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = design_matrix.T @ (probs - labels) + penalty @ weights
        hessian = (
            design_matrix.T @ (design_matrix * (probs * (1 - probs))[:, None]) + penalty
        )
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def area_under_roc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Return the probability that a positive row outscores a negative one, counting ties as half."""
    signs = np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0]))
    return (signs.mean() + 1) / 2


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per point and one column per centroid."""
    return sum(np.subtract.outer(a, b) ** 2 for a, b in zip(points.T, centroids.T))


def group_means(points: np.ndarray, cluster_ids: np.ndarray) -> np.ndarray:
    """Return the centroid of each cluster, ordered by cluster ID."""
    return np.array(
        [
            points[cluster_ids == cluster_id].mean(axis=0)
            for cluster_id in np.unique(cluster_ids)
        ]
    )


def cost(points: np.ndarray, cluster_ids: np.ndarray) -> float:
    """Return the within-cluster sum of squared distances to the centroids."""
    _, centroid_indices = np.unique(cluster_ids, return_inverse=True)
    return ((points - group_means(points, cluster_ids)[centroid_indices]) ** 2).sum()


def fit_kmeans(points: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Run Lloyd's algorithm with k-means++ seeding to convergence and return the cluster IDs."""
    rng = np.random.default_rng(seed)
    centroids = points[[rng.integers(len(points))]]
    while len(centroids) < k:
        min_sq_distances = squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=min_sq_distances / min_sq_distances.sum())]
        )
    previous_ids = None
    cluster_ids = squared_distances(points, centroids).argmin(axis=1)
    while not np.array_equal(previous_ids, cluster_ids):
        previous_ids = cluster_ids
        cluster_ids = squared_distances(
            points, group_means(points, cluster_ids)
        ).argmin(axis=1)
    return cluster_ids


def merge_ward_clusters(
    points: np.ndarray, cluster_ids: np.ndarray, k: int
) -> np.ndarray:
    """Merge clusters by Ward linkage until ``k`` remain. Input IDs must be consecutive from 0."""
    cluster_ids, centroids = cluster_ids.copy(), group_means(points, cluster_ids)
    sizes = np.bincount(cluster_ids).astype(float)
    merge_costs = squared_distances(centroids, centroids) / np.add.outer(
        1 / sizes, 1 / sizes
    )
    np.fill_diagonal(merge_costs, np.inf)
    for _ in range(len(sizes) - k):
        target, source = np.unravel_index(merge_costs.argmin(), merge_costs.shape)
        # The Lance-Williams formula derives the new cluster's merge costs from the two old ones.
        merge_costs[target] = merge_costs[:, target] = (
            (sizes + sizes[target]) * merge_costs[target]
            + (sizes + sizes[source]) * merge_costs[source]
            - sizes * merge_costs[target, source]
        ) / (sizes + sizes[target] + sizes[source])
        merge_costs[source] = merge_costs[:, source] = np.inf
        sizes[target] += sizes[source]
        cluster_ids[cluster_ids == source] = target
    return cluster_ids
