"""Centroid initialisation for k-means from a small weighted sample."""

from __future__ import annotations

import numpy as np

from shapegrid.functions.blocks import ROUNDING_STEP
from shapegrid.functions.shapes import squared_norms

NUM_RESTARTS = 5
TRIALS_PER_CENTROID = 4
REFINEMENT_ITERATIONS = 15


def init_centroids(
    shapes: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the best of several greedy k-means++ runs: ``k`` centroids, or one per distinct shape if fewer."""
    rng = np.random.default_rng(seed)
    norms = squared_norms(shapes)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return np.maximum(
            squared_norms(centroids)[:, None] - 2 * centroids @ shapes.T + norms, 0
        )

    def run_kmeans() -> np.ndarray:
        centroids = shapes[rng.choice(len(shapes), 1, p=weights / weights.sum())]
        costs = squared_distances(centroids)[0]
        while len(centroids) < k and costs.max() > ROUNDING_STEP:
            candidates = shapes[
                rng.choice(
                    len(shapes),
                    TRIALS_PER_CENTROID,
                    p=costs * weights / (costs @ weights),
                )
            ]
            candidate_costs = np.minimum(costs, squared_distances(candidates))
            best = (candidate_costs @ weights).argmin()
            centroids = np.vstack([centroids, candidates[best]])
            costs = candidate_costs[best]
        for _ in range(REFINEMENT_ITERATIONS):
            labels = squared_distances(centroids).argmin(axis=0)
            member_weights = (np.unique(labels)[:, None] == labels) * weights
            centroids = (
                member_weights @ shapes / member_weights.sum(axis=1, keepdims=True)
            )
        return centroids

    return min(
        (run_kmeans() for _ in range(NUM_RESTARTS)),
        key=lambda centroids: squared_distances(centroids).min(axis=0) @ weights,
    )
