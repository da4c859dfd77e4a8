"""Dynamic time warping (DTW) between blocks of series, pruning pairs that cannot be in the top k."""

from __future__ import annotations

import numpy as np

from shapegrid.functions.blocks import (
    ROUNDING_STEP,
    Block,
    PairwiseDistances,
    ScoredPairs,
    top_k_per_row,
    nonzero_indices,
)
from shapegrid.functions.shapes import DISTANCE_DECIMALS, squared_norms

PAIRS_PER_DTW_BATCH = 1024
DIAGONALS_PER_CHECK = 32


def top_k_by_dtw(
    queries: Block,
    series: Block,
    candidates: np.ndarray,
    k: int,
    max_shift: int,
    limit: np.ndarray | float = np.inf,
) -> ScoredPairs:
    """Return each query's ``k`` nearest candidates by DTW distance within its ``limit``, breaking ties by lower id.

    The ``k`` nearest by Euclidean distance are scored first, and their largest DTW distance bounds the rest. Those
    are pruned if their distance to the query's envelope exceeds it (LB_Keogh; Keogh and Ratanamahatana, 2005).
    """
    ids = series["series_id"]
    lower, upper = compute_envelope(queries.vectors, max_shift)

    def score_pairs(
        rows: np.ndarray, cols: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        distance = np.full(len(rows), np.inf)
        for start in range(0, len(rows), PAIRS_PER_DTW_BATCH):
            batch_rows = rows[start : start + PAIRS_PER_DTW_BATCH]
            right = series.vectors[cols[start : start + PAIRS_PER_DTW_BATCH]]
            unpruned = np.flatnonzero(
                squared_norms(
                    right - np.clip(right, lower[batch_rows], upper[batch_rows])
                )
                <= limits[batch_rows] ** 2
            )
            left = queries.vectors[batch_rows[unpruned]]
            pair_limits = limits[batch_rows[unpruned]]
            distance[start + unpruned] = dtw_distances(
                left, right[unpruned], max_shift, pair_limits
            )
        return distance

    rows, cols, _ = PairwiseDistances(queries, series).nearest(k, ids, candidates)
    initial_limits = np.broadcast_to(limit, len(queries)) + ROUNDING_STEP
    distance = score_pairs(rows, cols, initial_limits)
    limits = np.zeros(len(queries))
    remaining = candidates.copy()
    np.maximum.at(limits, rows, distance + ROUNDING_STEP)
    remaining[rows, cols] = False
    remaining_rows, remaining_cols = nonzero_indices(remaining)
    distance = np.append(
        distance,
        score_pairs(remaining_rows, remaining_cols, np.minimum(limits, initial_limits)),
    )
    is_finite = distance < np.inf
    return top_k_per_row(
        np.append(rows, remaining_rows)[is_finite],
        np.append(cols, remaining_cols)[is_finite],
        distance[is_finite],
        ids,
        k,
    )


def compute_envelope(
    vectors: np.ndarray, max_shift: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum value within ``max_shift`` of each position."""
    padded = np.pad(vectors, ((0, 0), (max_shift, max_shift)), mode="edge")
    shifted = np.lib.stride_tricks.sliding_window_view(padded, vectors.shape[1], axis=1)
    return shifted.min(axis=1), shifted.max(axis=1)


def dtw_distances(
    left: np.ndarray,
    right: np.ndarray,
    max_shift: int,
    limits: np.ndarray | float = np.inf,
) -> np.ndarray:
    """Return the DTW distance between corresponding rows, or infinity where it exceeds the limit.

    The cost matrix is filled one anti-diagonal at a time, for all pairs at once. Its cells are indexed
    by shift (left position minus right position): a diagonal step keeps the shift, and the other
    two steps come from the adjacent shifts. A pair is abandoned early once all its cells exceed the limit.
    """
    length = left.shape[1]
    active_pairs = np.arange(len(left))
    max_cost = np.broadcast_to(np.square(limits), len(left))
    forward, backward = np.ascontiguousarray(left.T), np.ascontiguousarray(
        right.T[::-1]
    )
    zero_shift = max_shift + 1
    cost = np.full((2 * zero_shift + 1, len(left)), np.inf)
    cost[zero_shift] = 0.0
    for diagonal in range(2 * length - 1):
        if diagonal % DIAGONALS_PER_CHECK == 0:
            within_limit = np.flatnonzero(cost.min(axis=0) <= max_cost[active_pairs])
            # Compacting copies the arrays, so wait until at least a quarter of the pairs can be dropped.
            if 4 * len(within_limit) <= 3 * len(active_pairs):
                forward, backward, cost = (
                    matrix.take(within_limit, axis=1)
                    for matrix in (forward, backward, cost)
                )
                active_pairs = active_pairs[within_limit]
            if not len(active_pairs):
                break
        first = max(0, diagonal - length + 1, (diagonal - max_shift + 1) // 2)
        stop = min(length - 1, diagonal, (diagonal + max_shift) // 2) + 1
        reverse_offset = length - 1 - diagonal
        diffs = (
            forward[first:stop]
            - backward[first + reverse_offset : stop + reverse_offset]
        )
        low = zero_shift + 2 * first - diagonal
        high = zero_shift + 2 * stop - diagonal - 1
        adjacent_cost = np.minimum(
            cost[low - 1 : high - 1 : 2], cost[low + 1 : high + 1 : 2]
        )
        cost[low:high:2] = np.minimum(cost[low:high:2], adjacent_cost) + diffs * diffs
    squared = np.full(len(left), np.inf)
    squared[active_pairs] = cost[zero_shift]
    return np.sqrt(np.where(squared <= max_cost, squared, np.inf)).round(
        DISTANCE_DECIMALS
    )
