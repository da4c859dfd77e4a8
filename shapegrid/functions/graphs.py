"""Edge reduction within a single task that preserves connected components."""

from __future__ import annotations

import numpy as np

from shapegrid.functions.blocks import nonzero_indices


def merge_component_labels(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the edges ``(src[i], dst[i])`` into ``labels``, which map each node to the lowest node in its component."""
    labels = labels.copy()
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != (parent_labels := labels[labels])).any():
            labels = parent_labels
    return labels


def spanning_forest_edges(
    adjacency: np.ndarray, row_ids: np.ndarray, col_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one edge per row and column, with the same connected components as ``adjacency``."""
    ids = np.concatenate([row_ids, col_ids])
    col_offset = len(row_ids)
    # Merging just the first edge of each node already connects dense clusters, leaving few edges to enumerate.
    rows = np.flatnonzero(adjacency.any(axis=1))
    cols = np.flatnonzero(adjacency.any(axis=0))
    labels = merge_component_labels(
        np.arange(len(ids)), rows, col_offset + adjacency.argmax(axis=1)[rows]
    )
    labels = merge_component_labels(
        labels, adjacency.argmax(axis=0)[cols], col_offset + cols
    )
    rows, cols = nonzero_indices(
        adjacency & (labels[:col_offset, None] != labels[col_offset:])
    )
    root_ids = ids[merge_component_labels(labels, rows, col_offset + cols)]
    return ids[ids != root_ids], root_ids[ids != root_ids]
