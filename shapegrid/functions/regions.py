"""A k-d tree that partitions shape space into regions with roughly equal numbers of series.

This is multi-dimensional range partitioning. Nodes are split at the quantiles of a sample, along
a few orthonormal directions. Projecting onto those never increases a distance, so the distance from
a query to a node's bounding box is a lower bound on its distance to every series inside.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shapegrid.functions.blocks import ROUNDING_STEP
from shapegrid.functions.shapes import squared_norms

NUM_DCT_COMPONENTS = 32
NUM_DIRECTIONS = 16
MIN_SPLIT_GAP = 1e-9
BOX_TESTS_PER_BATCH = 1 << 18


def dct_basis(length: int) -> np.ndarray:
    """Return orthonormal low-frequency DCT vectors, one per column. They capture most of a typical series."""
    basis = np.cos(
        np.pi
        * np.outer(np.arange(length) + 0.5, np.arange(min(NUM_DCT_COMPONENTS, length)))
        / length
    )
    return basis / np.linalg.norm(basis, axis=0)


@dataclass(frozen=True, eq=False)
class RegionTree:
    """A tree of bounding boxes. Node 0 covers all of space; a split node has children ``half`` and ``half + 1``."""

    rotation: np.ndarray
    low: np.ndarray
    high: np.ndarray
    half: np.ndarray

    @classmethod
    def fit(
        cls, coefficients: np.ndarray, max_regions: int, radius: float = 0.0
    ) -> RegionTree:
        """Partition a sample of ``vectors @ dct_basis(length)`` into up to ``max_regions`` balanced regions.

        A cluster much narrower than ``radius`` is not split, as its queries would probe every resulting region.
        """
        centred = coefficients - coefficients.mean(axis=0)
        rotation = np.linalg.eigh(centred.T @ centred)[1][:, -NUM_DIRECTIONS:]
        unbounded = np.full(rotation.shape[1], np.inf)
        low = [-unbounded]
        high = [unbounded]
        left_children = [0]
        stack = [(0, coefficients @ rotation, max_regions)]
        while stack:
            node, sample, num_regions = stack.pop()
            if num_regions < 2 or not (
                split := _find_best_split(
                    sample, num_regions // 2 / num_regions, radius
                )
            ):
                continue
            axis, split_value = split
            axis_mask = np.arange(len(unbounded)) == axis
            is_left = sample[:, axis] < split_value
            num_left = min(max(round(num_regions * is_left.mean()), 1), num_regions - 1)
            left_children[node] = left = len(left_children)
            stack += [
                (left, sample[is_left], num_left),
                (left + 1, sample[~is_left], num_regions - num_left),
            ]
            low += [low[node], np.where(axis_mask, split_value, low[node])]
            high += [np.where(axis_mask, split_value, high[node]), high[node]]
            left_children += [0, 0]
        return cls(rotation, np.array(low), np.array(high), np.array(left_children))

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the region that contains each vector."""
        coords = self.places(vectors)
        nodes = np.zeros(len(vectors), int)
        while len(rows := np.flatnonzero(self.half[nodes])):
            left = self.half[nodes[rows]]
            nodes[rows] = left + (coords[rows] >= self.high[left]).any(axis=1)
        return nodes

    def within(self, vectors: np.ndarray, radius: np.ndarray) -> pa.ListArray:
        """Return, for each vector, the regions that may contain a series within its radius."""
        coords = self.places(vectors)
        matched_rows = []
        matched_nodes = []
        stack = [(np.arange(len(coords)), np.zeros(len(coords), int))]
        while stack:
            rows, nodes = stack.pop()
            in_range = self._gap(coords[rows], nodes) <= radius[rows] + ROUNDING_STEP
            is_leaf = self.half[nodes] == 0
            matched_rows.append(rows[in_range & is_leaf])
            matched_nodes.append(nodes[in_range & is_leaf])
            rows = rows[in_range & ~is_leaf]
            left = self.half[nodes[in_range & ~is_leaf]]
            if len(rows) > BOX_TESTS_PER_BATCH:
                stack += [(rows, left), (rows, left + 1)]
            elif len(rows):
                stack.append(
                    (np.concatenate([rows, rows]), np.concatenate([left, left + 1]))
                )
        rows = np.concatenate(matched_rows)
        nodes = np.concatenate(matched_nodes)
        order = np.argsort(rows, kind="stable")
        return pa.ListArray.from_arrays(
            np.searchsorted(rows[order], np.arange(len(coords) + 1)), nodes[order]
        )

    def gaps(self, vectors: np.ndarray, regions: np.ndarray) -> np.ndarray:
        """Return the minimum radius at which each vector reaches its corresponding region."""
        return self._gap(self.places(vectors), regions)

    def visitors(
        self, coords_by_axis: np.ndarray, radius: np.ndarray, region: int
    ) -> np.ndarray:
        """Return indices of the vectors whose radius reaches ``region``, given their transposed ``places``."""
        low, high = self.low[region], self.high[region]
        rows = np.arange(len(radius))
        slack = np.where(radius < 0, -1, (radius + ROUNDING_STEP) ** 2)
        for axis in np.flatnonzero(np.isfinite(low) | np.isfinite(high))[::-1]:
            values = coords_by_axis[axis].take(rows)
            slack -= (values - values.clip(low[axis], high[axis])) ** 2
            in_range = np.flatnonzero(slack >= 0)
            rows = rows.take(in_range)
            slack = slack.take(in_range)
        return rows

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Project each vector onto the tree's split axes."""
        return vectors @ (dct_basis(vectors.shape[1]) @ self.rotation)

    def _gap(self, coords: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.sqrt(
            squared_norms(coords - np.clip(coords, self.low[nodes], self.high[nodes]))
        )


def _find_best_split(
    sample: np.ndarray, quantile: float, radius: float
) -> tuple[int, float] | None:
    """Return the highest-variance axis and a split value near ``quantile`` that avoids dense clusters."""
    axis = int(sample.var(axis=0).argmax())
    values = np.sort(sample[:, axis])
    gap_indices = np.flatnonzero(np.diff(values) > MIN_SPLIT_GAP)
    if not len(gap_indices) or values[-1] - values[0] < radius:
        return None
    midpoints = (values[gap_indices] + values[gap_indices + 1]) / 2
    num_nearby = np.searchsorted(values, midpoints + radius / 4) - np.searchsorted(
        values, midpoints - radius / 4
    )
    return (
        axis,
        midpoints[
            (np.abs(gap_indices + 1 - quantile * len(values)) + num_nearby).argmin()
        ],
    )
