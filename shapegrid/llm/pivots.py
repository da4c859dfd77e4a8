"""Pivot selection and region partitioning for the permutation index."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

VECTORS_PER_MATMUL = 1024


@dataclass(frozen=True)
class Pivots:
    """Pivot vectors. ``rows`` holds unit vectors, ordered so that consecutive pivots are close to each other."""

    rows: np.ndarray

    @classmethod
    def choose(cls, sample: np.ndarray, n_pivots: int) -> Pivots:
        """Select pivots by farthest-first traversal, so that a cluster of near-duplicates yields only one."""
        sample, selected, max_similarity = (
            _l2_normalize(sample),
            [],
            np.full(len(sample), -np.inf),
        )
        while (
            len(selected) < min(n_pivots, len(sample))
            and max_similarity.min() < 1 - 1e-12
        ):
            selected.append(int(max_similarity.argmin()))
            max_similarity = np.maximum(
                max_similarity, np.einsum("ij,j->i", sample, sample[selected[-1]])
            )
        return cls(_order_by_bisection(sample[selected]))

    def __len__(self) -> int:
        return len(self.rows)

    def nearest(self, vectors: np.ndarray, depth: int) -> np.ndarray:
        """Return the indices of each vector's ``depth`` nearest pivots, nearest first.

        Angles are measured from the pivots' centroid; otherwise vectors that share a dominant direction would
        all get the same pivots.
        """
        centroid, rankings = self.rows.mean(axis=0), []
        directions = self.rows - centroid
        directions /= np.maximum(
            np.linalg.norm(directions, axis=1, keepdims=True), np.finfo(float).tiny
        )
        for chunk in _iter_chunks(vectors):
            distances = (centroid - _l2_normalize(chunk)) @ directions.T
            nearest = np.argpartition(distances, depth - 1, axis=1)[:, :depth]
            sort_order = np.argsort(
                np.take_along_axis(distances, nearest, axis=1), axis=1, kind="stable"
            )
            rankings.append(np.take_along_axis(nearest, sort_order, axis=1))
        return np.concatenate(rankings)

    def spreads(self, vectors: np.ndarray) -> np.ndarray:
        """Return the standard deviation of each vector's cosines to the pivots, which is robust to near-duplicates."""
        return np.concatenate(
            [
                (_l2_normalize(chunk) @ self.rows.T).std(axis=1)
                for chunk in _iter_chunks(vectors)
            ]
        )


@dataclass(frozen=True)
class PivotRegions:
    """Contiguous ranges of pivots.

    ``starts`` holds each region's first pivot, and ``sizes`` the number of vectors whose nearest pivot is in it.
    """

    starts: list[int]
    sizes: list[int]

    @classmethod
    def pack(cls, pivot_counts: dict[int, int], capacity: int) -> PivotRegions:
        """Greedily pack pivots into regions of up to ``capacity`` vectors. An oversized pivot gets its own region."""
        starts, sizes = [0], [0]
        for pivot, size in sorted(pivot_counts.items()):
            if sizes[-1] and sizes[-1] + size > capacity:
                starts.append(pivot)
                sizes.append(0)
            sizes[-1] += size
        return cls(starts, sizes)

    def __len__(self) -> int:
        return len(self.starts)

    def of(self, pivots: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, pivots, side="right") - 1

    def ranked(self, rankings: np.ndarray) -> np.ndarray:
        """Rank regions for each full pivot ranking: the nearest pivot's region first, then by reciprocal rank sum."""
        weights = np.append(np.inf, 1 / np.arange(2, rankings.shape[1] + 1))
        scores = np.empty(rankings.shape)
        np.put_along_axis(scores, rankings, weights, axis=1)
        return np.argsort(
            -np.add.reduceat(scores, self.starts, axis=1), axis=1, kind="stable"
        )

    def visits(
        self, rankings: np.ndarray, probes: int, least: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (row index, region) pairs to probe.

        Each ranking gets its top ``probes`` regions, plus more if needed to cover at least ``least`` vectors.
        """
        ranked_regions = self.ranked(rankings)
        sizes = np.asarray(self.sizes)[ranked_regions]
        rows, ranks = np.nonzero(
            (np.arange(len(self)) < probes) | (sizes.cumsum(axis=1) - sizes < least)
        )
        return rows, ranked_regions[rows, ranks]


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which preserves cosines and prevents overflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_rows(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _iter_chunks(vectors: np.ndarray) -> Iterator[np.ndarray]:
    return (
        vectors[start : start + VECTORS_PER_MATMUL]
        for start in range(0, len(vectors), VECTORS_PER_MATMUL)
    )


def _order_by_bisection(rows: np.ndarray) -> np.ndarray:
    """Order rows by recursively bisecting them along their first principal component."""
    if len(rows) <= 2:
        return rows
    projection = np.linalg.svd(rows - rows.mean(axis=0), full_matrices=False)[0][:, 0]
    return np.concatenate(
        [
            _order_by_bisection(half)
            for half in np.array_split(rows[np.argsort(projection, kind="stable")], 2)
        ]
    )
