"""Pairwise distances between two size-bounded blocks of series, computed with one matrix multiplication."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from copy import copy
from functools import cached_property

import numpy as np
import pyarrow as pa

from shapegrid.functions.arrays import to_numpy
from shapegrid.functions.shapes import (
    DISTANCE_DECIMALS,
    row_distances,
    squared_norms,
    znormalize,
)

Embedding = Callable[[np.ndarray], np.ndarray]
ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]

ROUNDING_STEP = 10.0**-DISTANCE_DECIMALS
ROWS_PER_BLOCK = 2048
PAIRS_PER_CHUNK = 1 << 19
PAIRS_PER_GATHER = 1024


class Block:
    """Rows from one side of a comparison, stored as NumPy columns.

    ``embed`` maps the ``points`` column to the vectors used to compute distances.
    """

    def __init__(self, columns: dict[str, np.ndarray], embed: Embedding = znormalize):
        self._columns = columns
        self._embed = embed

    @classmethod
    def of(
        cls, batch: pa.Table | pa.RecordBatch, embed: Embedding = znormalize
    ) -> Block:
        return cls(
            {name: to_numpy(batch.column(name)) for name in batch.schema.names}, embed
        )

    @classmethod
    def each_of(
        cls, batches: Iterable[pa.RecordBatch], embed: Embedding = znormalize
    ) -> Iterator[Block]:
        """Yield a partition's rows in blocks of a few megabytes."""
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BLOCK):
                yield cls.of(batch.slice(start, ROWS_PER_BLOCK), embed)

    def __getitem__(self, name: str) -> np.ndarray:
        return self._columns[name]

    def __len__(self) -> int:
        return len(next(iter(self._columns.values())))

    def take(self, rows: np.ndarray | slice) -> Block:
        return Block(
            {name: values[rows] for name, values in self._columns.items()}, self._embed
        )

    def slabs_against(self, other: Block) -> Iterator[Block]:
        """Split this block into chunks whose pairwise matrix against ``other`` fits in a few megabytes."""
        chunk_size = max(1, PAIRS_PER_CHUNK // len(other))
        for start in range(0, len(self), chunk_size):
            yield self.take(slice(start, start + chunk_size))

    @cached_property
    def vectors(self) -> np.ndarray:
        return self._embed(self["points"])

    @cached_property
    def origin(self) -> np.ndarray:
        return self.vectors.mean(axis=0)

    @cached_property
    def factors(self) -> np.ndarray:
        """Augmented rows ``(-2b, 1, |b|^2)``, whose dot product with ``(a, |a|^2, 1)`` is ``|a - b|^2``."""
        centered = self.vectors - self.origin
        return np.column_stack(
            [-2 * centered, np.ones(len(centered)), squared_norms(centered)]
        )


class PairwiseDistances:
    """Distances from every left vector to every right vector.

    Matrix multiplication is fast but loses precision for near neighbors. The error is bounded, so a
    pair is recomputed by direct subtraction only if that error could change its rounded distance.
    """

    def __init__(self, left: Block, right: Block):
        self._left = left.vectors
        self._right = right.vectors
        centered = left.vectors - right.origin
        self._left_norms = squared_norms(centered)
        self._right_norms = right.factors[:, -1]
        self._relative_error = 2 * right.factors.shape[1] * np.finfo(np.float64).eps
        self.squared = (
            np.column_stack([centered, self._left_norms, np.ones(len(centered))])
            @ right.factors.T
        )

    def transposed(self) -> PairwiseDistances:
        """Return the same distances with the left and right sides swapped."""
        swapped = copy(self)
        swapped._left, swapped._right, swapped.squared = (
            self._right,
            self._left,
            self.squared.T,
        )
        swapped._left_norms, swapped._right_norms = self._right_norms, self._left_norms
        return swapped

    def rounded(self, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
        """Return the rounded distances of the given pairs."""
        squared = self.squared[rows, cols]
        error = self._relative_error * (
            self._left_norms[rows] + self._right_norms[cols]
        )
        distance = np.sqrt(np.maximum(squared - error, 0)).round(DISTANCE_DECIMALS)
        ambiguous = np.flatnonzero(
            distance != np.sqrt(np.maximum(squared + error, 0)).round(DISTANCE_DECIMALS)
        )
        distance[ambiguous] = score_pairs(
            row_distances, self._left, self._right, rows[ambiguous], cols[ambiguous]
        )
        return distance

    def correlations(self, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
        """Return the Pearson correlation of the given pairs. The vectors must be z-normalized."""
        return np.clip(1 - self.squared[rows, cols] / (2 * self._left.shape[1]), -1, 1)

    def within(self, radius: np.ndarray, allowed: np.ndarray) -> np.ndarray:
        """Return a mask of the allowed pairs whose rounded distance is at most their left row's radius."""
        in_range = allowed & self.possibly_within(radius)
        safe_squared_radius = (
            np.maximum(radius - ROUNDING_STEP, 0) ** 2 - self._row_error
        )
        rows, cols = nonzero_indices(
            in_range & (self.squared >= safe_squared_radius[:, None])
        )
        in_range[rows, cols] = self.rounded(rows, cols) <= radius[rows]
        return in_range

    def nearest(
        self,
        k: int | np.ndarray,
        ids: np.ndarray,
        allowed: np.ndarray,
        radius: np.ndarray | None = None,
    ) -> ScoredPairs:
        """Return the ``k`` nearest allowed right rows for each left row, breaking ties by ascending ``ids``."""
        candidates = (
            allowed if radius is None else allowed & self.possibly_within(radius)
        )
        max_k = int(np.max(k))
        if (num_candidates := np.count_nonzero(candidates)) > 2 * max_k * len(
            candidates
        ):
            squared = (
                self.squared
                if num_candidates == candidates.size
                else np.where(candidates, self.squared, np.inf)
            )
            kth_squared = (
                np.partition(squared, max_k - 1, axis=1)[:, max_k - 1]
                if max_k > 1
                else squared.min(axis=1)
            )
            candidates = candidates & self.possibly_within(
                np.sqrt(np.maximum(kth_squared, 0) + self._row_error)
            )
        rows, cols = nonzero_indices(candidates)
        distance = self.rounded(rows, cols)
        in_range = slice(None) if radius is None else distance <= radius[rows]
        return top_k_per_row(rows[in_range], cols[in_range], distance[in_range], ids, k)

    def possibly_within(self, radius: np.ndarray) -> np.ndarray:
        """Return a mask of all pairs within their left row's radius, with possible false positives just beyond it."""
        return (
            self.squared <= ((radius + ROUNDING_STEP) ** 2 + self._row_error)[:, None]
        )

    @property
    def _row_error(self) -> np.ndarray:
        return self._relative_error * (self._left_norms + self._right_norms.max())


def nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the true entries; several times faster than ``np.nonzero``."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def score_pairs(
    score_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    left: np.ndarray,
    right: np.ndarray,
    rows: np.ndarray,
    cols: np.ndarray,
) -> np.ndarray:
    """Apply ``score_fn`` to the given pairs of matrix rows, gathering them in small chunks."""
    chunks = [
        slice(start, start + PAIRS_PER_GATHER)
        for start in range(0, len(rows), PAIRS_PER_GATHER)
    ]
    scores = [score_fn(left[rows[chunk]], right[cols[chunk]]) for chunk in chunks]
    return np.concatenate(scores) if scores else np.empty(0)


def top_k_per_row(
    rows: np.ndarray,
    cols: np.ndarray,
    score: np.ndarray,
    ids: np.ndarray,
    k: int | np.ndarray,
) -> ScoredPairs:
    """Return the ``k`` lowest-scoring pairs for each row, breaking ties by the id of the column."""
    order = np.lexsort((ids[cols], score, rows))
    sorted_rows = rows[order]
    rank = np.arange(len(order)) - np.searchsorted(sorted_rows, sorted_rows)
    selected = order[rank < (k if np.isscalar(k) else k[sorted_rows])]
    return rows[selected], cols[selected], score[selected]
