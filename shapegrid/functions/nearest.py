"""Incremental top-k nearest neighbor search over successive blocks of series.

A vector's *summary* (the ``outline`` column) is its low-frequency DCT coefficients plus the norm of the residual.
The distance between two summaries is a lower bound on the distance between their vectors, so most pairs can be
pruned cheaply and exact distances are computed only for the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from shapegrid.functions.blocks import (
    ROUNDING_STEP,
    ROWS_PER_BLOCK,
    Block,
    PairwiseDistances,
    ScoredPairs,
    top_k_per_row,
    score_pairs,
    nonzero_indices,
)
from shapegrid.functions.regions import dct_basis
from shapegrid.functions.shapes import row_distances, squared_norms

# Upper bound on the float32 error in a squared distance, relative to the sum of the two squared norms.
SUMMARY_ERROR_BOUND = 2e-5
# The same bound per column, for long vectors whose error grows with their length.
ERROR_PER_COLUMN = 2.5e-7
# Above this many pairs per query, matrix multiplication is cheaper than scoring each pair individually.
MAX_ELEMENTWISE_PAIRS = 96
PAIRS_PER_BATCH = 1 << 16
MAX_BUFFERED_PAIRS = 1 << 21

PairIndices = tuple[np.ndarray, np.ndarray]


def summarize_vectors(vectors: np.ndarray) -> np.ndarray:
    coefficients = vectors @ dct_basis(vectors.shape[1])
    residual_norms = np.sqrt(
        np.maximum(squared_norms(vectors) - squared_norms(coefficients), 0)
    )
    return np.column_stack([coefficients, residual_norms]).astype(np.float32)


def outline_gaps(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a lower bound on the rounded vector distance for corresponding rows of left and right summaries."""
    error = SUMMARY_ERROR_BOUND * (squared_norms(left) + squared_norms(right))
    return np.sqrt(np.maximum(squared_norms(left - right) - error, 0)) - ROUNDING_STEP


def prefilter_pairs(
    query_block: Block, series_block: Block, rows: np.ndarray, radius: np.ndarray
) -> Iterator[PairIndices]:
    """For the given query ``rows``, yield the (query, series) pairs that may be within the query's ``radius``.

    Series dominated by high frequencies have very similar summaries. Queries left with many candidates are
    filtered again on the full float32 vectors, which is cheaper than enumerating the pairs.
    """
    dense_chunks = [rows[:0]]
    is_candidate = np.zeros(len(series_block), bool)
    for batch_rows, mask in _iter_candidate_masks(
        query_block["outline"][rows], series_block["outline"], rows, radius
    ):
        has_pairs = mask.any(axis=1)
        batch_rows = batch_rows[has_pairs]
        mask = mask[has_pairs]
        is_dense = mask.sum(axis=1, dtype=np.int32) > MAX_ELEMENTWISE_PAIRS
        dense_chunks.append(batch_rows[is_dense])
        is_candidate |= mask[is_dense].any(axis=0)
        match_rows, cols = nonzero_indices(mask[~is_dense])
        yield batch_rows[~is_dense][match_rows], cols
    if len(dense_rows := np.concatenate(dense_chunks)):
        series_rows = np.flatnonzero(is_candidate)
        right = series_block.take(series_rows).vectors.astype(np.float32)
        for chunk in np.array_split(dense_rows, len(dense_rows) // ROWS_PER_BLOCK + 1):
            for batch_rows, mask in _iter_candidate_masks(
                query_block.take(chunk).vectors.astype(np.float32), right, chunk, radius
            ):
                match_rows, cols = nonzero_indices(mask)
                yield batch_rows[match_rows], series_rows[cols]


def find_nearest_candidates(
    query_block: Block,
    series_block: Block,
    pairs: Iterable[PairIndices],
    k: np.ndarray,
    radius: np.ndarray,
) -> Iterator[ScoredPairs]:
    """Score ``pairs`` and yield a superset of each query's ``k`` nearest within its ``radius``, with distances."""
    for rows, cols in _batch_pairs(pairs):
        is_dense = np.bincount(rows)[rows] > MAX_ELEMENTWISE_PAIRS
        if not is_dense.all():
            yield _score_elementwise(
                query_block, series_block, rows[~is_dense], cols[~is_dense], radius
            )
        if is_dense.any():
            yield from _score_by_matmul(
                query_block, series_block, rows[is_dense], cols[is_dense], k, radius
            )


def prune_to_top_k(
    chunks: Iterable[tuple], k: np.ndarray, radius: np.ndarray
) -> Iterator[tuple]:
    """Prune chunks of ``(rows, series ids, distances, ...)`` to a superset of each row's ``k`` nearest.

    Once a row has ``k`` results, its ``radius`` is lowered in place, which narrows the upstream search.
    """
    buffer, num_retained, num_added = [], 0, 0
    for chunk in chunks:
        buffer.append(chunk)
        num_added += len(chunk[0])
        if 2 * num_added > num_retained + len(radius) // 8:
            buffer = [_prune_chunks(buffer, k, radius)]
            num_retained, num_added = len(buffer[0][0]), 0
        if num_retained > MAX_BUFFERED_PAIRS:
            num_retained = 0
            yield buffer.pop()
    if buffer:
        yield _prune_chunks(buffer, k, radius)


def _iter_candidate_masks(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, radius: np.ndarray
) -> Iterator[tuple]:
    """Yield the left vectors' ``rows`` in batches, with a mask of the right vectors that may be within ``radius``."""
    norm_scale = 1 - max(SUMMARY_ERROR_BOUND, ERROR_PER_COLUMN * left.shape[1])
    thresholds = (
        (radius[rows] + ROUNDING_STEP) ** 2 - norm_scale * squared_norms(left)
    ).astype(np.float32)[:, None]
    left = np.column_stack([left, np.ones(len(left), np.float32)])
    right = np.vstack([-2 * right.T, norm_scale * squared_norms(right)])
    step = max(4 * PAIRS_PER_BATCH // right.shape[1], 1)
    for start in range(0, len(rows), step):
        yield rows[start : start + step], left[
            start : start + step
        ] @ right <= thresholds[start : start + step]


def _prune_chunks(chunks: list[tuple], k: np.ndarray, radius: np.ndarray) -> tuple:
    rows, ids, distance, *_ = columns = _concat_chunks(chunks)
    rows, selected, distance = top_k_per_row(
        rows, np.arange(len(rows)), distance, ids, k
    )
    counts = np.bincount(rows, minlength=len(radius))
    radius[counts == k] = distance[counts.cumsum()[counts == k] - 1]
    return tuple(column[selected] for column in columns)


def _concat_chunks(chunks: list[tuple]) -> tuple:
    return tuple(map(np.concatenate, zip(*chunks, strict=True)))


def _batch_pairs(pairs: Iterable[PairIndices]) -> Iterator[PairIndices]:
    buffer, num_pairs = [], 0
    for chunk in pairs:
        buffer.append(chunk)
        num_pairs += len(chunk[0])
        if num_pairs >= PAIRS_PER_BATCH:
            yield _concat_chunks(buffer)
            buffer, num_pairs = [], 0
    if num_pairs:
        yield _concat_chunks(buffer)


def _score_elementwise(
    query_block: Block,
    series_block: Block,
    rows: np.ndarray,
    cols: np.ndarray,
    radius: np.ndarray,
) -> ScoredPairs:
    (query_rows, left), (series_rows, right) = (
        np.unique(side, return_inverse=True) for side in (rows, cols)
    )
    distance = score_pairs(
        row_distances,
        query_block.take(query_rows).vectors,
        series_block.take(series_rows).vectors,
        left,
        right,
    )
    in_range = distance <= radius[rows]
    return rows[in_range], cols[in_range], distance[in_range]


def _score_by_matmul(
    query_block: Block,
    series_block: Block,
    rows: np.ndarray,
    cols: np.ndarray,
    k: np.ndarray,
    radius: np.ndarray,
) -> Iterator[ScoredPairs]:
    has_pairs = [np.bincount(side) > 0 for side in (rows, cols)]
    (query_rows, left), (series_rows, right) = (
        (np.flatnonzero(side), side.cumsum() - 1) for side in has_pairs
    )
    allowed = np.zeros((len(query_rows), len(series_rows)), bool)
    allowed[left[rows], right[cols]] = True
    candidates = series_block.take(series_rows)
    step = max(8 * PAIRS_PER_BATCH // len(series_rows), 1)
    for start in range(0, len(query_rows), step):
        chunk = query_rows[start : start + step]
        mask = allowed[start : start + step]
        distances = PairwiseDistances(query_block.take(chunk), candidates)
        match_rows, match_cols, distance = distances.nearest(
            k[chunk], candidates["series_id"], mask, radius[chunk]
        )
        yield chunk[match_rows], series_rows[match_cols], distance
