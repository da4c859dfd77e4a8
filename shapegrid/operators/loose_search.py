"""Bitmap-based grid search for wide cells or low thresholds, where a band join would be too expensive.

A band join would replicate every row across dozens or hundreds of bands. Here each row is stored once, and votes
are counted on bitmaps, 64 pairs at a time. Each request has a ``min_votes`` and a ``factor`` that widens its cells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.bitmaps import QueryCellIndex, hash_cells, find_set_bits
from shapegrid.functions.blocks import Block, score_pairs
from shapegrid.functions.grid import Grid
from shapegrid.functions.nearest import (
    PairIndices,
    prune_to_top_k,
    find_nearest_candidates,
    outline_gaps,
    summarize_vectors,
)
from shapegrid.functions.shapes import squared_norms, znormalize
from shapegrid.operators.candidates import LOCATOR_COLUMNS, PAIR_SCHEMA
from shapegrid.operators.crossing import cross, pack_queries, pack_series
from shapegrid.operators.locating import fetch_points
from shapegrid.operators.ranking import rankable_copies, top_matches
from shapegrid.runtime import materialize

_REQUEST_COLUMNS = ["query_id", "signature", "min_votes", "factor"]


def count_candidates(
    requests: DataFrame, signatures: DataFrame, grid: Grid
) -> DataFrame:
    """Count each request's candidates among the packed signatures as ``found``, omitting requests with none."""

    def count_in_blocks(
        query_block: Block, series_blocks: Iterator[Block]
    ) -> Iterator[tuple]:
        match_candidates = _make_candidate_matcher(query_block, grid)
        totals = np.zeros(len(query_block), np.int64)
        for series_block in series_blocks:
            for rows, bitmaps in match_candidates(series_block):
                totals[rows] += np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        yield query_block["query_id"][totals > 0], totals[totals > 0]

    counts = cross(
        pack_queries(requests.select(*_REQUEST_COLUMNS)),
        signatures,
        count_in_blocks,
        "query_id bigint, found bigint",
    )
    return counts.groupBy("query_id").agg(F.sum("found").alias("found"))


def nearest_candidates(
    requests: DataFrame,
    members: DataFrame,
    collection: DataFrame,
    grid: Grid,
    max_k: int,
) -> DataFrame:
    """Return each request's ``k`` nearest candidates, with ``votes``, ``distance``, ``correlation`` and ``rank``."""

    def rank_candidates(
        query_block: Block, series_blocks: Iterator[Block]
    ) -> Iterator[tuple]:
        match_candidates = _make_candidate_matcher(query_block, grid)
        limit = np.full(len(query_block), np.inf)

        def prefilter_pairs(series_block: Block) -> Iterator[PairIndices]:
            for query_rows, bitmaps in match_candidates(series_block):
                rows, cols = find_set_bits(bitmaps)
                rows = query_rows[rows]
                within_limit = (
                    score_pairs(
                        outline_gaps,
                        query_block["outline"],
                        series_block["outline"],
                        rows,
                        cols,
                    )
                    <= limit[rows]
                )
                yield rows[within_limit], cols[within_limit]

        def iter_matches() -> Iterator[tuple]:
            for series_block in series_blocks:
                for rows, cols, distance in find_nearest_candidates(
                    query_block,
                    series_block,
                    prefilter_pairs(series_block),
                    query_block["k"],
                    limit,
                ):
                    factor = query_block["factor"][rows, None]
                    is_equal = (
                        query_block["signature"][rows] // factor
                        == series_block["signature"][cols] // factor
                    )
                    votes = (
                        is_equal.reshape(-1, grid.count, grid.grid_dim)
                        .all(axis=2)
                        .sum(axis=1)
                    )
                    correlation = score_pairs(
                        _compute_correlations,
                        query_block["points"],
                        series_block["points"],
                        rows,
                        cols,
                    )
                    yield rows, series_block["series_id"][
                        cols
                    ], distance, votes, correlation

        for rows, ids, distance, votes, correlation in prune_to_top_k(
            iter_matches(), query_block["k"], limit
        ):
            yield query_block["query_id"][
                rows
            ], ids, votes, distance, correlation, query_block["k"][rows]

    members = members.select(
        "series_id",
        "signature",
        *(name for name in LOCATOR_COLUMNS if name in members.columns),
    )
    fetched = fetch_points(
        collection, materialize(rankable_copies(members, max_k, "content_key"))
    ).series
    series = pack_series(
        fetched.where(F.col("points").isNotNull()), _compute_outline_columns
    )
    queries = pack_queries(
        requests.select(*_REQUEST_COLUMNS, "points", "k"), _compute_outline_columns
    )
    pairs = cross(
        queries, series, rank_candidates, f"{PAIR_SCHEMA}, correlation double, k int"
    )
    return top_matches(pairs, max_k).where(F.col("rank") <= F.col("k")).drop("k")


def _make_candidate_matcher(
    query_block: Block, grid: Grid
) -> Callable[[Block], Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Build a function that yields batches of request row indices with their candidate bitmaps for a series block."""
    groups = []
    for factor, min_votes in np.unique(
        np.column_stack([query_block["factor"], query_block["min_votes"]]), axis=0
    ).tolist():
        if min_votes <= grid.count:
            rows = np.flatnonzero(
                (query_block["factor"] == factor)
                & (query_block["min_votes"] == min_votes)
            )
            cell_index = QueryCellIndex(
                hash_cells(query_block["signature"][rows] // factor, grid.grid_dim)
            )
            groups.append((factor, min_votes, rows, cell_index))

    def match_candidates(
        series_block: Block,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for factor, min_votes, rows, cell_index in groups:
            for chunk, (bitmaps,) in cell_index.reaching(
                hash_cells(series_block["signature"] // factor, grid.grid_dim),
                [min_votes],
            ):
                yield rows[chunk], bitmaps

    return match_candidates


def _compute_outline_columns(points: np.ndarray) -> dict[str, np.ndarray]:
    return {"outline": summarize_vectors(znormalize(points))}


def _compute_correlations(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.clip(
        1 - squared_norms(znormalize(left) - znormalize(right)) / (2 * left.shape[1]),
        -1,
        1,
    )
