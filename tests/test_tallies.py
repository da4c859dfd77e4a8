"""Bitmap vote counts must match a brute-force pairwise comparison without materializing the pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shapegrid.functions import bitmaps
from shapegrid.functions.arrays import to_arrow
from shapegrid.functions.grid import Grid
from shapegrid.runtime import materialize


def create_signatures_df(spark, id_col: str, signatures: np.ndarray):
    table = pa.table(
        {
            id_col: np.arange(len(signatures)),
            "signature": to_arrow(signatures.astype(np.int32)),
        }
    )
    return materialize(spark.createDataFrame(table).coalesce(3))


def compute_vote_matrix(
    grid: Grid, queries: np.ndarray, series: np.ndarray
) -> np.ndarray:
    return (
        (queries[:, None] == series)
        .reshape(len(queries), len(series), grid.count, -1)
        .all(axis=3)
        .sum(axis=2)
    )


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 2**64 - 1), min_size=1, max_size=70))
def test_bit_sliced_sum_matches_per_bit_counts(words):
    bit_planes = bitmaps.bit_sliced_sum([np.array([word], np.uint64) for word in words])
    sums = [sum(word >> bit & 1 for word in words) for bit in range(64)]
    for value in range(len(words) + 1):
        assert bitmaps.bit_sliced_eq(bit_planes, value)[0] == sum(
            1 << bit for bit in range(64) if sums[bit] == value
        )


@pytest.mark.parametrize(
    "grid", [Grid(), Grid(1, 1), Grid(16, 1), Grid(12, 3), Grid(140, 2)]
)
def test_weighted_vote_counts_match_brute_force_across_bitmaps_and_buckets(
    monkeypatch, grid
):
    monkeypatch.setattr(bitmaps, "SERIES_PER_BITMAP", 130)
    monkeypatch.setattr(bitmaps, "WORDS_PER_SLAB", 100)
    rng = np.random.default_rng(0)
    queries, series = (
        rng.integers(-1, 1, (count, grid.sketch_size)) for count in (40, 300)
    )
    queries[:5], query_buckets, series_buckets = (
        series[:5],
        np.arange(40) % 3,
        np.arange(300) % 2,
    )
    weights = rng.choice([1, 1, 2, 7, 2**40 + 1], 300)
    votes = np.where(
        query_buckets[:, None] == series_buckets,
        compute_vote_matrix(grid, queries, series),
        0,
    )
    for min_votes in {1, grid.count // 4 + 1, grid.count}:
        counter = bitmaps.VoteCounter(
            bitmaps.hash_cells(queries, grid.grid_dim), query_buckets, min_votes
        )
        counter.add(bitmaps.hash_cells(series, grid.grid_dim), series_buckets, weights)
        expected = [
            (votes == num_votes) @ weights * (num_votes >= min_votes)
            for num_votes in range(grid.count + 1)
        ]
        np.testing.assert_array_equal(counter.counts.T, expected)
