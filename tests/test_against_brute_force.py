"""Tests of built-in analyses with no SQL equivalent, checked against NumPy or their stated error bounds."""

from __future__ import annotations

import ast

import numpy as np
import pytest
from shapegrid.operators import neighbourhoods
from shapegrid.queries import collection, sql, streams
from shapegrid.sources.random_walks import generate_random_walks
from tests import brute_force
from tests.brute_force import query_shapes


@pytest.fixture(params=["sample", "odd"])
def results(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def data_dir(results):
    return results.data_dir


def validate_and_compute_miss_rate(matches, query_ids, series_ids, true_distances, k):
    """Validate the distances and ranks of ``(query, series, distance, rank)`` rows and return the top-k miss rate."""
    assert len({row[:2] for row in matches}) == len(matches) == k * len(query_ids)
    matches = sorted(matches, key=lambda row: (row[0], row[2], row[1]))
    match_query_ids, match_series_ids, distances, ranks = map(
        np.array, zip(*matches, strict=True)
    )
    assert ranks.tolist() == list(range(1, k + 1)) * len(query_ids)
    query_indices = np.searchsorted(query_ids, match_query_ids)
    np.testing.assert_allclose(
        distances,
        true_distances[query_indices, np.searchsorted(series_ids, match_series_ids)],
        rtol=0,
        atol=1e-9,
    )
    return np.mean(distances > np.sort(true_distances)[query_indices, k - 1])


def test_distance_quantiles_use_all_series_in_large_collection(spark):
    series = generate_random_walks(
        spark.range(20_000).toDF("series_id"), length=8
    ).checkpoint()
    z = brute_force.znormalize(np.array(series.toArrow()["points"].to_pylist()))
    nearest_dot_products = np.concatenate(
        [np.partition(batch @ z.T, -2)[:, -2] for batch in np.split(z, 100)]
    )
    nearest_distances = np.sqrt(np.maximum(16 - 2 * nearest_dot_products, 0))
    for pct, distance in neighbourhoods.nearest_distance_quantiles(series).collect():
        assert 100 * np.mean(nearest_distances <= distance) == pytest.approx(
            pct, abs=0.03
        )


def assert_volumes_are_close(actual, data_dir):
    assert [row.cell_width for row in actual] == [1, 2, 4, 8, 16]
    normalized_series = query_shapes(data_dir)[1], brute_force.shapes(data_dir)[1]
    for width, cell_count, pair_count in actual:
        query_cells, series_cells = (
            brute_force.cells(data_dir, z, width) for z in normalized_series
        )
        assert cell_count == sum(
            len(np.unique(series_cells[:, grid_id], axis=0)) for grid_id in range(15)
        )
        assert pair_count == pytest.approx(
            np.count_nonzero(brute_force.votes(query_cells, series_cells)), rel=0.03
        )
