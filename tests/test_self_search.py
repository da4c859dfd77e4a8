"""Similarity self-joins must find the exact nearest neighbours however regions and duplicates are partitioned."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from shapegrid.functions.arrays import to_arrow
from shapegrid.functions.blocks import Block
from shapegrid.functions.nearest import summarize_vectors, prefilter_pairs
from shapegrid.operators import exact_search, joins, neighbourhoods, partitioning
from tests import brute_force


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    """Generate random walks, noise, exact duplicates of one walk and rescaled copies of another, in random order."""
    rng = np.random.default_rng(0)
    walks = rng.normal(size=(200, 256)).cumsum(axis=1)
    noise = rng.normal(size=(100, 256))
    duplicates = walks[:1].repeat(40, axis=0)
    rescaled = walks[1] * np.arange(2, 82)[:, None]
    return rng.permutation(np.vstack([walks, noise, duplicates, rescaled]))


@pytest.fixture(
    params=[(20, 1000), (1000, 0)], ids=["many_regions", "one_region_and_no_broadcast"]
)
def series(request, spark, points, monkeypatch):
    region_rows, broadcast_rows = request.param
    monkeypatch.setattr(partitioning, "MIN_REGION_ROWS", region_rows)
    monkeypatch.setattr(partitioning, "MAX_REGION_ROWS", region_rows)
    monkeypatch.setattr(partitioning, "MAX_PIECE_ROWS", 30)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(exact_search, "MAX_SCAN_QUERIES", 0)
    return spark.createDataFrame(
        pa.table({"series_id": np.arange(len(points)), "points": to_arrow(points)})
    )


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    z = brute_force.znormalize(points)
    distances = np.array([np.linalg.norm(z - row, axis=1) for row in z]).round(6)
    np.fill_diagonal(distances, np.inf)
    return distances


def test_outliers_are_exact_with_early_termination(series, points, monkeypatch):
    monkeypatch.setattr(neighbourhoods, "SUSPECTS_PER_OUTLIER", 1)
    distances = pairwise_distances(points)
    expected_ids = np.argsort(-distances.min(axis=1), kind="stable")[:30]
    outliers = neighbourhoods.find_outliers(series, 30).toArrow().sort_by("rank")
    assert outliers["series_id"].to_pylist() == expected_ids.tolist()
    assert (
        outliers["nearest_id"].to_pylist()
        == distances[expected_ids].argmin(axis=1).tolist()
    )
    np.testing.assert_allclose(
        outliers["distance"], distances[expected_ids].min(axis=1), rtol=0, atol=2e-9
    )


def test_skewed_region_is_split_into_bounded_chunks(series, points):
    partitioned = partitioning.PartitionedSeries.of(series, None)
    result = partitioned.gathered(
        lambda chunk: [np.full(len(chunk), len(chunk))], "size int"
    ).series.toArrow()
    assert sorted(result["series_id"].to_pylist()) == list(range(len(points)))
    assert max(result["size"].to_pylist()) < 50 and False in result["whole"].to_pylist()


def test_prefilter_prunes_noise_pairs_without_false_negatives():
    noise = np.random.default_rng(0).normal(size=(400, 256))
    block = Block(
        {"points": noise, "outline": summarize_vectors(brute_force.znormalize(noise))}
    )
    distances = pairwise_distances(noise)
    max_distances = np.sort(distances)[:, 4]
    pair_counts = np.zeros(distances.shape, int)
    for pairs in prefilter_pairs(block, block, np.arange(len(noise)), max_distances):
        np.add.at(pair_counts, pairs, 1)
    assert (pair_counts[distances <= max_distances[:, None]] == 1).all()
    assert pair_counts.sum() < 7 * len(noise)


def test_exact_knn_graph_handles_duplicates_and_skewed_regions(series, points):
    distances = pairwise_distances(points)
    graph = (
        neighbourhoods.build_knn_graph(series, k=5, recall=1)
        .orderBy("series_id", "rank")
        .toArrow()
    )
    assert (
        graph["neighbour_id"].to_pylist()
        == np.argsort(distances, kind="stable")[:, :5].ravel().tolist()
    )
    np.testing.assert_allclose(
        graph["distance"], np.sort(distances)[:, :5].ravel(), rtol=0, atol=2e-9
    )
