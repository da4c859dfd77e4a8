"""The NumPy kernels that run inside tasks, on random inputs."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shapegrid.functions.blocks import Block, PairwiseDistances, top_k_per_row
from shapegrid.functions.graphs import spanning_forest_edges
from shapegrid.functions.grid import Grid
from shapegrid.functions.regions import RegionTree, dct_basis
from shapegrid.functions.sliding import SlidingDistances, Windows
from shapegrid.functions.warping import top_k_by_dtw, dtw_distances
from shapegrid.operators.bands import Banding
from tests import brute_force

seeds = st.integers(0, 2**32)
deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=60
)


def generate_clustered_walks(
    random: np.random.Generator, count: int, length: int = 64
) -> np.ndarray:
    """Walks around three centres, from exact copies through near ones to unrelated ones."""
    centres = np.random.default_rng(0).normal(size=(3, length)).cumsum(axis=1)
    spread = random.choice([0, 1e-8, 1e-6, 1e-2, 1], size=(count, 1))
    return centres[random.integers(3, size=count)] + spread * random.normal(
        size=(count, length)
    ).cumsum(axis=1)


@deterministic_settings
@given(seeds, st.integers(1, 50))
def test_block_distances_equal_those_by_subtraction(seed, k):
    random = np.random.default_rng(seed)
    left = generate_clustered_walks(random, 20)
    right = generate_clustered_walks(random, 40)
    ids = random.permutation(40)
    allowed = random.random((20, 40)) < 0.8
    truth = brute_force.distances(
        brute_force.znormalize(left), brute_force.znormalize(right)
    )
    radius = truth[np.arange(20), random.integers(40, size=20)]
    distances = PairwiseDistances(Block({"points": left}), Block({"points": right}))

    inside = allowed & (truth <= radius[:, None])
    np.testing.assert_array_equal(distances.within(radius, allowed), inside)
    rows, cols, found = distances.nearest(k, ids, allowed, radius)
    ranked = [
        sorted(zip(truth[row, inside[row]], ids[inside[row]], strict=True))
        for row in range(20)
    ]
    expected = [(row, *pair) for row, pairs in enumerate(ranked) for pair in pairs[:k]]
    assert list(zip(rows, found, ids[cols], strict=True)) == expected
    pearson = np.corrcoef(left, right)[:20, 20:]
    np.testing.assert_allclose(
        distances.correlations(rows, cols), pearson[rows, cols], atol=1e-12
    )


@deterministic_settings
@given(seeds, st.integers(2, 30), st.integers(0, 12))
def test_warping_equals_the_textbook_recurrence(seed, length, max_shift):
    left, right = np.random.default_rng(seed).normal(size=(2, 5, length))
    expected = [
        brute_force.warped(a, b, max_shift) for a, b in zip(left, right, strict=True)
    ]
    np.testing.assert_allclose(
        dtw_distances(left, right, max_shift), expected, atol=1e-9
    )


@deterministic_settings
@given(seeds, st.integers(1, 20), st.sampled_from([3, 30, 64]), st.sampled_from([0, 2]))
def test_a_radius_reaches_the_region_of_every_series_within_it(
    seed, count, length, expected_radius
):
    random = np.random.default_rng(seed)
    sample, queries, series = (
        generate_clustered_walks(random, 60, length) for _ in range(3)
    )
    regions = RegionTree.fit(sample @ dct_basis(length), count, expected_radius)
    truth = brute_force.distances(queries, series)
    radius = truth[np.arange(60), random.integers(60, size=60)]
    homes = regions.home(series)
    assert len(set(homes)) <= count
    for row, reached in enumerate(regions.within(queries, radius).to_pylist()):
        assert len(set(reached)) == len(reached)
        assert set(homes[truth[row] <= radius[row]]) <= set(reached)


def test_regions_are_evenly_filled_and_a_short_radius_reaches_few():
    walks = brute_force.znormalize(
        np.random.default_rng(0).normal(size=(8000, 256)).cumsum(axis=1)
    )
    regions = RegionTree.fit(walks[:2000] @ dct_basis(256), 64)
    assert np.bincount(regions.home(walks)).max() < 2 * len(walks) / 64
    assert len(regions.within(walks, np.full(len(walks), 0.5)).flatten()) < 2 * len(
        walks
    )


@deterministic_settings
@given(st.lists(st.booleans(), min_size=1, max_size=16).filter(any), st.data())
def test_a_pair_with_enough_votes_belongs_to_exactly_one_band(agreed, data):
    min_votes = data.draw(st.integers(1, sum(agreed)))
    banding = Banding(
        Grid(len(agreed), 1),
        min_votes,
        depth=data.draw(st.integers(1, min(3, min_votes))),
    )
    shared = [
        last_part
        for band, last_part in banding.bands.items()
        if all(agreed[at] for at in band)
    ]
    assert shared.count(banding.owning_part(np.array(agreed)[:, None])[0]) == 1


def test_more_queries_get_deeper_bands():
    assert [
        Banding.cheapest(Grid(), 10, queries).depth for queries in (10**3, 10**10)
    ] == [1, 2]


@deterministic_settings
@given(seeds, st.sampled_from([0, 0.02, 0.1, 1]))
def test_spanning_links_connect_what_the_matrix_connects(seed, density):
    linked = np.random.default_rng(seed).random((25, 30)) < density
    row_ids = np.arange(25)
    col_ids = np.arange(20, 50)
    a, b = spanning_forest_edges(linked, row_ids, col_ids)
    assert len(a) < 55
    all_links = [
        (row_ids[row], col_ids[col])
        for row, col in np.argwhere(linked)
        if row_ids[row] != col_ids[col]
    ]
    assert brute_force.components(zip(a, b, strict=True)) == brute_force.components(
        all_links
    )


@pytest.mark.parametrize("k", [1, 3, 500])
def test_pruned_warping_keeps_the_best_of_a_crowd(k):
    random = np.random.default_rng(k)
    shapes = random.normal(size=(3, 96)).cumsum(axis=1)
    points = shapes[np.arange(150) % 3] + random.normal(size=(150, 96)) * random.choice(
        [0, 0.1, 0.5, 2], (150, 1)
    )
    asked = Block({"points": points[:12]})
    stored = Block({"points": points, "series_id": -np.arange(150)})
    candidates = random.random((12, 150)) < np.linspace(0, 1, 12)[:, None]
    rows, cols = np.nonzero(candidates)
    all_warped = dtw_distances(asked.vectors[rows], stored.vectors[cols], 8)
    expected = top_k_per_row(rows, cols, all_warped, stored["series_id"], k)
    np.testing.assert_array_equal(
        top_k_by_dtw(asked, stored, candidates, k, 8), expected
    )
    limit = np.zeros(len(asked))
    np.maximum.at(limit, expected[0], expected[2])
    np.testing.assert_array_equal(
        top_k_by_dtw(asked, stored, candidates, k, 8, limit), expected
    )
    assert len(
        top_k_by_dtw(asked, stored, candidates, k, 8, 0.0)[0]
    ) == np.count_nonzero(expected[2] <= 1e-6)


@pytest.mark.parametrize(("offset", "spike"), [(0, 0), (1e7, 0), (0, 1e9), (0, np.nan)])
def test_sliding_distances_round_like_plain_ones(offset, spike):
    values = np.tile(np.random.default_rng(0).normal(size=70).cumsum(), 3) + offset
    values[100] += spike
    left = Windows(1, 0, values, 24)
    right = Windows(1, 0, values[60:130], 24)
    rows, cols = np.indices((len(left), len(right))).reshape(2, -1)
    expected = brute_force.distances(left.vectors, right.vectors).ravel()
    np.testing.assert_array_equal(
        SlidingDistances(left, right).rounded(rows, cols), expected
    )
