"""Test that the permutation index achieves high nearest-neighbour recall and returns exact scores."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from shapegrid.llm import permutation_index, queries
from shapegrid.llm.permutation_index import PermutationIndex, nearest_neighbours
from shapegrid.llm.pivots import PivotRegions
from tests.brute_force import rows as stored_rows
from tests.llm import brute_force, made_up


def embeddings(spark, rows):
    return made_up.table(
        spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64())
    )


def validate_and_compute_recall(results, ids, vectors) -> float:
    """Validate all scores and ranks, then return recall@5 over the query ids (multiples of 50)."""
    ground_truth = brute_force.nearest(ids, vectors, ids[ids % 50 == 0])
    unit_vectors = vectors.T / np.linalg.norm(vectors, axis=1)
    vectors_by_id = dict(zip(ids, unit_vectors.T, strict=True))
    sorted_results = sorted(
        results, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert [row[:2] for row in sorted_results] == [
        (query_id, rank) for query_id in sorted(ground_truth) for rank in range(1, 6)
    ]
    assert (
        max(
            abs(row.score - vectors_by_id[row.query_id] @ vectors_by_id[row.vec_id])
            for row in results
        )
        < 1e-12
    )
    return np.mean([row.vec_id in dict(ground_truth[row.query_id]) for row in results])


def test_recall_on_random_vectors_with_one_third_duplicates(scattered, monkeypatch):
    monkeypatch.setattr(permutation_index, "QUERIES_PER_BLOCK", 100)
    ids = np.arange(12_000)
    vectors = np.random.default_rng(0).normal(size=(12_000, 48))
    vectors[1::3] = vectors[1]
    df = (
        embeddings(scattered, zip(ids, vectors, strict=True))
        .select("vec_id", "embedding")
        .checkpoint()
    )
    index = PermutationIndex.build(df)
    queries_df = df.where("vec_id % 50 = 0")
    results = index.search(queries_df).collect()
    assert index.n_shards > 1
    assert [row.vec_id for row in sorted(results) if row.query_id == 100] == [
        1,
        4,
        7,
        10,
        13,
    ]
    assert index.recall(queries_df) == pytest.approx(
        recall := validate_and_compute_recall(results, ids, vectors)
    )
    assert recall >= 0.9


@pytest.mark.parametrize(
    ("size", "noise"), [(8_000, 0.001), (24_000, 0.0003), (8_000, 0.02)]
)
def test_recall_within_near_duplicate_cluster(spark, size, noise):
    ids = np.arange(size)
    vectors = np.random.default_rng(0).normal(size=(size, 64))
    vectors[1::3] = vectors[1] + noise * vectors[1::3]
    df = (
        embeddings(spark, zip(ids, vectors, strict=True))
        .select("vec_id", "embedding")
        .checkpoint()
    )
    results = PermutationIndex.build(df).search(df.where("vec_id % 50 = 0")).collect()
    ground_truth = brute_force.nearest(
        ids, vectors, ids[(ids % 50 == 0) & (ids % 3 == 1)]
    )
    cluster_recall = np.mean(
        [
            row.vec_id in dict(ground_truth[row.query_id])
            for row in results
            if row.query_id in ground_truth
        ]
    )
    overall_recall = validate_and_compute_recall(results, ids, vectors)
    assert (
        cluster_recall == 1 and overall_recall >= 0.9
    ), f"recall is {cluster_recall:.3f} in the crowd and {overall_recall:.3f} overall"


def test_queries_near_dense_cluster_have_full_recall(spark):
    ids = np.arange(8_000)
    vectors = np.random.default_rng(1).normal(size=(8_000, 64))
    noise_scale = np.where(ids % 50 == 0, 1.0, 0.001)[:, None]
    vectors = np.where(
        ((ids % 50 == 0) | (ids % 3 == 1))[:, None],
        vectors[1] + noise_scale * vectors,
        vectors,
    )
    df = (
        embeddings(spark, zip(ids, vectors, strict=True))
        .select("vec_id", "embedding")
        .checkpoint()
    )
    results = PermutationIndex.build(df).search(df.where("vec_id % 50 = 0")).collect()
    assert validate_and_compute_recall(results, ids, vectors) == 1


@pytest.mark.parametrize("shared_direction", [0, 2])
def test_queries_probe_few_regions_on_clustered_vectors(
    spark, monkeypatch, tmp_path, shared_direction
):
    for name, value in {
        "VECTORS_PER_SHARD": 512,
        "QUERIES_PER_BLOCK": 8,
        "BLOCKS_PER_TASK": 1,
    }.items():
        monkeypatch.setattr(permutation_index, name, value)
    ids = np.arange(12_000)
    rng = np.random.default_rng(2)
    centroids = shared_direction + rng.normal(size=(301, 64))
    vectors = centroids[ids % 301] + 0.5 * rng.normal(size=(12_000, 64))
    df = (
        embeddings(spark, zip(ids, vectors, strict=True))
        .select("vec_id", "embedding")
        .checkpoint()
    )
    PermutationIndex.build(df).save(str(tmp_path))
    index = PermutationIndex.open(spark, str(tmp_path))
    queries_df = df.where("vec_id % 50 = 0")
    assert sum(index.regions.sizes) == len(ids) and index.probes < 0.2 * len(
        index.regions
    )
    assert (
        validate_and_compute_recall(index.search(queries_df).collect(), ids, vectors)
        >= 0.9
    )
    assert (
        validate_and_compute_recall(
            index.search(queries_df, rerank_share=1).collect(), ids, vectors
        )
        == 1
    )


def test_oversized_pivot_gets_own_region_and_probing_reaches_min_candidates():
    regions = PivotRegions.pack({0: 2, 1: 50, 2: 6, 3: 4, 5: 1}, capacity=10)
    assert (regions.starts, regions.sizes) == ([0, 1, 2, 5], [2, 50, 10, 1])
    query_indices, probed_regions = regions.visits(
        np.array([[1, 2, 3, 4, 0, 5], [5, 0, 1, 2, 3, 4]]), probes=1, least=6
    )
    assert list(zip(query_indices, probed_regions, strict=True)) == [
        (0, 1),
        (1, 3),
        (1, 2),
    ]


def test_ignores_invalid_rows_and_breaks_ties_by_smaller_id(spark, tmp_path):
    valid_rows = [
        (0, [1, 0]),
        (9, [1e300, 1e300]),
        (3, [1e-300, 0]),
        (2, [4, 0]),
        (2, [4, 0]),
        (2, [0, 1]),
        (-1, [-1, 0]),
    ]
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, np.nan], [np.inf, 1]]
    df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 20), (None, [1, 0])]
    )
    PermutationIndex.build(df).save(str(tmp_path))
    index = PermutationIndex.open(spark, str(tmp_path))
    results = sorted(index.search(df.where("vec_id = 0 OR vec_id >= 20")).collect())
    assert results == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 9, pytest.approx(0.5**0.5)),
        (0, 4, -1, -1.0),
    ]


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    df = embeddings(
        spark,
        [
            (0, [1, 0]),
            (1, [2, 0]),
            (2, [0, 1]),
            (3, [1, 0, 0]),
            (4, [3, 0, 0]),
            (5, None),
        ],
    )
    result_df = nearest_neighbours(df, df.where("vec_id IN (0, 3, 5)"))
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 0.0),
        (3, 1, 4, 1.0),
    ]
    with pytest.raises(ValueError, match="from 2 to 3 components"):
        PermutationIndex.build(df)
    with pytest.raises(ValueError, match="queries have 3 components"):
        PermutationIndex.build(df.where("vec_id < 3")).search(df.where("vec_id = 3"))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_results_when_index_has_no_other_ids(spark, rows):
    assert (
        PermutationIndex.build(embeddings(spark, rows))
        .search(embeddings(spark, [(0, [2.0])]))
        .isEmpty()
    )


def test_recall_on_sample_embeddings(spark, larger_sample_dir):
    rows = stored_rows(larger_sample_dir, "embeddings")
    ids, vectors = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    assert (
        validate_and_compute_recall(
            queries.permutation_neighbours(spark, larger_sample_dir).collect(),
            ids,
            vectors,
        )
        >= 0.9
    )
