"""Approximate search must reach its target recall with less work than exact search, and be exact at a recall of 1."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from shapegrid.functions.arrays import to_arrow, to_numpy
from shapegrid.operators import exact_search, neighbourhoods, partitioning
from shapegrid.operators.recall_search import RecallSearch, estimate_min_reach
from shapegrid.queries.inputs import Inputs
from shapegrid.sources.tables import QUERIES, SERIES
from tests import brute_force


def test_knn_graph_of_independent_walks_reaches_recall_with_few_comparisons(
    spark, monkeypatch
):
    monkeypatch.setattr(partitioning, "MIN_REGION_ROWS", 100)
    monkeypatch.setattr(partitioning, "MAX_REGION_ROWS", 100)
    comparison_count = spark.sparkContext.accumulator(0)
    closest_pairs = exact_search.closest_pairs

    def closest_pairs_spy(query_block, series_block, mask, *args):
        comparison_count.add(int(mask.sum()))
        return closest_pairs(query_block, series_block, mask, *args)

    monkeypatch.setattr(exact_search, "closest_pairs", closest_pairs_spy)
    z = brute_force.znormalize(
        np.random.default_rng(0).normal(size=(8000, 256)).cumsum(axis=1)
    )
    series = spark.createDataFrame(
        pa.table({"series_id": np.arange(len(z)), "points": to_arrow(z)})
    )
    graph = neighbourhoods.build_knn_graph(series, k=5, recall=0.9).toArrow()

    kth_dot_products = np.concatenate(
        [np.partition(chunk @ z.T, -6, axis=1)[:, -6] for chunk in np.split(z, 8)]
    )
    ids = to_numpy(graph["series_id"])
    kth_distances = np.sqrt(2 * 256 - 2 * kth_dot_products)
    assert np.bincount(ids).tolist() == [5] * len(z)
    assert np.mean(to_numpy(graph["distance"]) <= kth_distances[ids] + 1e-6) >= 0.9
    assert 0 < comparison_count.value < 0.15 * len(z) ** 2


def test_smaller_sample_increases_safety_margin():
    reaches = np.linspace(0, 1, 1001)
    assert (
        0.9
        < estimate_min_reach(reaches, 10_000, 0.9)
        < estimate_min_reach(reaches, 500, 0.9)
        < estimate_min_reach(reaches, 20, 0.9)
        == 1
    )
    assert estimate_min_reach(np.zeros(0), 1, 0.9) == 1


@pytest.mark.parametrize("recall", [0, 1.1])
def test_rejects_out_of_range_recall(spark, odd_dir, recall):
    inputs = Inputs(spark, odd_dir)
    with pytest.raises(ValueError, match="recall"):
        RecallSearch(inputs.series).nearest_to_recall(inputs.queries, recall=recall)
