"""Tests for grid quantization, the vote threshold and search results on a small, hand-verifiable dataset."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from shapegrid.functions.grid import Grid, coarsen_signature
from shapegrid.functions.points import z_normalize
from shapegrid.operators import profiles
from shapegrid.operators.grid_search import GridSearch
from shapegrid.operators.sketching import (
    COORDINATE_SENTINEL,
    Encoder,
    build_partial_signatures,
    to_postings,
)
from shapegrid.sources.tables import QUERIES, SERIES
from tests import made_up
from tests.support import assert_same_rows

ENCODER = Encoder(
    np.array([[1, 1, -1, -1], [1, -1, 1, -1], [1, -1, -1, 1], [-1, 1, 1, 1.0]]),
    Grid(4, 2, 2, length=4),
)
POINTS = [
    [1, 2, 5, 7],
    [12, 14, 20, 24],
    [7, 5, 2, 1],
    [1, 2, 3, 5],
    [0, 2, 0, 2],
    [1, 3, 4, 9],
    [2, 1, 4, 6],
]


def create_series_df(spark, series_points, key="series_id"):
    table = made_up.series_table(
        [
            (series_id, None, None, points)
            for series_id, points in enumerate(series_points, 1)
        ]
    )
    return spark.createDataFrame(table).withColumnRenamed("series_id", key)


def test_signatures_match_expected_values(spark):
    members = ENCODER.members(create_series_df(spark, POINTS)).orderBy("series_id")
    assert [row.signature for row in members.collect()] == [
        [-2, -1, 0, 1],
        [-2, -1, 0, 1],
        [1, 0, 0, -2],
        [-2, -2, 0, 1],
        [0, -3, 0, 1],
        [-2, -2, 0, 1],
        [-2, -1, 0, 0],
    ]


@pytest.mark.parametrize(("threshold", "count"), [(0.4, 5), (0.5, 2), (1.0, 0)])
def test_search_returns_expected_matches(spark, threshold, count):
    series = create_series_df(spark, POINTS)
    queries = create_series_df(spark, [[2, 4, 6, 11]], "query_id")
    matches = GridSearch(ENCODER.members(series), series, ENCODER.grid).nearest(
        ENCODER.probes(queries), threshold
    )
    # Series 7 is nearer than series 5 but shares no cell with the query. Series 1 and 2 tie.
    expected = [
        (4, 0.123846),
        (6, 0.193352),
        (1, 0.538623),
        (2, 0.538623),
        (5, 1.95304),
    ]
    assert [
        (row.series_id, row.distance) for row in matches.orderBy("rank").collect()
    ] == expected[:count]


def test_negative_multiples_of_cell_width_map_to_lower_cell(spark):
    sketch = [-4.0, -2.5, -2.0, -0.5, -0.0, 0.0, 1.9, 2.0]
    fine, coarse = Grid(8), Grid(8, cell_width=4)
    df = spark.range(1).select(F.lit(sketch).alias("sketch"))
    cells = df.select(
        fine.signature(),
        coarse.signature(),
        coarsen_signature(fine.signature(), F.lit(2)),
    ).first()
    assert (
        cells[0]
        == fine.quantize(np.array([sketch]))[0].tolist()
        == [-3, -2, -2, -1, 0, 0, 0, 1]
    )
    assert cells[1] == cells[2]


def test_min_votes_strictly_exceeds_exact_threshold():
    assert [Grid().min_votes(tenth / 10) - 1 for tenth in range(11)] == [
        0,
        1,
        3,
        4,
        6,
        7,
        9,
        10,
        12,
        13,
        15,
    ]
    assert Grid(100).min_votes(0.58) == 30
    assert Grid().min_votes(-1) == 1


@pytest.mark.parametrize(
    "parameters", [(5, 2, 2), (0, 1, 2), (4, 0, 2), (4, 2, 0), (4, 2, float("nan"))]
)
def test_rejects_invalid_grid_parameters(parameters):
    with pytest.raises(ValueError, match="grid dimension|cell width"):
        Grid(*parameters)


def test_projection_vectors_are_deterministic_per_seed(spark):
    vectors = Encoder.draw(spark, Grid(), seed=42).vectors
    assert vectors[:2, :8].tolist() == [
        [1, 1, 1, 1, 1, -1, 1, -1],
        [1, 1, 1, -1, -1, 1, -1, -1],
    ]
    assert abs(vectors.mean()) < 0.05
    assert abs((vectors * Encoder.draw(spark, Grid(), seed=43).vectors).mean()) < 0.05


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0, 1.0])], [(0, [1.0, 1.0]), (1, [1.0])], [(0, [1.0, None])]]
)
def test_rejects_malformed_vectors(spark, rows):
    with pytest.raises(ValueError, match="vectors"):
        Encoder.from_table(
            spark.createDataFrame(rows, "vector_no long, weights array<float>"),
            grid_dim=1,
        )


def test_signature_is_invariant_to_offset_and_scale(spark):
    pulse = np.where(np.arange(256) % 51 == 0, 3.0, 0.0)
    series = [
        gain * points + offset
        for points in (made_up.walk(1), pulse)
        for gain, offset in ((1, 0), (3, 10_000))
    ]
    members = (
        Encoder.draw(spark, Grid())
        .members(create_series_df(spark, series))
        .orderBy("series_id")
        .collect()
    )
    assert (
        members[0].signature
        == members[1].signature
        != members[2].signature
        == members[3].signature
    )


def test_zero_sketch_value_maps_to_cell_zero(spark):
    encoder = Encoder(np.repeat([[1.0, -1.0]], 128, axis=1), Grid(1, 1))
    palindromes = [
        np.concatenate([made_up.walk(seed, 128), made_up.walk(seed, 128)[::-1]])
        for seed in range(40)
    ]
    assert [
        row.signature
        for row in encoder.members(create_series_df(spark, palindromes)).collect()
    ] == [[0]] * 40


def test_std_is_numerically_stable_with_large_offset(spark):
    assert (
        profiles.compute_statistics(
            create_series_df(spark, [[10_001, 10_002, 10_003, 10_004]])
        )
        .first()
        .std
        == 1.25**0.5
    )


def test_z_normalize_runs_in_linear_time(spark):
    series = create_series_df(spark, [made_up.walk(1, 200_000)]).repartition(2)
    start_time = time.monotonic()
    assert series.select(F.array_max(z_normalize())).first()[0] > 0
    assert time.monotonic() - start_time < 60


def test_signatures_round_trip_through_postings(spark):
    members = ENCODER.members(create_series_df(spark, POINTS)).select(
        "series_id", "signature"
    )
    postings = to_postings(members, ENCODER.grid, "series_id")
    assert_same_rows(build_partial_signatures(postings, ENCODER.grid, 2), members)
    duplicate_postings = postings.unionAll(postings).where("grid_id = 0")
    assert build_partial_signatures(duplicate_postings, ENCODER.grid, 2).isEmpty()
    partial_signature = F.concat(
        F.slice("signature", 1, 2), F.lit([COORDINATE_SENTINEL] * 2)
    )
    assert_same_rows(
        build_partial_signatures(duplicate_postings, ENCODER.grid, 1),
        members.withColumn("signature", partial_signature),
    )
