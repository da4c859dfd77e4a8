"""Large batches must return correct results without shuffling a copy of each row per matching region, band or cell."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from shapegrid.functions.regions import dct_basis
from shapegrid.operators import (
    bands,
    crossing,
    exact_search,
    joins,
    partitioning,
    sensors,
    subsequences,
    tiles,
)
from shapegrid.queries.catalogue import discover_analyses, stated_sql
from tests import brute_force, made_up
from tests.support import assert_same_rows, find_plan_nodes, run_sql

SERIES_COUNT = 1200


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write a synthetic dataset of independent random walks, a loose cluster of ramps and near duplicates of both."""
    rng = np.random.default_rng(0)
    schemas = {name: table.schema for name, table in made_up.odd_tables().items()}
    walks = brute_force.znormalize(rng.normal(size=(500, 256)).cumsum(axis=1))
    ramps = (
        np.linspace(-1.73, 1.73, 256)
        + 0.2 * rng.normal(size=(500, 17)) @ dct_basis(256)[:, :17].T
    )
    near_duplicates = np.vstack([walks[:10], ramps[:10]]).repeat(
        10, axis=0
    ) + 0.01 * rng.normal(size=(200, 256))
    all_points = np.vstack([walks, ramps, near_duplicates])
    series = [
        {"series_id": series_id, "points": points}
        for series_id, points in enumerate(all_points.tolist())
    ]
    queries = [
        {
            "query_id": query_id,
            "points": points,
            "threshold": Decimal(query_id % 11) / 10,
            "top_k": query_id % 7,
        }
        for query_id, points in enumerate(
            (all_points[::8] + 0.01 * rng.normal(size=(150, 256))).tolist()
        )
    ]
    rows_by_table = {"time_series": series, "query_series": queries}
    tables = {
        name: pa.Table.from_pylist(rows, schemas[name])
        for name, rows in rows_by_table.items()
    }
    return made_up.write_folder(
        tmp_path_factory.mktemp("shapes"),
        {**tables, "projection_vectors": made_up.vectors()},
    )


@pytest.fixture
def run_as_if_large(spark, data_dir, monkeypatch):
    """Provide a function that runs a named analysis and returns its rows and the ratio of shuffle to series bytes."""
    monkeypatch.setattr(exact_search, "MAX_SCAN_QUERIES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1000)
    monkeypatch.setattr(bands, "PAIRS_PER_SHUFFLED_ROW", 0.1)
    monkeypatch.setattr(partitioning, "MIN_REGION_ROWS", 12)
    monkeypatch.setattr(partitioning, "MAX_REGION_ROWS", 12)
    monkeypatch.setattr(crossing, "QUERIES_PER_TASK", 700)
    monkeypatch.setattr(crossing, "PACKED_ROWS", 500)
    shuffle_sizes = []

    def track_shuffle_size(action):
        def wrapper(df):
            result = action(df)
            shuffle_sizes.extend(
                node.metrics().apply("dataSize").value()
                for node in find_plan_nodes(df, "ShuffleExchangeExec")
            )
            return result

        return wrapper

    for action in ("checkpoint", "collect", "toArrow"):
        monkeypatch.setattr(
            DataFrame, action, track_shuffle_size(getattr(DataFrame, action))
        )
    return lambda name: (
        discover_analyses()[name](spark, data_dir).toArrow(),
        sum(shuffle_sizes) / (SERIES_COUNT * 256 * 4),
    )


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    return run_sql(stated_sql(discover_analyses()[name]), data_dir)


def test_partitioned_cross_join_emits_each_pair_once(spark, monkeypatch):
    def list_pairs(query_block, series_blocks):
        assert len(query_block) < 40
        for block in series_blocks:
            yield query_block["query_id"].repeat(len(block)), np.tile(
                block["series_id"], len(query_block)
            )

    monkeypatch.setattr(crossing, "QUERIES_PER_TASK", 20)
    monkeypatch.setattr(crossing, "PACKED_ROWS", 7)
    queries = spark.range(50).toDF("query_id")
    series = spark.range(0, 90, 1, 3).toDF("series_id")
    sides = crossing.pack_queries(queries), crossing.pack_series(
        series.where("series_id >= 30")
    )
    pairs = crossing.cross(*sides, list_pairs, "query_id bigint, series_id bigint")
    assert_same_rows(pairs, queries.crossJoin(series).where("series_id >= 30"))


def test_widening_search_does_not_replicate_rows_per_width_and_band(
    run_as_if_large, data_dir
):
    result, shuffle_ratio = run_as_if_large("widening_search")
    assert_same_rows(result, run_reference_sql("widening_search", data_dir))
    assert shuffle_ratio < 3


def test_mixed_thresholds_do_not_replicate_rows_per_band(run_as_if_large, data_dir):
    result, shuffle_ratio = run_as_if_large("per_request_search")
    assert_same_rows(result, run_reference_sql("per_request_search", data_dir))
    assert shuffle_ratio < 3


@pytest.mark.parametrize("max_broadcast_rows", [1000, 100_000])
def test_dtw_rerank_does_not_replicate_rows_per_shared_band(
    run_as_if_large, data_dir, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(bands, "PAIRS_PER_SHUFFLED_ROW", 100)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    result, shuffle_ratio = run_as_if_large("warped_rerank")
    monkeypatch.setattr(exact_search, "MAX_SCAN_QUERIES", SERIES_COUNT)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100_000)
    assert_same_rows(result, run_as_if_large("warped_rerank")[0])
    assert shuffle_ratio < 14


@pytest.mark.parametrize("name", ["warped_rerank", "scoped_search"])
def test_tiled_search_matches_scan_on_edge_cases(spark, odd_dir, monkeypatch, name):
    expected = discover_analyses()[name](spark, odd_dir).toArrow()
    monkeypatch.setattr(exact_search, "MAX_SCAN_QUERIES", 0)
    monkeypatch.setattr(tiles, "TILE_ROWS", 8)
    assert_same_rows(discover_analyses()[name](spark, odd_dir), expected)


def test_readings_are_repartitioned_before_aggregation(spark, monkeypatch):
    monkeypatch.setattr(sensors, "READINGS_PER_TASK", 2000)
    columns = (
        "id AS reading_id",
        "1L AS sensor_id",
        "timestamp_seconds(id * 30) AS read_at",
        "float(id % 2) AS reading",
    )
    readings = spark.range(40_000).selectExpr(*columns)
    minutes = sensors.aggregate_by_minute(readings.unionAll(readings))
    assert sorted(minutes.collect()) == [
        (1, minute, 0.5, 2) for minute in range(20_000)
    ]
    (shuffle,) = find_plan_nodes(minutes, "ShuffleExchangeExec")
    assert shuffle.numPartitions() >= 40 and "Aggregate" not in shuffle.toString()


def sum_shuffle_metric(df: DataFrame, metric: str) -> int:
    return sum(
        node.metrics().apply(metric).value()
        for node in find_plan_nodes(df, "ShuffleExchangeExec")
    )


def test_segments_are_shuffled_as_flat_arrays_and_preserve_gaps(spark):
    columns = (
        "nullif(id % 2, 0) AS sensor_id",
        "id DIV 2 AS minute",
        "nullif(double(id), 6) AS value",
        "1L AS readings",
    )
    minutes = spark.range(0, 2000, 1, 2).where("id != 11").selectExpr(*columns)
    segments = sensors.build_segments(minutes, 1000, 1000)
    actual = {
        row.sensor_id: (row.points, row.filled_minutes) for row in segments.collect()
    }
    expected_points = [None if value in (6, 11) else value for value in range(2000)]
    assert actual == {
        None: (expected_points[::2], 1000),
        1: (expected_points[1::2], 999),
    }
    assert sum_shuffle_metric(segments, "dataSize") < 16 * 2000


def test_matrix_profile_shuffles_windows_only_for_long_histories(spark, monkeypatch):
    monkeypatch.setattr(subsequences, "STRETCHES_PER_TILE", 3)
    window_length = 32
    sizes = {**dict.fromkeys(range(10), 600), 10: 1700, 11: 40, None: 600}
    walks = {
        sensor: np.random.default_rng(sensor or 0).normal(size=size).cumsum()
        for sensor, size in sizes.items()
    }
    rows = [
        (sensor, minute, value, 1)
        for sensor, walk in walks.items()
        for minute, value in enumerate(walk.tolist())
    ]
    minutes = spark.createDataFrame(
        rows, "sensor_id bigint, minute bigint, value double, readings bigint"
    )
    profile = subsequences.compute_matrix_profile(minutes, window_length)
    expected = []
    for sensor in range(11):
        z = brute_force.znormalize(
            np.lib.stride_tricks.sliding_window_view(walks[sensor], window_length)
        )
        starts = np.arange(len(z))
        similarity = np.where(
            abs(starts[:, None] - starts) >= window_length, z @ z.T, -np.inf
        )
        expected += [
            (sensor, start, neighbour)
            for start, neighbour in enumerate(similarity.argmax(axis=1).tolist())
        ]
    assert (
        sorted((row.sensor_id, row.start, row.partner) for row in profile.collect())
        == expected
    )
    assert sum_shuffle_metric(profile, "shuffleRecordsWritten") < len(expected) / 2
