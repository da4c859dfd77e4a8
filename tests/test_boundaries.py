"""Boundary-condition tests with hand-computed expected results. All data is synthetic."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest

from shapegrid.queries import searching, sensors, streams
from tests import made_up
from tests.made_up import DAY, SERIES_LENGTH, MINUTE, walk


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs an analysis on the given tables and returns selected columns as sorted tuples."""

    def run_analysis(analysis, columns: str, **tables: pa.Table) -> list[tuple]:
        data_dir = made_up.write_folder(
            tmp_path, {"projection_vectors": made_up.vectors(), **tables}
        )
        result = analysis(spark, data_dir).toArrow().select(columns.split())
        return sorted(tuple(row.values()) for row in result.to_pylist())

    return run_analysis


def query_table(rows: list[tuple]) -> pa.Table:
    return made_up.series_table(rows).rename_columns(
        ["query_id", "dataset", "submitted_at", "points"]
    )


def readings(*histories: np.ndarray) -> pa.Table:
    rows = [
        (sensor_id, i * MINUTE, 0, value)
        for sensor_id, history in enumerate(histories)
        for i, value in enumerate(history)
    ]
    return made_up.readings_table(
        [(reading_id, *row) for reading_id, row in enumerate(rows)]
    )


def minute(offset: int) -> datetime:
    return datetime.fromtimestamp(0, UTC) + timedelta(minutes=offset)


def series_with_sketch(sketch: list[float]) -> np.ndarray:
    """Build a normalised series with exactly this sketch.

    The residual is the component of a random walk that is orthogonal to the projection vectors.
    """
    basis = np.vstack(
        [made_up.vectors()["weights"].to_pylist(), np.ones(SERIES_LENGTH)]
    )
    projection = np.linalg.pinv(basis) @ [*sketch, 0.0]
    residual = walk(1) - np.linalg.pinv(basis) @ basis @ walk(1)
    return projection + residual * np.sqrt(
        SERIES_LENGTH - projection @ projection
    ) / np.linalg.norm(residual)


def series_on_circle(arc: float) -> np.ndarray:
    """Build a normalised sine wave whose distance to nearby waves approximates their difference in ``arc``."""
    return np.sqrt(2) * np.sin(
        2 * np.pi * np.arange(SERIES_LENGTH) / SERIES_LENGTH
        + arc / np.sqrt(SERIES_LENGTH)
    )


def test_candidate_requires_at_least_ten_votes(run):
    series = [
        (
            votes,
            None,
            None,
            series_with_sketch([1.0] * 2 * votes + [1.0, -0.1] * (15 - votes)),
        )
        for votes in (9, 10, 15)
    ]
    patterns = made_up.patterns_table([(1, None, series_with_sketch([1.9] * 30))])
    tables = {"time_series": made_up.series_table(series), "watch_patterns": patterns}
    assert run(searching.selective_index_search, "series_id votes rank", **tables) == [
        (10, 10, 2),
        (15, 15, 1),
    ]


def test_scoped_search_uses_inclusive_time_cutoff_and_exact_dataset_match(run):
    series = [(1, "a", 100), (2, "a", 101), (3, "A", 0), (4, None, 0), (5, "a", None)]
    queries = [(1, "a", 100), (2, None, 100), (3, "a", None), (4, "a", 99)]
    actual = run(
        searching.scoped_search,
        "query_id series_id rank",
        time_series=made_up.series_table([(*row, walk(0)) for row in series]),
        query_series=query_table([(*row, walk(0)) for row in queries]),
    )
    assert actual == [(1, 1, 1), (2, 1, 1), (2, 3, 2), (2, 4, 3)]


def test_widening_search_stops_at_ten_candidates(run):
    # Near 1, nine series share the narrowest cells and a tenth matches at width 4. Ten are near -1 and one is near 17.
    levels = [1.0] * 9 + [3.0, 7.0] + [-1.0] * 10 + [-3.0, 17.0]
    actual = run(
        searching.widening_search,
        "query_id cell_width series_id",
        time_series=made_up.series_table(
            [
                (i, None, None, series_with_sketch([v] * 30))
                for i, v in enumerate(levels)
            ]
        ),
        query_series=query_table(
            [
                (i, None, None, series_with_sketch([v] * 30))
                for i, v in enumerate([1.0, -1.0, 17.0])
            ]
        ),
    )
    assert actual == [
        *((0, 4, i) for i in range(10)),
        *((1, 2, i) for i in range(11, 21)),
        (2, 16, 22),
    ]


def test_stream_stream_join_includes_both_one_day_bounds(run):
    timestamps = [-DAY - 1, -DAY, DAY, DAY + 1, None]
    actual = run(
        streams.stream_two_sided_match,
        "query_id series_id votes distance",
        new_series=made_up.series_table(
            [(i, None, timestamp, walk(0)) for i, timestamp in enumerate(timestamps)]
        ),
        query_series=query_table([(1, None, 0, walk(0)), (2, None, None, walk(0))]),
    )
    assert actual == [(1, 1, 15, 0.0), (1, 2, 15, 0.0)]


def test_lag_ranges_from_one_to_fifteen_minutes(run):
    noise = np.random.default_rng(0).normal(size=320)
    lagged = [noise[16 - lag : 316 - lag] for lag in (0, 0, 15, 16)]
    actual = run(
        sensors.lagged_correlation,
        "leader_id follower_id lag_minutes",
        sensor_readings=readings(*lagged),
    )
    assert actual == [(0, 2, 15), (1, 2, 15), (2, 3, 1)]


def test_sensor_history_search_excludes_overlapping_self_matches(run):
    cycle = walk(3, 64)
    actual = run(
        sensors.sensor_history_search,
        "sensor_id rank match_sensor_id match_start",
        sensor_readings=readings(np.tile(cycle, 8), 2 * np.tile(cycle, 4) + 5),
    )
    short_history_matches = [(1, 1 + step, 0, minute(64 * step)) for step in range(5)]
    assert actual == [
        (0, 1, 0, minute(0)),
        (0, 2, 1, minute(0)),
        *short_history_matches,
    ]
