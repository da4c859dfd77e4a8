"""Small test tables of edge-case rows. All values, including the corrupted text, are synthetic."""

from __future__ import annotations

from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

SERIES_LENGTH = 256
MINUTE = 60_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR
LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1
DATASETS = ["north", "North", "søuth/ä", "a b=[c]*", "", "_x", "\U0001f600", "￮", None]

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_POINTS = pa.list_(pa.float32())


def table(rows: list[tuple], **types: pa.DataType) -> pa.Table:
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], dtype)
            for i, (name, dtype) in enumerate(types.items())
        }
    )


def series_table(rows: list[tuple]) -> pa.Table:
    return table(rows, series_id=_ID, dataset=_TEXT, recorded_at=_TIME, points=_POINTS)


def changes_table(rows: list[tuple]) -> pa.Table:
    return table(
        rows, change_id=_ID, series_id=_ID, op=_TEXT, changed_at=_TIME, points=_POINTS
    )


def patterns_table(rows: list[tuple]) -> pa.Table:
    return table(rows, pattern_id=_ID, radius=pa.float64(), points=_POINTS)


def readings_table(rows: list[tuple]) -> pa.Table:
    return table(
        rows,
        reading_id=_ID,
        sensor_id=_ID,
        read_at=_TIME,
        received_at=_TIME,
        reading=pa.float32(),
    )


def write(path: Path, rows: pa.Table) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, path)
    return str(path)


def write_folder(data_dir: Path, tables: dict[str, pa.Table]) -> str:
    for name, rows in tables.items():
        write(
            data_dir / f"{name}.parquet",
            rows.take(np.random.default_rng(0).permutation(len(rows))),
        )
    return str(data_dir)


def walk(seed: int, length: int = SERIES_LENGTH) -> np.ndarray:
    return np.round(np.random.default_rng(seed).normal(size=length).cumsum() * 64) / 64


def near(points: np.ndarray, seed: int, distance: float) -> np.ndarray:
    noise = np.random.default_rng([seed, 1]).normal(size=len(points))
    return points + noise * points.std() * distance / np.sqrt(SERIES_LENGTH)


def interpolate_series(num_series: int, step: float = 0.015) -> list[np.ndarray]:
    """Interpolate gradually from one random walk toward another, so each series is similar only to its neighbours."""
    a, b = (
        (points - points.mean()) / points.std() for points in (walk(901), walk(902))
    )
    return [np.cos(i * step) * a + np.sin(i * step) * b for i in range(num_series)]


def points_with_bad_value(index: int | slice, value: float | None) -> list:
    points = np.array(walk(903).tolist(), dtype=object)
    points[index] = value
    return points.tolist()


def invalid_points() -> list:
    corrupted = [
        points_with_bad_value(0, None),
        points_with_bad_value(slice(250, 256), np.nan),
        points_with_bad_value(slice(9, 40), np.inf),
        points_with_bad_value(255, -np.inf),
    ]
    return [
        None,
        [],
        [3.5],
        [0.1] * SERIES_LENGTH,
        [None] * SERIES_LENGTH,
        walk(1, 2),
        walk(2, 255),
        walk(3, 3000),
        *corrupted,
    ]


def vectors() -> pa.Table:
    weights = np.random.default_rng(7).choice([-1.0, 1.0], size=(30, SERIES_LENGTH))
    return table(list(enumerate(weights)), vector_no=_ID, weights=_POINTS)


@cache
def odd_tables() -> dict[str, pa.Table]:
    return {
        "time_series": _build_collection(),
        "new_series": _build_arrivals(),
        "query_series": _build_queries(),
        "series_changes": _build_changes(),
        "projection_vectors": vectors(),
        "manifest_lines": _build_manifest(),
        "watch_patterns": _build_patterns(),
        "series_lines": _build_lines(),
        "series_pairs": _build_pairs(),
        "series_labels": _build_labels(),
        "sensor_readings": _build_readings(),
    }


def table_with_float64_points(name: str) -> pa.Table:
    source = odd_tables()[name]
    return source.drop_columns("points").append_column(
        "points", source["points"].cast(pa.list_(pa.float64()))
    )


def _build_collection() -> pa.Table:
    """Build a skewed series table: a third of the ids share one random walk, and one id has a quarter of the rows."""
    zero_padded = np.concatenate([np.zeros(224), walk(904, 32)])
    series = [
        *interpolate_series(24),
        *[walk(0)] * 60,
        *(near(walk(seed % 3), seed, 0.05 + seed / 60) for seed in range(36)),
        *(walk(seed) for seed in range(1, 31)),
        *(
            -walk(1),
            -walk(2),
            walk(3) * 8 + 20_000,
            walk(4) * 1e30,
            walk(5) * 1e-30,
            zero_padded,
        ),
        *invalid_points(),
    ]
    rows = [
        (
            i,
            DATASETS[i % len(DATASETS)],
            None if i % 11 == 0 else (i % 29 - 3) * DAY,
            points,
        )
        for i, points in enumerate(series)
    ]
    boundary_rows = [
        (LOWEST_ID, "north", 0, walk(0)),
        (HIGHEST_ID, "north", 0, walk(1)),
        (-5, None, None, walk(2)),
    ]
    conflicts = [
        *((300, "north", 0, points) for points in (walk(1), walk(2))),
        *(
            (301, dataset, 0, walk(seed))
            for seed, dataset in enumerate(("north", "North", None), 6)
        ),
        *((302, "north", timestamp, walk(1)) for timestamp in (0, None)),
        *((303, "north", 0, points) for points in ([1, None, 2], [1, 2, None])),
        *((304, "north", 0, points) for points in ([], None)),
        *((305, "north", 0, points) for points in ([np.nan], [None])),
        *((306, dataset, 0, walk(9)) for dataset in ("", None)),
    ]
    duplicates = [
        *[(310, "North", HOUR, walk(10))] * 70,
        *[(311, None, None, points_with_bad_value(3, np.nan))] * 2,
    ]
    return series_table(rows + boundary_rows + conflicts + duplicates)


def _build_arrivals() -> pa.Table:
    series = [
        *[walk(0)] * 14,
        *(near(walk(seed), seed, seed / 6) for seed in range(1, 16)),
        walk(77),
    ]
    series += invalid_points()
    rows = [
        (
            1000 - i,
            DATASETS[i % 9],
            None if i % 7 == 6 else (i - 5) * 5 * HOUR + 7,
            points,
        )
        for i, points in enumerate(series)
    ]
    existing_id_rows = [
        (30, "north", 0, walk(3)),
        (300, None, DAY, walk(4)),
        (311, None, DAY + 1, walk(5)),
        (-9, "", 0, walk(0)),
    ]
    return series_table(rows + existing_id_rows + rows[::3] + rows[:1] * 20)


def _build_queries() -> pa.Table:
    series = [
        *[walk(0)] * 12,
        *(near(walk(seed), seed + 50, seed / 25) for seed in range(1, 12)),
        walk(4),
        walk(5),
    ]
    series += [
        -walk(0),
        np.roll(walk(2), 1),
        interpolate_series(24)[12],
        walk(88),
        walk(89),
        *invalid_points(),
    ]
    thresholds = [None, "0", "0.2", "0.6", "-0.5", "0.93", "1", "9.99"]
    limits = [None, 1, 3, 100, 0, -1, 2**31 - 1]
    rows = [
        (
            i - 3,
            None if i % 10 == 9 else (i % 4) * (i % 7) * DAY,
            [None, *DATASETS, "unknown"][i % 11] if i % 2 else None,
            thresholds[i % 8],
            limits[i % 7],
            points,
        )
        for i, points in enumerate(series)
    ]
    types = {
        "submitted_at": _TIME,
        "dataset": _TEXT,
        "threshold": _TEXT,
        "top_k": pa.int32(),
        "points": _POINTS,
    }
    queries = table(rows + rows[::5], query_id=_ID, **types)
    return queries.set_column(
        3, "threshold", queries["threshold"].cast(pa.decimal128(3, 2))
    )


def _build_changes() -> pa.Table:
    change_log = [
        *(
            (0, op, timestamp, walk(40))
            for op, timestamp in (("delete", 5), ("put", 4), ("put", None))
        ),
        *((1, op, 7, walk(41)) for op in ("delete", "put")),
        *((2, op, None, walk(42)) for op in ("put", "delete")),
        *((3, op, 9, walk(43)) for op in ("PUT", None, "touch")),
        *((4, "put", timestamp, walk(50 + timestamp)) for timestamp in (3, 9, -1, 4)),
        (5, "put", 1, points_with_bad_value(1, None)),
        (6, "put", 1, None),
        (30, "put", 1, walk(0)),
        (31, "put", 1, near(walk(0), 1, 0.4)),
        (300, "put", 1, walk(44)),
        (5000, "put", 1, walk(45)),
        (5001, "delete", 1, None),
    ]
    rows = [(change_id, *change) for change_id, change in enumerate(change_log)]
    return changes_table(rows + rows[::2])


def _build_manifest() -> pa.Table:
    names = [
        " North ",
        None,
        "søuth/ä",
        "",
        "NORTH",
        "north",
        "  ",
        "a b=[c]*",
        "North",
        "_x",
        "\t_x",
        "../up\nline",
    ]
    return table(
        [(10 * i - 20, name) for i, name in enumerate(names)],
        line_no=_ID,
        dataset=_TEXT,
    )


def _build_patterns() -> pa.Table:
    signal = walk(500, 1500)
    patterns = [
        (0.0, walk(0)),
        (1.0, walk(3)),
        (2.0, signal[300:556]),
        (9.0, signal[900:1156]),
        (-1.0, walk(0)),
    ]
    patterns += [
        (None, walk(1)),
        (np.nan, walk(1)),
        (np.inf, walk(1)),
        (1.0, None),
        (1.0, walk(1, 128)),
    ]
    return patterns_table(
        [(pattern_id, *pattern) for pattern_id, pattern in enumerate(patterns)]
    )


def _build_lines() -> pa.Table:
    valid = [
        "(1,[1,2.5,-3e2])",
        " \t(-0007,[])\r\n",
        "(2,[NaN,Infinity,-Infinity,1E+2,-0])",
        f"({LOWEST_ID},[0.1])",
    ]
    malformed = [
        "(1,[1,,2])",
        "(1,[1,])",
        "(1, [1])",
        "(1,[.5])",
        "(1,[5.])",
        "(+1,[1])",
        "(1,[nan])",
        "(1,[-NaN])",
    ]
    malformed += [
        f"({HIGHEST_ID + 1},[1])",
        "(١,[1])",
        "(1,[1])(2,[2])",
        "(1,[1])\n(2,[2])",
        " (1,[1])",
        "(1,[1f])",
    ]
    long_line = "(3,[" + ",".join(["-1.25e-3"] * 12_000)
    texts = [*valid, *malformed, "# note", None, "", " \n", long_line + "])", long_line]
    rows = [(line_id, "export.txt", text) for line_id, text in enumerate(texts)]
    return table(rows, line_id=_ID, file_name=_TEXT, raw_text=_TEXT)


def _build_pairs() -> pa.Table:
    pairs = [(0, series_id) for series_id in range(312)] + [
        (query_id % 43, query_id % 171) for query_id in range(600)
    ]
    pairs += [(query_id, query_id + 129) for query_id in range(27, 39)] + [
        (None, 1),
        (1, None),
        (None, None),
    ] * 8
    return table(
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
        pair_id=_ID,
        query_id=_ID,
        series_id=_ID,
    )


def _build_labels() -> pa.Table:
    labels = [
        (0, "walk"),
        (24, "walk"),
        (25, "Walk"),
        (26, None),
        (27, "ramp"),
        (27, "cycle"),
        (9999, "ramp"),
    ]
    labels += [
        (series_id, ["walk", "éclat", "ramp"][series_id % 3])
        for series_id in range(85, 170, 2)
    ]
    return table([*labels, (85, None), (0, "walk")], series_id=_ID, shape_class=_TEXT)


def _build_readings() -> pa.Table:
    """Build sensor readings from one long base signal and its scaled, lagged, negated and diverging copies.

    Also includes a stuck sensor and one with an outage.
    """
    signal = walk(500, 1500)
    diverging = np.concatenate([signal[:512], walk(501, 300)])
    histories = [
        signal,
        signal[:800] * 2 + 9,
        np.roll(signal, 7)[:800],
        -signal[:600],
        diverging,
        diverging,
    ]
    histories += [np.full(600, 0.1), np.concatenate([np.zeros(256), walk(502, 300)])]
    histories += [np.where(np.arange(800) == 258, np.nan, histories[2])]
    rows = [
        (sensor_id, (minute - 256) * MINUTE + 5, (minute - 255) * MINUTE, value)
        for sensor_id, history in enumerate(histories)
        for minute, value in enumerate(history)
    ]
    rows += [
        (0, 10 * MINUTE, 10 * MINUTE + delay, signal[266] + 0.5)
        for delay in (4 * HOUR, 4 * HOUR + 1)
    ]
    rows += [
        (0, None, 0, 1.0),
        (1, 0, 0, None),
        (1, MINUTE, 0, np.inf),
        (99, 50_000 * DAY, 0, 1.0),
    ]
    rows_with_ids = [(reading_id, *row) for reading_id, row in enumerate(rows)]
    return readings_table(
        rows_with_ids + rows_with_ids[::9] + rows_with_ids[-6:-5] * 300
    )
