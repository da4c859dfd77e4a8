"""Row order, batch boundaries, crashes and replays must not change what a stream ends up with."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pytest

from shapegrid.index import GridIndex
from shapegrid.plans.indexing import build_index
from shapegrid.plans.maintenance import compact_output
from shapegrid.queries import sql, streams
from shapegrid.queries.indexing import INDEX_APPEND_SQL
from shapegrid.sources.store import Store
from shapegrid.sources.tables import (
    ARRIVALS,
    CHANGES,
    PATTERNS,
    QUERIES,
    READINGS,
    SERIES,
    VECTORS,
    Table,
)
from shapegrid.streaming import indexing, monitoring, searching, sensors
from shapegrid.streaming.replay import Replay
from tests import made_up
from tests.support import assert_same_rows, crash_before_publishing, run_sql

BATCH_COUNT = 3


class FileStreamSource:
    """A folder that receives a made-up table in random order, one part at a time."""

    def __init__(self, folder: Path, table: str):
        self.path = str(folder / table)
        Path(self.path).mkdir()
        rows = made_up.odd_tables()[table]
        order = np.random.default_rng(3).permutation(len(rows))
        self._parts = [rows.take(part) for part in np.array_split(order, BATCH_COUNT)]

    def deliver(self):
        rows = self._parts.pop()
        hidden = Path(
            made_up.write(Path(self.path) / f"_{len(self._parts)}.parquet", rows)
        )
        hidden.rename(hidden.with_name(hidden.name[1:]))


@dataclass(frozen=True)
class StreamScenario:
    """The tables that a job streams, its other arguments, and the SQL of the table that it should end up with."""

    feeds: list[Table]
    arguments: list[Table | str]
    table: str
    statement: str


SCENARIOS = {
    indexing.append_arrivals: StreamScenario(
        [ARRIVALS],
        ["index"],
        "postings",
        f"SELECT * EXCLUDE (appended) FROM ({INDEX_APPEND_SQL})",
    ),
    indexing.follow_changes: StreamScenario(
        [CHANGES], ["index"], "postings", streams.STREAM_INDEX_UPSERT_SQL
    ),
    searching.answer_queries: StreamScenario(
        [QUERIES],
        ["index", SERIES, "output"],
        "matches",
        f"SELECT *, 1 AS index_version FROM ({streams.STREAM_QUERY_SEARCH_SQL})",
    ),
    searching.track_best_matches: StreamScenario(
        [ARRIVALS],
        [QUERIES, VECTORS, "output"],
        "matches",
        streams.STREAM_STANDING_TOPK_SQL,
    ),
    searching.alert_on_patterns: StreamScenario(
        [ARRIVALS], [PATTERNS, "output"], "alerts", streams.STREAM_PATTERN_ALERTS_SQL
    ),
    searching.match_streams: StreamScenario(
        [QUERIES, ARRIVALS],
        [VECTORS, "output"],
        "matches",
        streams.STREAM_TWO_SIDED_MATCH_SQL,
    ),
    monitoring.monitor_feed: StreamScenario(
        [ARRIVALS], ["output"], "counts", streams.STREAM_INGEST_MONITOR_SQL
    ),
    sensors.sketch_windows: StreamScenario(
        [READINGS], [VECTORS, "output"], "sketches", streams.STREAM_WINDOW_SKETCHES_SQL
    ),
    sensors.alert_on_breaks: StreamScenario(
        [READINGS], ["output"], "alerts", streams.STREAM_CORRELATION_BREAKS_SQL
    ),
}


@pytest.fixture(scope="module")
def after_mishaps(spark, odd_dir, new_odd_index, tmp_path_factory):
    """Gives a job's output after three deliveries. The second crashes before its commit and is replayed after it."""

    def run(job, folder: Path) -> Store:
        feeds = [FileStreamSource(folder, table.name) for table in SCENARIOS[job].feeds]
        own = {"index": new_odd_index(), "output": str(folder / "output")}
        paths = [
            own[each] if isinstance(each, str) else each.path(odd_dir)
            for each in SCENARIOS[job].arguments
        ]
        start = partial(job, spark, *(feed.path for feed in feeds), *paths)
        for delivery in range(BATCH_COUNT):
            for feed in feeds:
                feed.deliver()
            if delivery == 1:
                with crash_before_publishing(paths[-1]):
                    start().awaitTermination()
            start().awaitTermination()
            if delivery == 1:
                for acknowledgement in Path(paths[-1]).glob("_streams/*/commits/*1*"):
                    acknowledgement.unlink()
        return Store.open(spark, paths[-1])

    with ThreadPoolExecutor(len(SCENARIOS)) as pool:
        outcomes = {
            job: pool.submit(run, job, tmp_path_factory.mktemp(job.__name__))
            for job in SCENARIOS
        }
    return lambda job: outcomes[job].result()


@pytest.fixture
def index_path(new_odd_index):
    return new_odd_index()


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.mark.parametrize("job", SCENARIOS)
def test_a_stream_ends_with_the_rows_of_its_sql(after_mishaps, odd_dir, job):
    expected = run_sql(SCENARIOS[job].statement, odd_dir)
    assert len(expected) > 0
    assert_same_rows(
        after_mishaps(job).read(SCENARIOS[job].table).drop("zone", "cell_key"), expected
    )


def test_bad_rows_are_set_aside_once(after_mishaps):
    unusable = len(made_up.invalid_points())
    appended = (
        after_mishaps(indexing.append_arrivals)
        .read("quarantine", "version")
        .where("version > 1")
    )
    assert (
        appended.count()
        == after_mishaps(searching.answer_queries).read("quarantine").count()
        == unusable
    )
    assert after_mishaps(indexing.follow_changes).read("ignored_changes").count() == 3
    assert (
        after_mishaps(sensors.sketch_windows)
        .read("quarantine")
        .where("reason = 'too_late'")
        .distinct()
        .count()
        == 1
    )


def test_compacting_a_stream_output_changes_no_rows(spark, after_mishaps):
    written = after_mishaps(monitoring.monitor_feed)
    assert_same_rows(
        compact_output(spark, written.path).read("counts"), written.read("counts")
    )


def test_a_running_stream_folds_its_own_parts(
    spark, odd_dir, tmp_path, output, monkeypatch
):
    monkeypatch.setattr("shapegrid.sources.store.PARTS_PER_FOLD", 3)
    feed = Replay.of(
        ARRIVALS.load(spark, odd_dir), "recorded_at", 9, str(tmp_path / "feed")
    )
    stream = monitoring.monitor_feed(spark, feed.feed_path, output, every_seconds=0.1)
    try:
        for period in range(9):
            feed.deliver(period, stream)
    finally:
        stream.stop()
    written = Store.open(spark, output)
    assert max(len(written.folders(table)) for table in written.tables) <= 4
    assert_same_rows(
        written.read("counts"), run_sql(streams.STREAM_INGEST_MONITOR_SQL, odd_dir)
    )


def test_a_feed_of_floats_is_found_beside_a_collection_of_doubles(
    spark, odd_dir, tmp_path, output
):
    doubles = made_up.write(
        tmp_path / "doubles.parquet", made_up.table_with_float64_points("time_series")
    )
    feed = ARRIVALS.path(odd_dir)
    index_path = build_index(
        spark, doubles, str(tmp_path / "index"), vectors_path=VECTORS.path(odd_dir)
    ).store.path
    indexing.append_arrivals(spark, feed, index_path).awaitTermination()
    paths = QUERIES.path(odd_dir), index_path, doubles, output
    searching.answer_queries(spark, *paths, arrivals_path=feed).awaitTermination()
    expected = run_sql(
        f"SELECT * FROM {sql.ranked(sql.candidates(sql.QUERIES, sql.SERIES_AFTER_APPEND))}",
        odd_dir,
    )
    assert_same_rows(
        Store.open(spark, output).read("matches").drop("index_version"), expected
    )


def test_a_late_older_put_does_not_undo_a_delete(spark, tmp_path, index_path):
    for number, change in enumerate([("delete", 9, None), ("put", 8, made_up.walk(1))]):
        made_up.write(
            tmp_path / f"{number}.parquet",
            made_up.changes_table([(number, 30, *change)]),
        )
        indexing.follow_changes(spark, str(tmp_path), index_path).awaitTermination()
    assert (
        GridIndex.open(spark, index_path).postings().where("series_id = 30").isEmpty()
    )


def test_losing_the_checkpoint_loses_no_rows(spark, odd_dir, tmp_path, output):
    feed = FileStreamSource(tmp_path, "new_series")
    for attempt in range(BATCH_COUNT):
        feed.deliver()
        searching.alert_on_patterns(
            spark, feed.path, PATTERNS.path(odd_dir), output
        ).awaitTermination()
        Path(output, "_streams").rename(tmp_path / f"earlier_checkpoint_{attempt}")
    assert_same_rows(
        Store.open(spark, output).read("alerts"),
        run_sql(streams.STREAM_PATTERN_ALERTS_SQL, odd_dir),
    )


def test_each_query_sees_one_whole_version_of_a_growing_index(
    spark, odd_dir, tmp_path, index_path, output
):
    arrivals = FileStreamSource(tmp_path, "new_series")
    queries = FileStreamSource(tmp_path, "query_series")
    paths = queries.path, index_path, SERIES.path(odd_dir), output
    running = [
        indexing.append_arrivals(spark, arrivals.path, index_path, every_seconds=0.1),
        searching.answer_queries(
            spark, *paths, arrivals_path=arrivals.path, every_seconds=0.1
        ),
    ]
    try:
        for _ in range(BATCH_COUNT):
            arrivals.deliver()
            queries.deliver()
            for stream in running:
                stream.processAllAvailable()
    finally:
        for stream in running:
            stream.stop()

    answers = Store.open(spark, output)
    members = GridIndex.open(spark, index_path).members()
    tables = {
        "seen": answers.read("seen").toArrow(),
        "members": members.select("series_id", "added_in").toArrow(),
    }
    data_dir = made_up.write_folder(
        tmp_path / "all", {**made_up.odd_tables(), **tables}
    )
    visible = f"""(
        SELECT query_id, series_id, distance, index_version FROM {sql.candidates(sql.QUERIES, sql.SERIES_AFTER_APPEND)}
        JOIN seen USING (query_id) JOIN members USING (series_id) WHERE added_in <= index_version
    )"""
    assert len(tables["seen"]["index_version"].unique()) > 1
    assert_same_rows(
        answers.read("matches"),
        run_sql(f"SELECT * FROM {sql.ranked(visible)}", data_dir),
    )


def test_a_late_reading_withdraws_some_alerts_and_raises_others(
    spark, tmp_path, output
):
    feed = tmp_path / "data" / "sensor_readings.parquet"
    late = made_up.readings_table(
        [
            (-1, 4, 100 * made_up.MINUTE, 0, 900.0),
            (-2, 1, 100 * made_up.MINUTE, 0, -9000.0),
        ]
    )
    pairs = []
    for number, rows in enumerate([made_up.odd_tables()["sensor_readings"], late]):
        made_up.write(feed / f"{number}.parquet", rows)
        sensors.alert_on_breaks(spark, str(feed), output).awaitTermination()
        alerts = Store.open(spark, output).read("alerts")
        assert_same_rows(
            alerts, run_sql(streams.STREAM_CORRELATION_BREAKS_SQL, feed.parent)
        )
        pairs.append({row[:3] for row in alerts.collect()})
    assert pairs[0] - pairs[1] and pairs[1] - pairs[0] and pairs[0] & pairs[1]
