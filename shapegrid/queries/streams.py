"""Queries that run the streaming jobs on a data directory's tables until all available input is processed."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shapegrid.index import GridIndex
from shapegrid.queries import sql
from shapegrid.queries.indexing import INDEX_UPSERT_SQL
from shapegrid.queries.inputs import Inputs
from shapegrid.queries.searching import SIMILARITY_SEARCH_SQL
from shapegrid.sources.store import Store
from shapegrid.sources.tables import (
    ARRIVALS,
    CHANGES,
    PATTERNS,
    QUERIES,
    READINGS,
    SERIES,
    VECTORS,
)
from shapegrid.streaming import indexing, monitoring, searching, sensors
from shapegrid.streaming.replay import Replay

REPLAYED_PERIODS = 3

STREAM_INDEX_APPEND_SQL = (
    f"SELECT series_id, grid_id, dim_1, dim_2 FROM {sql.postings(sql.APPENDED)}"
)


def stream_index_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings appended to a stored index by the stream of new series."""
    inputs = Inputs(spark, data_dir)
    base_index = inputs.stored_index()
    indexing.append_arrivals(
        spark, inputs.path(ARRIVALS), base_index.store.path
    ).awaitTermination()
    postings = GridIndex.open(spark, base_index.store.path).postings("version")
    return postings.where(F.col("version") > base_index.version).drop("version")


STREAM_INDEX_UPSERT_SQL = INDEX_UPSERT_SQL


def stream_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings of a stored index after applying the stream of upserts and deletes."""
    inputs = Inputs(spark, data_dir)
    index_path = inputs.stored_index().store.path
    indexing.follow_changes(spark, inputs.path(CHANGES), index_path).awaitTermination()
    return GridIndex.open(spark, index_path).postings()


STREAM_QUERY_SEARCH_SQL = SIMILARITY_SEARCH_SQL


def stream_query_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search a stored index with a stream of queries and return the matches."""
    inputs = Inputs(spark, data_dir)
    paths = inputs.path(QUERIES), inputs.stored_index().store.path, inputs.path(SERIES)
    return (
        _run_until_caught_up(inputs, searching.answer_queries, *paths)
        .read("matches")
        .drop("index_version")
    )


def stream_live_index_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search an index while another stream appends to it, and return each match with its index version.

    Both tables are replayed in time order while the two streams run. In each period the new series arrive
    first and then the queries, so later queries see later versions.
    """
    inputs = Inputs(spark, data_dir)
    index_path = inputs.stored_index().store.path
    result_path = inputs.scratch("answers")
    arrivals = Replay.of(
        inputs.load(ARRIVALS),
        "recorded_at",
        REPLAYED_PERIODS,
        inputs.scratch("arrivals"),
    )
    queries = Replay.of(
        inputs.queries, "submitted_at", REPLAYED_PERIODS, inputs.scratch("queries")
    )
    paths = queries.feed_path, index_path, inputs.path(SERIES), result_path
    with ExitStack() as stack:
        append_stream = indexing.append_arrivals(
            spark, arrivals.feed_path, index_path, every_seconds=0.1
        )
        stack.callback(append_stream.stop)
        search_stream = searching.answer_queries(
            spark, *paths, arrivals_path=arrivals.feed_path, every_seconds=0.1
        )
        stack.callback(search_stream.stop)
        for period in range(REPLAYED_PERIODS):
            for replay, stream in ((arrivals, append_stream), (queries, search_stream)):
                replay.deliver(period, stream)
    return Store.open(spark, result_path).read("matches")


STREAM_STANDING_TOPK_SQL = (
    f"SELECT * FROM {sql.ranked(sql.candidates(sql.QUERIES, sql.ARRIVALS))}"
)


def stream_standing_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-k matches for each standing query across all streamed series."""
    inputs = Inputs(spark, data_dir)
    return _run_until_caught_up(
        inputs,
        searching.track_best_matches,
        *map(inputs.path, (ARRIVALS, QUERIES, VECTORS)),
    ).read("matches")


STREAM_PATTERN_ALERTS_SQL = f"""
SELECT pattern_id, series_id, {sql.DISTANCE} AS distance, make_timestamp(epoch_us(recorded_at)) AS recorded_at
FROM {sql.shapes("watch_patterns", "pattern_id")} q, {sql.shapes("new_series")} s
WHERE isfinite(radius) AND distance <= radius
"""


def stream_pattern_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each incoming series within the radius of a watched pattern."""
    inputs = Inputs(spark, data_dir)
    return _run_until_caught_up(
        inputs,
        searching.alert_on_patterns,
        inputs.path(ARRIVALS),
        inputs.path(PATTERNS),
    ).read("alerts")


STREAM_TWO_SIDED_MATCH_SQL = f"""
SELECT query_id, series_id, {sql.votes()} AS votes, {sql.DISTANCE} AS distance FROM {sql.QUERIES} q, {sql.ARRIVALS} s
WHERE votes > 9 AND abs(epoch_us(submitted_at) - epoch_us(recorded_at)) <= 24 * 3600000000
"""


def stream_two_sided_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the query and series streams, returning matches whose event times are at most 24 hours apart."""
    inputs = Inputs(spark, data_dir)
    return _run_until_caught_up(
        inputs, searching.match_streams, *map(inputs.path, (QUERIES, ARRIVALS, VECTORS))
    ).read("matches")


STREAM_WINDOW_SKETCHES_SQL = f"""
SELECT sensor_id, window_start, sketch
FROM {sql.with_sketch(sql.windows(64, "epoch_us(received_at) - epoch_us(read_at) <= 4 * 3600000000"))}
"""


def stream_window_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sketches of sliding windows over the stream of sensor readings."""
    inputs = Inputs(spark, data_dir)
    return _run_until_caught_up(
        inputs, sensors.sketch_windows, inputs.path(READINGS), inputs.path(VECTORS)
    ).read("sketches")


STREAM_CORRELATION_BREAKS_SQL = f"""
WITH w AS MATERIALIZED {sql.windows(256)},
pairs AS MATERIALIZED (
    SELECT start, window_start, q.sensor_id AS sensor_a, s.sensor_id AS sensor_b, {sql.CORRELATION} AS correlation
    FROM w q JOIN w s USING (start, window_start) WHERE sensor_a < sensor_b
)
SELECT b.window_start, sensor_a, sensor_b, a.correlation AS previous_correlation, b.correlation
FROM pairs a JOIN pairs b USING (sensor_a, sensor_b)
WHERE b.start = a.start + 256 AND a.correlation >= 0.99 AND b.correlation < 0.9
"""


def stream_correlation_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert whenever the correlation of two highly correlated sensors drops in the next window."""
    inputs = Inputs(spark, data_dir)
    return _run_until_caught_up(
        inputs, sensors.alert_on_breaks, inputs.path(READINGS)
    ).read("alerts")


STREAM_INGEST_MONITOR_SQL = f"""
WITH classed AS (
    SELECT series_id, dataset, date_trunc('hour', make_timestamp(epoch_us(recorded_at))) AS hour_start,
           CASE WHEN points IS NULL OR len(points) <> 256 THEN 1 WHEN NOT ({sql.ALL_FINITE_PREDICATE}) THEN 2
                WHEN list_min(points) = list_max(points) THEN 3 ELSE 4 END AS class
    FROM new_series
)
SELECT dataset, hour_start, count(*) AS deliveries, count(DISTINCT series_id) AS id_count,
       count(DISTINCT series_id) FILTER (class = 1) AS wrong_length,
       count(DISTINCT series_id) FILTER (class = 2) AS not_finite,
       count(DISTINCT series_id) FILTER (class = 3) AS flat, count(DISTINCT series_id) FILTER (class = 4) AS usable
FROM classed GROUP BY ALL
"""


def stream_ingest_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries, distinct ids and invalid records in the series feed, per dataset and hour."""
    inputs = Inputs(spark, data_dir)
    return _run_until_caught_up(
        inputs, monitoring.monitor_feed, inputs.path(ARRIVALS)
    ).read("counts")


def _run_until_caught_up(
    inputs: Inputs, job: Callable[..., StreamingQuery], *input_paths: str
) -> Store:
    """Run a streaming job until all available input is processed, then open its output store."""
    output_path = inputs.scratch(job.__name__)
    job(inputs.spark, *input_paths, output_path).awaitTermination()
    return Store.open(inputs.spark, output_path)
