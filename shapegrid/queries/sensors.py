"""Pattern search and correlation queries over sensor histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shapegrid.operators import correlation, sensors, subsequences
from shapegrid.plans import histories
from shapegrid.queries import sql
from shapegrid.queries.inputs import Inputs
from shapegrid.sources.tables import PATTERNS, READINGS, VECTORS

SUBSEQUENCE_SEARCH_SQL = f"""
WITH w AS MATERIALIZED {sql.windows(1)}
SELECT pattern_id, sensor_id, first(window_start ORDER BY d, start) AS window_start,
       min(d) AS distance, count(*) AS hits
FROM (
    SELECT pattern_id, sensor_id, start, window_start, {sql.DISTANCE} AS d
    FROM {sql.shapes("watch_patterns", "pattern_id")} q, w s WHERE isfinite(radius) AND d <= radius
)
GROUP BY pattern_id, sensor_id
"""


def subsequence_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each watch pattern in each sensor's history, using a sliding window with a one-minute step."""
    data = Inputs(spark, data_dir)
    return subsequences.find_patterns(data.minutes(), data.load(PATTERNS))


SENSOR_HISTORY_SEARCH_SQL = f"""
WITH w AS MATERIALIZED (
    SELECT * REPLACE (list_transform(sketch, lambda v: round(v, 6)) AS sketch) FROM {sql.with_sketch(sql.windows(64))}
),
latest AS (SELECT * FROM w QUALIFY start = max(start) OVER (PARTITION BY sensor_id))
SELECT q.sensor_id, q.window_start AS query_start, s.sensor_id AS match_sensor_id, s.window_start AS match_start,
       {sql.DISTANCE} AS distance,
       row_number() OVER (PARTITION BY q.sensor_id ORDER BY distance, s.sensor_id, s.start)::INT AS rank
FROM latest q, w s WHERE {sql.votes("16")} > 9 AND (q.sensor_id <> s.sensor_id OR q.start - s.start >= 256)
QUALIFY rank <= 10
"""


def sensor_history_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all sensor histories and find the windows most similar to each sensor's latest window."""
    data = Inputs(spark, data_dir)
    paths = data.scratch("windows"), data.scratch("index")
    histories.index_histories(
        spark, data.path(READINGS), *paths, vectors_path=data.path(VECTORS)
    )
    return histories.search_histories(spark, *paths, data.scratch("result")).read(
        "matches"
    )


WINDOW_CORRELATED_SENSORS_SQL = f"""
WITH w AS MATERIALIZED {sql.windows(256)}
SELECT window_start, q.sensor_id AS sensor_a, s.sensor_id AS sensor_b, {sql.CORRELATION} AS correlation
FROM w q JOIN w s USING (window_start) WHERE sensor_a < sensor_b AND correlation >= 0.99
"""


def window_correlated_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated sensor pairs in each window."""
    return correlation.correlated_sensors(
        sensors.build_valid_windows(Inputs(spark, data_dir).minutes())
    )


LAGGED_CORRELATION_SQL = f"""
WITH w AS MATERIALIZED {sql.windows(1)},
pairs AS (
    SELECT q.window_start, q.sensor_id AS leader_id, s.sensor_id AS follower_id, delay::INT AS lag_minutes,
           {sql.CORRELATION} AS correlation
    FROM w q, range(16) t(delay), w s WHERE q.start % 256 = 0 AND s.start = q.start + delay AND leader_id <> follower_id
    QUALIFY row_number() OVER (PARTITION BY q.start, leader_id, follower_id ORDER BY correlation DESC, delay) = 1
)
SELECT * FROM pairs WHERE lag_minutes >= 1 AND correlation >= 0.99
"""


def lagged_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leader-follower sensor pairs that are highly correlated at a lag of one or more minutes."""
    return correlation.lagged_followers(Inputs(spark, data_dir).minutes())


SENSOR_MOTIFS_DISCORDS_SQL = f"""
WITH w AS MATERIALIZED {sql.windows(1)},
profile AS (
    SELECT sensor_id, q.window_start, min({{'distance': {sql.DISTANCE}, 'partner': s.window_start}}) AS best
    FROM w q JOIN w s USING (sensor_id) WHERE abs(q.start - s.start) >= 256 GROUP BY ALL
)
SELECT sensor_id, first(window_start ORDER BY best.distance, window_start) AS motif_start,
       first(best.partner ORDER BY best.distance, window_start) AS partner_start, min(best.distance) AS motif_distance,
       first(window_start ORDER BY best.distance DESC, window_start) AS discord_start,
       max(best.distance) AS discord_distance
FROM profile GROUP BY sensor_id
"""


def sensor_motifs_discords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sensor's top motif (closest pair of subsequences) and discord (most anomalous subsequence)."""
    return subsequences.find_motifs_and_discords(Inputs(spark, data_dir).minutes())
