"""Queries that ingest, validate, profile and clean a time series collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shapegrid.functions.arrays import create_local_df
from shapegrid.functions.points import z_normalize
from shapegrid.operators import profiles, validation
from shapegrid.plans import collection
from shapegrid.queries import sql
from shapegrid.queries.inputs import Inputs
from shapegrid.runtime import materialize, new_scratch_path
from shapegrid.sources import random_walks, text
from shapegrid.sources.manifest import Manifest, export_datasets, read_entries
from shapegrid.sources.tables import (
    CHANGES,
    MANIFEST_LINES,
    QUERIES,
    READINGS,
    SERIES,
    TEXT_LINES,
)

SERIES_SCAN_SQL = "SELECT series_id, points::DOUBLE[] AS points FROM time_series"


def series_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and points of every row in the collection, with points cast to double."""
    return SERIES.load(spark, data_dir).select(
        "series_id", F.col("points").cast("array<double>")
    )


QUERY_SCAN_SQL = "SELECT query_id, points::DOUBLE[] AS points FROM query_series"


def query_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and points of every row in the query batch, with points cast to double."""
    return QUERIES.load(spark, data_dir).select(
        "query_id", F.col("points").cast("array<double>")
    )


MANIFEST_SCAN_SQL = """
SELECT m.line_no, s.dataset, s.series_id, s.points
FROM manifest_lines m JOIN time_series s ON s.dataset = nullif(trim(m.dataset, ' '), '')
"""


def manifest_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the datasets to directories, then read those listed in the manifest, including duplicates."""
    data = Inputs(spark, data_dir)
    manifest_path, line_numbers = export_datasets(
        data.series, data.load(MANIFEST_LINES), data.scratch("datasets")
    )
    series_df = read_entries(
        spark, Manifest.read(spark, manifest_path).present
    ).withColumnRenamed("line_no", "position")
    line_numbers_df = create_local_df(
        spark, "position bigint, line_no bigint", list(enumerate(line_numbers, 1))
    )
    return series_df.join(F.broadcast(line_numbers_df), "position").select(
        "line_no", "dataset", "series_id", "points"
    )


SERIES_TEXT_INGEST_SQL = r"""
WITH trimmed AS (SELECT line_id, trim(coalesce(raw_text, ''), e' \t\r\n') AS line FROM series_lines),
pieces AS (
    SELECT *, try_cast(regexp_extract(line, '^\((-?[0-9]+),\[[^\[\]]*\]\)$', 1) AS BIGINT) AS id,
           coalesce(string_split(nullif(regexp_extract(line, '(?s)\[(.*)\]', 1), ''), ','), []) AS words
    FROM trimmed
),
judged AS (
    SELECT *, id IS NOT NULL AND len(list_filter(words, lambda word:
        NOT regexp_full_match(word, 'NaN|-?Infinity|-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))) = 0 AS ok
    FROM pieces
)
SELECT line_id, CASE WHEN ok THEN 'ok' WHEN line = '' THEN 'blank' ELSE 'malformed' END AS status,
       CASE WHEN ok THEN id END AS series_id, CASE WHEN ok THEN try_cast(words AS FLOAT[]) END AS points
FROM judged
"""


def series_text_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse exported text lines into a typed table, marking each line as ok, blank or malformed."""
    parsed_df = materialize(text.parse_lines(TEXT_LINES.load(spark, data_dir)))
    collection.store_parsed(parsed_df, new_scratch_path(spark, "parsed"))
    return parsed_df.select("line_id", "status", "series_id", "points")


SERIES_VALIDATION_SQL = " UNION ALL ".join(f"""
    SELECT '{side}' AS side, {side}_id AS item_id, sum(n)::BIGINT AS copies,
           CASE WHEN count(*) > 1 THEN 'conflict' ELSE min(CASE
               WHEN points IS NULL THEN 'missing' WHEN len(points) = 0 THEN 'empty'
               WHEN len(points) <> 256 THEN 'wrong_length' WHEN NOT ({sql.ALL_FINITE_PREDICATE}) THEN 'not_finite'
               WHEN list_min(points) = list_max(points) THEN 'constant' ELSE 'ok' END) END AS status
    FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY item_id
    """ for side, table in (("series", "time_series"), ("query", "query_series")))


def series_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and validation status of each series ID and query ID."""
    data = Inputs(spark, data_dir)
    validation_store = collection.validate_inputs(
        spark, data.path(SERIES), data.path(QUERIES), data.scratch("validated")
    )
    return validation_store.read("report")


SERIES_LENGTH_SQL = f"""
WITH sized AS (SELECT dataset, series_id, coalesce(len(points), -1)::INT AS n_points FROM time_series)
SELECT dataset, n_points, count(*) AS row_count, count(DISTINCT series_id) AS id_count,
       n_points IS NOT DISTINCT FROM {sql.STANDARD_LENGTH} AS is_standard
FROM sized GROUP BY dataset, n_points
"""


def series_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile series lengths per dataset, flagging the collection's standard (most common) length."""
    return profiles.profile_lengths(SERIES.load(spark, data_dir))


SERIES_MERGE_SQL = f"SELECT * FROM {sql.MERGED_COLLECTION}"


def series_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log's upserts and deletes into the stored collection and return the result."""
    data = Inputs(spark, data_dir)
    collection_store = collection.store_collection(
        spark, data.path(SERIES), data.scratch("collection")
    )
    merged_store = collection.merge_changes(
        spark, collection_store.path, data.path(CHANGES)
    )
    return merged_store.read("series").select("series_id", "points", "change_id")


READINGS_TO_SERIES_SQL = f"""
WITH m AS (SELECT * FROM {sql.minutes()}),
slots AS (
    SELECT sensor_id, start, start + i AS minute
    FROM (SELECT DISTINCT sensor_id, floor(minute / 256)::BIGINT * 256 AS start FROM m), range(256) t(i)
)
SELECT sensor_id, make_timestamp(start * 60000000) AS window_start, list(value ORDER BY minute) AS points,
       count(value)::INT AS filled_minutes, sum(readings)::BIGINT AS readings
FROM slots LEFT JOIN m USING (sensor_id, minute) GROUP BY sensor_id, start
"""


def readings_to_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sensor readings into tumbling windows of 256 per-minute values."""
    windows_df = collection.cut_readings(
        spark, READINGS.path(data_dir), new_scratch_path(spark, "windows")
    ).read("series")
    window_start = F.col("recorded_at").alias("window_start")
    return windows_df.select(
        "sensor_id", window_start, "points", "filled_minutes", "readings"
    )


SERIES_GAP_FILL_SQL = f"""
WITH cells AS (
    SELECT series_id, i, CASE WHEN isfinite(points[i]) THEN {{'i': i, 'x': points[i]::DOUBLE}} END AS known
    FROM {sql.undisputed("time_series")}, range(1, 257) t(i) WHERE len(points) = 256 AND NOT ({sql.ALL_FINITE_PREDICATE})
),
flanked AS (
    SELECT *, last_value(known IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY i) AS a,
              last_value(known IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY i DESC) AS b
    FROM cells
)
SELECT series_id, list(coalesce(known.x, a.x + (b.x - a.x) * (i - a.i) / (b.i - a.i), a.x, b.x) ORDER BY i) AS points,
       count_if(known IS NULL)::INT AS gaps, max(coalesce(b.i, 257) - coalesce(a.i, 0) - 1)::INT AS longest_gap
FROM flanked GROUP BY series_id HAVING count(known) > 0
"""


def series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series that have missing points, filled by linear interpolation so they can be indexed."""
    return profiles.fill_gaps(SERIES.load(spark, data_dir))


SERIES_RESAMPLE_SQL = f"""
WITH placed AS (
    SELECT series_id, points::DOUBLE[] AS p, i, i * (len(points) - 1) // 255 + 1 AS low,
           (i * (len(points) - 1) % 255) / 255 AS share
    FROM {sql.undisputed("time_series")}, range(256) t(i) WHERE len(points) >= 2 AND {sql.ALL_FINITE_PREDICATE}
)
SELECT series_id, max(len(p))::INT AS n_points,
       list(p[low] + share * coalesce(p[low + 1] - p[low], 0) ORDER BY i) AS points
FROM placed GROUP BY series_id
"""


def series_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample variable-length series to 256 points."""
    return profiles.resample(SERIES.load(spark, data_dir))


SERIES_STATS_SQL = f"""
SELECT series_id, len(points)::INT AS n_points, list_avg(p) AS mean, list_stddev_pop(p) AS std,
       list_min(p) AS min_point, list_max(p) AS max_point
FROM (SELECT *, CASE WHEN {sql.ALL_FINITE_PREDICATE} THEN points::DOUBLE[] END AS p FROM {sql.undisputed("time_series")})
"""


def series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, minimum and maximum of each series."""
    return profiles.compute_statistics(SERIES.load(spark, data_dir))


ZNORMALIZE_SQL = f"""
WITH ids AS (SELECT * FROM {sql.undisputed("time_series")}),
shaped AS MATERIALIZED (SELECT * FROM ids WHERE {sql.ALL_FINITE_PREDICATE} AND list_min(points) < list_max(points))
SELECT series_id, z FROM ids LEFT JOIN {sql.with_znormalized("shaped")} USING (series_id)
"""


def znormalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-normalize each series, returning null for missing, empty, constant or non-finite series."""
    series_df = validation.deduplicate_by_id(SERIES.load(spark, data_dir))
    return series_df.select("series_id", z_normalize().alias("z"))


def random_walk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a random walk per series ID, write them to five directories and read them back via the manifest."""
    ids_df = materialize(SERIES.load(spark, data_dir).select("series_id").distinct())
    manifest = Manifest.read(
        spark, random_walks.write_walks(ids_df, new_scratch_path(spark, "walks"))
    )
    return read_entries(spark, manifest.present).select("series_id", "points")
