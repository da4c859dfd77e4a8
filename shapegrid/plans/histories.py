"""Jobs that index sensor history and search it for windows similar to each sensor's latest window."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shapegrid.functions.grid import DEFAULT_THRESHOLD, Grid
from shapegrid.functions.points import SERIES_LENGTH
from shapegrid.index import GridIndex
from shapegrid.operators import sensors
from shapegrid.operators.joins import join_dimension
from shapegrid.operators.lookups import filter_by_keys
from shapegrid.operators.ranking import DEFAULT_K, top_matches
from shapegrid.plans.indexing import load_or_create_encoder
from shapegrid.runtime import materialize
from shapegrid.sources.store import Store, TableWrite, publish
from shapegrid.sources.tables import READINGS, SERIES

# Round sketches, as floating-point error in averaged readings could push a value that should be 0 to either side of 0.
SKETCH_DECIMALS = 6


def index_histories(
    spark: SparkSession,
    readings_path: str,
    windows_path: str,
    index_path: str,
    *,
    step: int = 64,
    cell_width: float = 16.0,
    vectors_path: str | None = None,
) -> GridIndex:
    """Store and index each sensor's complete sliding windows, which start every ``step`` minutes.

    Window ids are assigned in order of sensor and start time, so breaking ties by id follows the same order.
    """
    readings = READINGS.read(spark, readings_path)
    encoder = load_or_create_encoder(
        readings, Grid(cell_width=cell_width), vectors_path, SERIES_LENGTH
    )
    encoder = replace(
        encoder, grid=replace(encoder.grid, sketch_decimals=SKETCH_DECIMALS)
    )
    windows = materialize(
        sensors.build_valid_windows(
            sensors.aggregate_by_minute(readings), step, encoder.grid.length
        )
    )
    series = windows.orderBy("sensor_id", "start").select(
        F.monotonically_increasing_id().alias("series_id"),
        "sensor_id",
        sensors.from_epoch_minute("start").alias("recorded_at"),
        "points",
    )
    Store.open(spark, windows_path).emptied().commit(
        TableWrite("series", series, sort_by=["series_id"]), step=step
    )
    return GridIndex.new(spark, index_path, encoder).append(
        SERIES.read(spark, windows_path)
    )


def search_histories(
    spark: SparkSession,
    windows_path: str,
    index_path: str,
    result_path: str,
    *,
    threshold: float = DEFAULT_THRESHOLD,
    k: int = DEFAULT_K,
) -> Store:
    """Find the ``k`` nearest neighbours of each sensor's latest window, excluding that sensor's overlapping windows."""
    store = Store.open(spark, windows_path)
    index = GridIndex.open(spark, index_path)
    windows = store.read("series")
    length = index.grid.length
    latest_ids = materialize(
        windows.groupBy("sensor_id").agg(F.max("series_id").alias("series_id"))
    )
    query_windows = filter_by_keys(windows, latest_ids, "series_id").withColumnsRenamed(
        {"series_id": "query_id", "recorded_at": "query_start"}
    )
    queries = materialize(index.encoder.probes(query_windows))

    # Over-fetch by the maximum number of overlapping windows, since those are filtered out below.
    max_overlaps = -(-length // store.properties["step"])
    neighbours = materialize(
        index.search(windows)
        .candidates(queries, threshold, k + max_overlaps)
        .nearest(k + max_overlaps)
    )
    metadata = windows.select("series_id", "sensor_id", "recorded_at").toDF(
        "series_id", "match_sensor_id", "match_start"
    )
    enriched = join_dimension(
        neighbours, filter_by_keys(metadata, neighbours, "series_id"), "series_id"
    )
    pairs = enriched.join(
        queries.select("query_id", "sensor_id", "query_start"), "query_id"
    )
    is_disjoint = (
        sensors.to_epoch_minute("query_start") - sensors.to_epoch_minute("match_start")
        >= length
    )
    ranked = top_matches(
        pairs.where((F.col("sensor_id") != F.col("match_sensor_id")) | is_disjoint), k
    )
    matches = ranked.select(
        "sensor_id", "query_start", "match_sensor_id", "match_start", "distance", "rank"
    )
    return publish(spark, result_path, {"matches": matches})
