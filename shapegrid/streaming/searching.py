"""Streaming jobs that match queries with series, where either or both sides are a stream."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shapegrid.functions.blocks import Block
from shapegrid.functions.grid import DEFAULT_THRESHOLD, Grid
from shapegrid.functions.points import SERIES_LENGTH, points_status
from shapegrid.index import GridIndex
from shapegrid.operators.candidates import MatchConstraints
from shapegrid.operators.exact_search import ExactSearch
from shapegrid.operators.grid_search import MATCH_COLUMNS, GridSearch
from shapegrid.operators.joins import semi_join_history
from shapegrid.operators.ranking import DEFAULT_K, top_matches
from shapegrid.operators.sketching import Encoder
from shapegrid.operators.subsequences import patterns_to_queries
from shapegrid.operators.validation import filter_valid
from shapegrid.plans.searching import report_missing_points
from shapegrid.runtime import materialize
from shapegrid.sources.manifest import read_collection
from shapegrid.sources.store import Store, TableWrite
from shapegrid.sources.tables import (
    ARRIVALS,
    LOCATED_ARRIVALS,
    PATTERNS,
    QUERIES,
    VECTORS,
)
from shapegrid.streaming import runner


def answer_queries(
    spark: SparkSession,
    feed_path: str,
    index_path: str,
    series_path: str,
    result_path: str,
    *,
    arrivals_path: str | None = None,
    threshold: float | None = None,
    k: int = DEFAULT_K,
    every_seconds: float | None = None,
) -> StreamingQuery:
    """Answer each incoming query once, using the latest committed version of an index.

    If another stream is appending to the index, set ``arrivals_path`` to its feed, which holds the
    points of the appended series. Each match records the ``index_version`` that produced it.
    """

    def process_batch(batch: DataFrame, store: Store) -> None:
        # List the collection after opening the index, so that it includes the points of every indexed series.
        index = GridIndex.open(spark, index_path)
        collection = read_collection(spark, series_path)
        if arrivals_path:
            collection = collection.unionByName(
                LOCATED_ARRIVALS.so_far(spark, arrivals_path)
            )
        new_queries = runner.deduplicate_deliveries(batch, store, "query_id")
        queries = materialize(index.encoder.probes(new_queries))
        candidates = index.search(collection).candidates(
            queries, index.threshold if threshold is None else threshold, k
        )
        version = F.lit(index.version).alias("index_version")
        validated = new_queries.withColumn("reason", points_status(index.grid.length))
        store.commit(
            TableWrite(
                "matches", candidates.nearest(k).select(*MATCH_COLUMNS, version)
            ),
            TableWrite("quarantine", validated.where(F.col("reason") != "ok")),
            TableWrite(
                "seen", new_queries.select("query_id", version), sort_by=["query_id"]
            ),
            *report_missing_points(candidates, result_path),
        )

    return runner.start(
        QUERIES.stream(spark, feed_path),
        result_path,
        feed_path,
        process_batch,
        every_seconds,
    )


def track_best_matches(
    spark: SparkSession,
    feed_path: str,
    query_path: str,
    vectors_path: str,
    result_path: str,
    *,
    cell_width: float = Grid.cell_width,
    threshold: float = DEFAULT_THRESHOLD,
    k: int = DEFAULT_K,
    every_seconds: float | None = None,
) -> StreamingQuery:
    """Maintain the top ``k`` matches for a fixed set of queries as new series arrive."""
    encoder = Encoder.from_table(
        VECTORS.read(spark, vectors_path), cell_width=cell_width
    )
    queries = materialize(encoder.probes(QUERIES.read(spark, query_path)))

    def process_batch(batch: DataFrame, store: Store) -> None:
        search = GridSearch(encoder.members(batch), batch, encoder.grid)
        top_k = new_matches = materialize(
            search.nearest(queries, threshold, k).select(*MATCH_COLUMNS)
        )
        if "matches" in store:
            # Redelivery is idempotent: the series is either already in the top k or is outranked again.
            existing_matches = semi_join_history(
                store.read("matches"), new_matches, "query_id"
            )
            top_k = top_matches(
                existing_matches.unionByName(new_matches).drop("rank").distinct(), k
            )
        store.commit(
            TableWrite(
                "matches",
                top_k,
                supersedes=new_matches.where(F.col("rank") == 1).select("query_id"),
            )
        )

    return runner.start(
        ARRIVALS.stream(spark, feed_path),
        result_path,
        feed_path,
        process_batch,
        every_seconds,
    )


def alert_on_patterns(
    spark: SparkSession,
    feed_path: str,
    patterns_path: str,
    alerts_path: str,
    *,
    length: int = SERIES_LENGTH,
    every_seconds: float | None = None,
) -> StreamingQuery:
    """Emit one alert per incoming series and monitored pattern that are within the pattern's distance limit."""
    patterns = materialize(
        patterns_to_queries(PATTERNS.read(spark, patterns_path), length)
    )

    def process_batch(batch: DataFrame, store: Store) -> None:
        valid_series = batch.where(points_status(length) == "ok")
        # A series that raised no alert raises none on redelivery, so deduplicating against the alerts is enough.
        new_series = runner.deduplicate_deliveries(
            valid_series, store, "series_id", "alerts"
        )
        alerts = (
            ExactSearch(new_series)
            .within(patterns)
            .join(new_series.select("series_id", "recorded_at"), "series_id")
        )
        columns = (
            F.col("query_id").alias("pattern_id"),
            "series_id",
            "distance",
            "recorded_at",
        )
        store.commit(TableWrite("alerts", alerts.select(*columns)))

    return runner.start(
        ARRIVALS.stream(spark, feed_path),
        alerts_path,
        feed_path,
        process_batch,
        every_seconds,
    )


def match_streams(
    spark: SparkSession,
    query_feed_path: str,
    series_feed_path: str,
    vectors_path: str,
    result_path: str,
    *,
    hours: int = 24,
    cell_width: float = Grid.cell_width,
    threshold: float = DEFAULT_THRESHOLD,
    every_seconds: float | None = None,
) -> StreamingQuery:
    """Match incoming queries with incoming series recorded up to ``hours`` before or after them.

    Each pair is written in the micro-batch in which its second side arrives.
    """
    encoder = Encoder.from_table(
        VECTORS.read(spark, vectors_path), cell_width=cell_width
    )
    max_gap = timedelta(hours=hours) // timedelta(microseconds=1)

    def is_new_pair_within_gap(query_block: Block, series_block: Block) -> np.ndarray:
        is_within_gap = (
            np.abs(query_block["time"][:, None] - series_block["time"]) <= max_gap
        )
        return is_within_gap & (query_block["is_new"][:, None] | series_block["is_new"])

    def encode_new_rows(
        batch: DataFrame, store: Store, key: str, table: str
    ) -> DataFrame:
        rows = batch.select(key, "time", "points").dropna(subset=[key, "time"])
        encoded = filter_valid(
            encoder.screen(rows, key, keep=("points", "content_key", "signature"))
        )
        return runner.deduplicate_deliveries(encoded, store, key, table)

    def union_with_history(
        new_rows: DataFrame, store: Store, table: str, other_side: DataFrame
    ) -> DataFrame:
        rows = new_rows.withColumn("is_new", F.lit(True))
        if table not in store:
            return rows
        min_time, max_time = other_side.agg(
            F.min("time") - max_gap, F.max("time") + max_gap
        ).first()
        history = store.read(table).where(F.col("time").between(min_time, max_time))
        return rows.unionByName(history.withColumn("is_new", F.lit(False)))

    def process_batch(batch: DataFrame, store: Store) -> None:
        queries = encode_new_rows(batch, store, "query_id", "queries")
        series = encode_new_rows(batch, store, "series_id", "series")
        period = F.floor(F.col("time") / (max_gap + 1))
        query_side = union_with_history(queries, store, "queries", series).withColumn(
            "period", F.explode(F.sequence(period - 1, period + 1))
        )
        series_side = union_with_history(series, store, "series", queries).withColumn(
            "period", period
        )
        constraints = MatchConstraints(
            scope=("period",), admit=is_new_pair_within_gap, carry=("time", "is_new")
        )
        matches = GridSearch(series_side, series_side, encoder.grid).all_candidates(
            query_side, threshold, constraints
        )
        history_writes = TableWrite("queries", queries, sort_by=["time"]), TableWrite(
            "series", series, sort_by=["time"]
        )
        store.commit(TableWrite("matches", matches), *history_writes)

    query_feed = QUERIES.stream(spark, query_feed_path).withColumn(
        "time", F.unix_micros("submitted_at")
    )
    series_feed = ARRIVALS.stream(spark, series_feed_path).withColumn(
        "time", F.unix_micros("recorded_at")
    )
    combined_feed = query_feed.unionByName(series_feed, allowMissingColumns=True)
    return runner.start(
        combined_feed,
        result_path,
        f"{query_feed_path} {series_feed_path}",
        process_batch,
        every_seconds,
    )
