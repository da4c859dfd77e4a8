"""Streaming jobs that incrementally update a stored index."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shapegrid.index import GridIndex
from shapegrid.plans.maintenance import apply_changes
from shapegrid.sources.store import Store
from shapegrid.sources.tables import CHANGES, LOCATED_ARRIVALS, Table
from shapegrid.streaming import runner


def append_arrivals(
    spark: SparkSession,
    feed_path: str,
    index_path: str,
    *,
    every_seconds: float | None = None,
) -> StreamingQuery:
    """Append series to an index as they arrive."""
    return _start_index_stream(
        spark, LOCATED_ARRIVALS, feed_path, index_path, GridIndex.append, every_seconds
    )


def follow_changes(
    spark: SparkSession,
    feed_path: str,
    index_path: str,
    *,
    every_seconds: float | None = None,
) -> StreamingQuery:
    """Apply a change feed of upserts and deletes to an index. Changes may arrive out of order."""
    return _start_index_stream(
        spark, CHANGES, feed_path, index_path, apply_changes, every_seconds
    )


def _start_index_stream(
    spark: SparkSession,
    table: Table,
    feed_path: str,
    index_path: str,
    update_index: Callable[[GridIndex, DataFrame], GridIndex],
    every_seconds: float | None,
) -> StreamingQuery:
    initial_index = GridIndex.open(spark, index_path)

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        index = GridIndex(store, initial_index.encoder)
        if index.built_in != initial_index.built_in:
            raise RuntimeError(f"{index_path} was rebuilt; restart the stream")
        update_index(index, batch_df)

    # A rebuilt index must reprocess the whole feed, so each build gets its own checkpoint.
    checkpoint_key = f"{table.name} {feed_path} {initial_index.built_in}"
    return runner.start(
        table.stream(spark, feed_path),
        index_path,
        checkpoint_key,
        process_batch,
        every_seconds,
    )
