"""Shared micro-batch execution and deduplication for the streaming jobs.

Rows may arrive arbitrarily late and must still be processed, so a watermark could never evict state.
State is therefore kept in the tables of a versioned store rather than in executor memory. Each
micro-batch commits its output and its batch id atomically, so a batch that Spark replays after a
restart is detected and skipped. Recent parts are compacted between batches, so the number of
directories that a batch reads grows only logarithmically with the number of batches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shapegrid.operators.joins import anti_join_history
from shapegrid.runtime import materialize
from shapegrid.sources.store import Store


def start(
    stream_df: DataFrame,
    path: str,
    checkpoint_key: str,
    handler: Callable[[DataFrame, Store], object],
    every_seconds: float | None,
) -> StreamingQuery:
    """Start a streaming query that calls ``handler`` with each micro-batch and the latest version of the store.

    ``handler`` must commit at most once per batch. ``checkpoint_key`` distinguishes streams that write to the
    same store. If ``every_seconds`` is None, the query processes all available data and stops.
    """
    spark = stream_df.sparkSession
    checkpoint_name = hashlib.sha256(checkpoint_key.encode()).hexdigest()[:16]

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids restart with a new checkpoint, so progress is keyed by the checkpoint's query id.
        progress_key = f"last_batch_of_{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        store = Store.open(spark, path)
        if store.properties.get(progress_key, -1) < batch_id:
            store = store.fold_recent()
            handler(
                batch_df,
                replace(store, properties={**store.properties, progress_key: batch_id}),
            )

    writer = stream_df.writeStream.foreachBatch(run_batch).option(
        "checkpointLocation", f"{path}/_streams/{checkpoint_name}"
    )
    if every_seconds is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{round(every_seconds * 1000)} milliseconds"
    ).start()


def deduplicate_deliveries(
    batch_df: DataFrame, store: Store, key: str, table: str = "seen"
) -> DataFrame:
    """Deduplicate a batch by ``key`` and drop keys already in ``table``. Assumes rows sharing a key are identical."""
    deduplicated_df = materialize(batch_df.dropDuplicates([key]))
    return (
        materialize(anti_join_history(deduplicated_df, store.read(table), key))
        if table in store
        else deduplicated_df
    )
