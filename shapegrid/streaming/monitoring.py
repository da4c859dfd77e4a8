"""Data quality monitoring for a feed of series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shapegrid.functions.points import SERIES_LENGTH, points_status
from shapegrid.operators.joins import semi_join_history
from shapegrid.runtime import materialize
from shapegrid.sources.store import Store, TableWrite
from shapegrid.sources.tables import ARRIVALS
from shapegrid.streaming import runner

STATUSES_BY_CLASS = {
    "wrong_length": ["missing", "empty", "wrong_length"],
    "not_finite": ["not_finite"],
    "flat": ["constant"],
    "usable": ["ok"],
}
GROUP = ["dataset", "hour_start"]
COUNT_COLUMNS = ["deliveries", "id_count", *STATUSES_BY_CLASS]


def monitor_feed(
    spark: SparkSession,
    feed_path: str,
    report_path: str,
    *,
    length: int = SERIES_LENGTH,
    every_seconds: float | None = None,
) -> StreamingQuery:
    """Maintain a ``counts`` table of deliveries, distinct ids and invalid records per dataset and UTC hour."""

    def upsert_counts(batch_df: DataFrame, store: Store) -> None:
        delivery_counts = materialize(
            batch_df.groupBy(*batch_df.columns).agg(F.count("*").alias("deliveries"))
        )
        new_series = runner.deduplicate_deliveries(delivery_counts, store, "series_id")
        class_flags = (
            F.col("status").isin(STATUSES_BY_CLASS[name]).cast("long").alias(name)
            for name in STATUSES_BY_CLASS
        )
        partial_counts = delivery_counts.select(*GROUP, "deliveries").unionByName(
            new_series.select(*GROUP, F.lit(1).alias("id_count"), *class_flags),
            allowMissingColumns=True,
        )
        affected_groups = delivery_counts.select(*GROUP).distinct()
        if "counts" in store:
            # A struct join key makes the join null-safe for dataset and hour.
            previous_counts, keys = (
                df.withColumn("key", F.struct(*GROUP))
                for df in (store.read("counts"), affected_groups)
            )
            partial_counts = partial_counts.unionByName(
                semi_join_history(previous_counts, keys, "key").drop("key")
            )
        counts = (
            partial_counts.fillna(0)
            .groupBy(*GROUP)
            .agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
        )
        seen_ids_write = TableWrite(
            "seen", new_series.select("series_id"), sort_by=["series_id"]
        )
        store.commit(
            TableWrite("counts", counts, supersedes=affected_groups), seen_ids_write
        )

    hour = F.timestamp_seconds(F.floor(F.unix_seconds("recorded_at") / 3600) * 3600)
    deliveries = ARRIVALS.stream(spark, feed_path).select(
        "series_id",
        "dataset",
        hour.alias("hour_start"),
        points_status(length).alias("status"),
    )
    return runner.start(
        deliveries, report_path, feed_path, upsert_counts, every_seconds
    )
