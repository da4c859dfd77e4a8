"""Streaming jobs over live sensor readings.

A late reading changes its minute's mean, so no window is ever final. Each micro-batch recomputes
only the windows it affects, and the new rows supersede the earlier ones.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shapegrid.functions.points import SERIES_LENGTH
from shapegrid.operators import correlation, sensors
from shapegrid.operators.joins import semi_join_history
from shapegrid.operators.sketching import Encoder
from shapegrid.runtime import materialize
from shapegrid.sources.store import Store, TableWrite
from shapegrid.sources.tables import READINGS, VECTORS
from shapegrid.streaming import runner

WINDOW_KEY = ["sensor_id", "start"]
ALERT_KEY = ["window_start", "sensor_a", "sensor_b"]


def sketch_windows(
    spark: SparkSession,
    feed_path: str,
    vectors_path: str,
    output_path: str,
    *,
    step: int = 64,
    max_delay_hours: int = 4,
    every_seconds: float | None = None,
) -> StreamingQuery:
    """Maintain the ``sketches`` table of per-sensor sliding windows that start every ``step`` minutes.

    Readings received more than ``max_delay_hours`` after they were taken are quarantined.
    """
    encoder = Encoder.from_table(VECTORS.read(spark, vectors_path), grid_dim=1)
    length = encoder.grid.length
    max_delay = timedelta(hours=max_delay_hours) // timedelta(microseconds=1)

    def process_batch(batch: DataFrame, store: Store) -> None:
        too_late = F.unix_micros("received_at") - F.unix_micros("read_at") > max_delay
        status = F.when(too_late, "too_late").otherwise(sensors.reading_status())
        affected_keys, windows, writes = _update_windows(
            batch, status, store, step, length
        )
        key = "sensor_id", sensors.from_epoch_minute("start").alias("window_start")
        sketches = windows.select(*key, encoder.sketch(F.col("points")).alias("sketch"))
        store.commit(
            TableWrite("sketches", sketches, supersedes=affected_keys.select(*key)),
            *writes,
        )

    return runner.start(
        READINGS.stream(spark, feed_path),
        output_path,
        feed_path,
        process_batch,
        every_seconds,
    )


def alert_on_breaks(
    spark: SparkSession,
    feed_path: str,
    alerts_path: str,
    *,
    together: float = 0.99,
    apart: float = 0.9,
    length: int = SERIES_LENGTH,
    every_seconds: float | None = None,
) -> StreamingQuery:
    """Maintain the ``alerts`` table of sensor pairs that are correlated in one window but not in the next."""

    def process_batch(batch: DataFrame, store: Store) -> None:
        affected_keys, recomputed, writes = _update_windows(
            batch, sensors.reading_status(), store, length, length
        )
        start = F.col("start")
        changed_keys = materialize(
            affected_keys.withColumn(
                "start", F.explode(F.array(start, start + length))
            ).distinct()
        )
        windows = recomputed = materialize(recomputed)
        stale_alert_keys = None
        if "windows" in store:
            required_starts = changed_keys.select(
                F.explode(F.array(start - length, start)).alias("start")
            ).distinct()
            unchanged = semi_join_history(
                store.read("windows"), required_starts, "start"
            ).join(affected_keys, WINDOW_KEY, "left_anti")
            windows = unchanged.unionByName(recomputed)
            stale_alert_keys = _get_affected_alert_keys(
                store.read("alerts"), changed_keys
            )
        window_pairs = correlation.consecutive_windows(windows, length)
        flagged = window_pairs.join(
            changed_keys.withColumn("changed", F.lit(True)), WINDOW_KEY, "left"
        ).fillna({"changed": False})
        alerts = correlation.correlation_breaks(flagged, together, apart, length)
        history_write = TableWrite(
            "windows", recomputed, supersedes=affected_keys, sort_by=["start"]
        )
        store.commit(
            TableWrite("alerts", alerts, supersedes=stale_alert_keys),
            history_write,
            *writes,
        )

    return runner.start(
        READINGS.stream(spark, feed_path),
        alerts_path,
        feed_path,
        process_batch,
        every_seconds,
    )


def _update_windows(
    batch: DataFrame, status: Column, store: Store, step: int, length: int
) -> tuple[DataFrame, DataFrame, list[TableWrite]]:
    """Return the affected window keys, the valid recomputed windows, and the writes that persist the batch."""
    validated = batch.withColumn("reason", status)
    readings = new_readings = validated.where(F.col("reason") == "ok").select(
        "reading_id", "sensor_id", "read_at", "reading"
    )
    # The earliest minute of each step falls in every window that contains any of the step's other minutes.
    minute = sensors.to_epoch_minute("read_at")
    earliest = new_readings.groupBy("sensor_id", F.floor(minute / step)).agg(
        F.min(minute).alias("minute")
    )
    starts = F.explode(sensors.covering_window_starts(F.col("minute"), step, length))
    affected_keys = materialize(
        earliest.select("sensor_id", starts.alias("start")).distinct()
    )
    if "readings" in store:
        # History is sorted by an integer minute because Parquet data skipping does not work on INT96 timestamps.
        min_minute, max_minute = affected_keys.agg(
            F.min("start"), F.max("start") + length
        ).first()
        history = (
            store.read("readings")
            .where(F.col("minute").between(min_minute, max_minute))
            .drop("minute")
        )
        readings = new_readings.unionByName(
            semi_join_history(
                history, affected_keys.select("sensor_id").distinct(), "sensor_id"
            )
        )
    windows = sensors.build_valid_windows(
        sensors.aggregate_by_minute(readings), step, length
    )
    history_write = TableWrite(
        "readings",
        new_readings.withColumn("minute", minute),
        sort_by=["minute", "reading_id"],
    )
    writes = [
        history_write,
        TableWrite("quarantine", validated.where(F.col("reason") != "ok")),
    ]
    return affected_keys, semi_join_history(windows, affected_keys, *WINDOW_KEY), writes


def _get_affected_alert_keys(alerts: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the keys of the alerts where either sensor's window is in ``windows``."""
    sensor_alerts = alerts.withColumn(
        "sensor_id", F.explode(F.array("sensor_a", "sensor_b"))
    )
    sensor_alerts = sensor_alerts.withColumn(
        "start", sensors.to_epoch_minute("window_start")
    )
    return semi_join_history(sensor_alerts, windows, *WINDOW_KEY).select(*ALERT_KEY)
