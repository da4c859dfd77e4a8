"""Aggregating raw sensor readings into series.

Each sensor has one value per clock minute, the mean of its readings. Its history is split into
fixed-length *segments*, so that no row, group or task grows with the sensor's lifetime.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.blocks import Block
from shapegrid.functions.points import (
    SERIES_LENGTH,
    bind_once,
    is_normalizable,
    is_finite,
)
from shapegrid.functions.sliding import Windows
from shapegrid.operators.ranking import collect_list_ordered

READINGS_PER_TASK = 300_000


def reading_status() -> Column:
    """Return ``ok`` for a valid reading, or the reason it is rejected."""
    return (
        F.when(F.col("read_at").isNull(), "no_time")
        .when(~is_finite(F.col("reading")), "not_finite")
        .otherwise("ok")
    )


def to_epoch_minute(timestamp_col: str) -> Column:
    """Convert a timestamp to whole minutes since 1970-01-01 UTC."""
    return F.floor(F.unix_seconds(timestamp_col) / 60)


def from_epoch_minute(minute: str | Column) -> Column:
    return F.timestamp_seconds(
        (F.col(minute) if isinstance(minute, str) else minute) * 60
    )


def covering_window_starts(minute: Column, step: int, span: int) -> Column:
    """Return the start of every ``span``-minute window that contains ``minute`` and is aligned to ``step``."""
    if not 0 < step <= span:
        raise ValueError(f"the step must be between 1 and {span} minutes, not {step}")
    last_start = minute - F.pmod(minute, F.lit(step))
    return F.sequence(
        last_start - step * F.floor((span - 1 - (minute - last_start)) / step),
        last_start,
        F.lit(step),
    )


def aggregate_by_minute(readings: DataFrame) -> DataFrame:
    """Deduplicate valid readings and compute the mean ``value`` and number of ``readings`` per sensor and ``minute``.

    Nearly every reading is its own group, so map-side aggregation would hold a whole input split in memory. The
    readings are therefore repartitioned first, by sensor and period of a few hours, with a partition count that
    scales with the input.
    """
    num_partitions = readings.count() // READINGS_PER_TASK + 1
    return (
        readings.where(reading_status() == "ok")
        .select(
            "reading_id",
            "sensor_id",
            to_epoch_minute("read_at").alias("minute"),
            "reading",
        )
        .withColumn("period", F.floor(F.col("minute") / SERIES_LENGTH))
        .repartition(
            max(num_partitions, readings.sparkSession.sparkContext.defaultParallelism),
            "sensor_id",
            "period",
        )
        .distinct()
        .groupBy("sensor_id", "period", "minute")
        .agg(F.avg("reading").alias("value"), F.count("*").alias("readings"))
        .drop("period")
    )


def build_segments(
    minutes: DataFrame, step: int = SERIES_LENGTH, span: int = SERIES_LENGTH
) -> DataFrame:
    """Build segments of ``span`` per-minute values, each with a ``start`` aligned to ``step``.

    Missing minutes are null.
    """
    null_value = F.lit(None).cast("double")

    def to_dense_array(entries: Column) -> Column:
        def pad_preceding_gap(entry: Column, index: Column) -> Column:
            prev_offset = F.coalesce(F.get(entries, index - 1)["offset"], F.lit(-1))
            return F.array_append(
                F.array_repeat(null_value, entry["offset"] - prev_offset - 1),
                entry["value"],
            )

        padded = F.concat(
            F.flatten(F.transform(entries, pad_preceding_gap)),
            F.array_repeat(null_value, span),
        )
        return F.when(F.size(entries) == span, entries["value"]).otherwise(
            F.slice(padded, 1, span)
        )

    # Two flat arrays are much cheaper to shuffle than an array of structs. Both skip null values, so they stay aligned.
    offset = F.when(
        F.col("value").isNotNull(), (F.col("minute") - F.col("start")).cast("int")
    )
    points = bind_once(F.sort_array(F.arrays_zip("offset", "value")), to_dense_array)
    return (
        minutes.withColumn(
            "start", F.explode(covering_window_starts(F.col("minute"), step, span))
        )
        .groupBy("sensor_id", "start")
        .agg(
            F.collect_list(offset).alias("offset"),
            F.collect_list("value").alias("value"),
            F.count("*").cast("int").alias("filled_minutes"),
            F.sum("readings").alias("readings"),
        )
        .select(
            "sensor_id", "start", points.alias("points"), "filled_minutes", "readings"
        )
    )


def build_valid_windows(
    minutes: DataFrame, step: int = SERIES_LENGTH, length: int = SERIES_LENGTH
) -> DataFrame:
    """Build the non-constant windows that have a value for every minute and a ``start`` aligned to ``step``.

    Overlapping windows are assembled from shared panes, so individual minutes are shuffled only once.
    """
    pane_size = math.gcd(step, length)
    windows = (
        minutes.groupBy(
            "sensor_id",
            (F.col("minute") - F.pmod("minute", F.lit(pane_size))).alias("start"),
        )
        .agg(collect_list_ordered("minute", F.col("value")).alias("points"))
        .where(F.size("points") == pane_size)
    )
    if step != length:
        starts = F.explode(covering_window_starts(F.col("start"), step, length))
        windows = (
            windows.select(
                "sensor_id",
                F.col("start").alias("minute"),
                "points",
                starts.alias("start"),
            )
            .groupBy("sensor_id", "start")
            .agg(
                F.flatten(collect_list_ordered("minute", F.col("points"))).alias(
                    "points"
                )
            )
            .where(F.size("points") == length)
        )
    return windows.where(is_normalizable())


def explode_sliding_windows(
    segments: DataFrame, length: int = SERIES_LENGTH
) -> DataFrame:
    """Explode each segment into one row per normalisable window, offset ``shift`` minutes from the segment start."""
    exploded = segments.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.size("points") - length))
    )
    return exploded.withColumn(
        "points", F.slice("points", F.col("shift") + 1, length)
    ).where(is_normalizable())


def iter_window_blocks(segments: Block, length: int) -> Iterator[Windows]:
    """Yield one block of sliding windows per segment.

    These are the same windows as in ``explode_sliding_windows``, but built inside the task rather than as rows.
    """
    for sensor_id, start, values in zip(
        segments["sensor_id"], segments["start"], segments["points"], strict=True
    ):
        yield Windows(sensor_id, start, values, length)
