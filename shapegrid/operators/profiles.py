"""Profiling, resampling and gap filling for the series of a raw collection."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.arrays import matrix_udf, to_arrow
from shapegrid.functions.points import (
    SERIES_LENGTH,
    all_finite,
    is_constant,
    is_finite,
    resampled,
    with_moments,
)
from shapegrid.operators.validation import (
    validate_rows,
    deduplicate_and_flag_conflicts,
    deduplicate_by_id,
    drop_conflicts,
)
from shapegrid.runtime import materialize


def get_standard_length(series: DataFrame) -> int | None:
    """Return the most common positive series length, preferring the shorter one on a tie."""
    return get_standard_length_df(series).first().length


def get_standard_length_df(series: DataFrame) -> DataFrame:
    """Return the result of ``get_standard_length`` as a single-row DataFrame with a ``length`` column."""
    return _most_common_length(
        series.select(_point_count(), F.lit(1).alias("row_count"))
    )


def profile_lengths(series: DataFrame) -> DataFrame:
    """Count rows and distinct ids per dataset and length, and flag the collection's standard length."""
    counts = materialize(
        series.groupBy("dataset", _point_count()).agg(
            F.count("*").alias("row_count"),
            F.count_distinct("series_id").alias("id_count"),
        )
    )
    return counts.withColumn(
        "is_standard",
        F.col("n_points").eqNullSafe(_most_common_length(counts).first().length),
    )


def compute_statistics(series: DataFrame) -> DataFrame:
    """Compute the length, mean, population standard deviation, minimum and maximum for each id.

    All statistics except the length are null unless every point is finite.
    """
    points = F.col("points")

    def build_stats(mean: Column, std: Column) -> Column:
        return F.struct(
            mean.alias("mean"),
            F.when(is_constant(), 0.0).otherwise(std).alias("std"),
            F.array_min(points).cast("double").alias("min_point"),
            F.array_max(points).cast("double").alias("max_point"),
        )

    stats = F.array(F.when(all_finite(), with_moments(points, build_stats)))
    stats_df = validate_rows(series).select(
        "*", F.array_size(points).alias("n_points"), F.inline(stats)
    )
    return drop_conflicts(
        deduplicate_and_flag_conflicts(
            stats_df.drop("points", "dataset", "recorded_at"), "series_id"
        )
    )


def resample(series: DataFrame, length: int = SERIES_LENGTH) -> DataFrame:
    """Deduplicate by id and resample each series with at least two points, all finite, to ``length`` points."""
    points = F.col("points")
    eligible_df = deduplicate_by_id(series).where((F.size(points) >= 2) & all_finite())
    return eligible_df.select(
        "series_id",
        F.size(points).alias("n_points"),
        resampled(points, length).alias("points"),
    )


def fill_gaps(series: DataFrame, length: int = SERIES_LENGTH) -> DataFrame:
    """Fill the gaps in series of the given length that contain both finite and non-finite values.

    Interior gaps are linearly interpolated. Leading and trailing gaps take the nearest finite value.
    """
    points = F.col("points")
    # Null out the points of all other series so that only those needing interpolation are shuffled.
    checked_df = validate_rows(series, length).withColumn(
        "points", F.when(F.col("status") == "not_finite", points)
    )
    gaps_df = drop_conflicts(
        deduplicate_and_flag_conflicts(checked_df, "series_id")
    ).where(F.exists(points, is_finite))
    fill_udf = matrix_udf(
        _interpolate, "struct<points: array<double>, gaps: int, longest_gap: int>"
    )
    return gaps_df.select("series_id", fill_udf(points).alias("repair")).select(
        "series_id", "repair.*"
    )


def _interpolate(points: np.ndarray) -> pa.Array:
    finite_mask = np.isfinite(points)
    position = np.arange(points.shape[1])
    prev_idx = np.maximum.accumulate(np.where(finite_mask, position, -1), axis=1)
    next_idx = np.minimum.accumulate(
        np.where(finite_mask, position, len(position))[:, ::-1], axis=1
    )[:, ::-1]
    left = np.where(prev_idx < 0, next_idx, prev_idx)
    right = np.where(next_idx == len(position), prev_idx, next_idx)
    left_value, right_value = (
        np.take_along_axis(points, indices, axis=1) for indices in (left, right)
    )
    filled = left_value + (right_value - left_value) / np.maximum(right - left, 1) * (
        position - left
    )
    columns = [
        to_arrow(filled),
        (~finite_mask).sum(axis=1),
        (position - prev_idx).max(axis=1),
    ]
    return pa.StructArray.from_arrays(columns, ["points", "gaps", "longest_gap"])


def _point_count() -> Column:
    return F.coalesce(F.array_size("points"), F.lit(-1)).alias("n_points")


def _most_common_length(counts: DataFrame) -> DataFrame:
    totals = (
        counts.where(F.col("n_points") > 0)
        .groupBy("n_points")
        .agg(F.sum("row_count").alias("total"))
    )
    return totals.agg(
        F.min_by("n_points", F.struct(-F.col("total"), "n_points")).alias("length")
    )
