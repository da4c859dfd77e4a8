"""Column expressions on ``points``, an array holding one complete series in time order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SERIES_LENGTH = 256

# These checks run on every input row, so they avoid higher-order functions, which do not support codegen.
# array_contains returns null when there is no match and the array contains a null element.
_HAS_NULL_OR_NAN = "coalesce(array_contains(points, float('NaN')), true)"
_ALL_FINITE = (
    f"NOT {_HAS_NULL_OR_NAN} AND size(points) > 0"
    " AND array_min(points) > float('-Infinity') AND array_max(points) < float('Infinity')"
)
# Comparing the first and last points short-circuits the min and max scans for most series.
_IS_CONSTANT = "(get(points, 0) = get(points, size(points) - 1) AND array_min(points) = array_max(points))"


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    The optimizer would otherwise inline the expression into a lambda and recompute it for every
    element.
    """
    return F.transform(F.array(value), body)[0]


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinity. Relies on Spark ordering NaN above infinity."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def all_finite() -> Column:
    """Check that the series is non-empty and every point is finite."""
    return F.expr(_ALL_FINITE)


def is_constant() -> Column:
    return F.expr(_IS_CONSTANT)


def points_status(length: int = SERIES_LENGTH) -> Column:
    """Return ``ok`` if the series is normalizable and has the given length, otherwise the first failure reason."""
    return F.expr(f"""
        CASE WHEN points IS NULL THEN 'missing'
             WHEN size(points) = 0 THEN 'empty'
             WHEN size(points) != {length:d} THEN 'wrong_length'
             WHEN NOT ({_ALL_FINITE}) THEN 'not_finite'
             WHEN {_IS_CONSTANT} THEN 'constant'
             ELSE 'ok' END""")


def is_normalizable() -> Column:
    """Check that the points are all finite and not constant. A derived ``points`` column is evaluated only once."""
    return F.expr(
        f"exists(array(points), points -> {_ALL_FINITE} AND NOT {_IS_CONSTANT})"
    )


def content_key() -> Column:
    """Return a 128-bit hash of finite points for use as a join or grouping key, independent of float type."""
    values = "CAST(points AS array<double>)"
    return F.expr(f"struct(xxhash64({values}) AS high, xxhash64(1, {values}) AS low)")


def hash_points() -> Column:
    """Hash any points array. Spark's hash skips nulls, so arrays that may contain one are also hashed as a string."""
    return F.expr(
        f"xxhash64(points, if({_HAS_NULL_OR_NAN}, array_join(points, ',', 'null'), NULL))"
    )


def mean(points: Column) -> Column:
    return F.aggregate(points, F.lit(0.0), lambda acc, x: acc + x) / F.size(points)


def with_moments(points: Column, body: Callable[[Column, Column], Column]) -> Column:
    """Evaluate ``body(mean, population stddev)``. Uses two passes to stay numerically stable with large offsets."""

    def with_mean(avg: Column) -> Column:
        sum_squares = F.aggregate(
            points, F.lit(0.0), lambda acc, x: acc + (x - avg) * (x - avg)
        )
        return bind_once(
            F.sqrt(sum_squares / F.size(points)), lambda stddev: body(avg, stddev)
        )

    return bind_once(mean(points), with_mean)


def z_normalize() -> Column:
    """Scale the points to zero mean and unit variance; null if they are not normalizable."""
    points = F.col("points")
    normalized = with_moments(
        points, lambda avg, stddev: F.transform(points, lambda x: (x - avg) / stddev)
    )
    return F.when(is_normalizable(), normalized)


def negate(points: Column) -> Column:
    return F.transform(points, lambda point: -point)


def resampled(points: Column, length: int = SERIES_LENGTH) -> Column:
    """Resample to ``length`` evenly spaced values by linear interpolation, including both endpoints."""

    def interpolate(position: Column) -> Column:
        lower_index = F.floor(position).cast("int")
        lower_value = F.get(points, lower_index).cast("double")
        return lower_value + (position - lower_index) * (
            F.coalesce(F.get(points, lower_index + 1), lower_value) - lower_value
        )

    steps = F.sequence(F.lit(0).cast("bigint"), F.lit(length - 1))
    return F.transform(
        F.transform(steps, lambda step: step * (F.size(points) - 1) / (length - 1)),
        interpolate,
    )


def euclidean_distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two arrays of raw values; null if their lengths differ."""
    diffs = F.zip_with(left, right, lambda a, b: a.cast("double") - b)
    return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff))
