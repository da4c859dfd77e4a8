"""Array expressions that run in near-linear time on very long texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once. Catalyst would otherwise inline it into every lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def positions(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array, using O(log n) passes with doubling strides."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc, lambda x, i: x + F.coalesce(F.get(acc, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        n_passes = F.ceil(F.log2(F.size(values) + 1)).cast("int")
        strides = F.transform(
            positions(n_passes), lambda exponent: F.pow(F.lit(2), exponent).cast("int")
        )
        return F.aggregate(strides, values, scan_step)

    return bound(numbers, scan)
