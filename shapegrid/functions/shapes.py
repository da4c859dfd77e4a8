"""NumPy kernels on a batch of series, one series per matrix row."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column

from shapegrid.functions.arrays import matrix_udf

# Results are ranked and filtered after rounding, so that they do not depend on summation order.
DISTANCE_DECIMALS = 6
CORRELATION_DECIMALS = 9


def squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def centre_rows(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean-centred rows and a column vector of their population standard deviations."""
    centred = points - points.mean(axis=1, keepdims=True, dtype=np.float64)
    return centred, np.sqrt(squared_norms(centred) / points.shape[1])[:, None]


def znormalize(points: np.ndarray) -> np.ndarray:
    centred, std = centre_rows(points)
    return np.divide(centred, std, out=centred)


def row_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the rounded Euclidean distance between corresponding rows of ``left`` and ``right``."""
    return np.sqrt(squared_norms(left - right)).round(DISTANCE_DECIMALS)


def shape_distance(left: Column, right: Column) -> Column:
    """Return the rounded z-normalised Euclidean distance between two valid series."""

    def normalized_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return row_distances(znormalize(a), znormalize(b))

    return matrix_udf(normalized_distance, "double")(left, right)


def correlation_radius(correlation: float, length: int) -> float:
    """Return an upper bound on the distance between shapes whose rounded correlation is at least ``correlation``."""
    return float(np.sqrt(2 * length * (1 - correlation + 10.0**-CORRELATION_DECIMALS)))
