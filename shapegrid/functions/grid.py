"""Quantization of sketches into grids and cells."""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from shapegrid.functions.points import SERIES_LENGTH

DEFAULT_THRESHOLD = 0.6


@dataclass(frozen=True)
class Grid:
    """The parameters of an index.

    A series of ``length`` points has a sketch of ``sketch_size`` values. Each value is quantized to an
    integer coordinate in steps of ``cell_width``, and these coordinates form the series' *signature*.
    Each group of ``grid_dim`` consecutive coordinates is its *cell* in one grid. If ``sketch_decimals``
    is set, sketch values are rounded first.
    """

    sketch_size: int = 30
    grid_dim: int = 2
    cell_width: float = 2.0
    length: int = SERIES_LENGTH
    sketch_decimals: int | None = None

    def __post_init__(self) -> None:
        if min(self.sketch_size, self.grid_dim) < 1 or self.sketch_size % self.grid_dim:
            raise ValueError(
                f"grid dimension {self.grid_dim} does not divide sketch size {self.sketch_size}"
            )
        if not 0 < self.cell_width < math.inf:
            raise ValueError(
                f"cell width must be a positive number, not {self.cell_width}"
            )
        if self.length < 2:
            raise ValueError(f"a series needs at least two points, not {self.length}")

    @property
    def count(self) -> int:
        """The number of grids."""
        return self.sketch_size // self.grid_dim

    @property
    def dims(self) -> list[str]:
        return [f"dim_{i}" for i in range(1, self.grid_dim + 1)]

    @property
    def cell_columns(self) -> list[str]:
        """The columns of a posting that identify its cell."""
        return ["grid_id", *self.dims]

    def positions(self, grid_id: int) -> range:
        """Return the indices of a grid's coordinates within a signature."""
        return range(grid_id * self.grid_dim, (grid_id + 1) * self.grid_dim)

    def min_votes(self, threshold: float | Decimal) -> int:
        """Return the smallest number of shared cells that strictly exceeds a ``threshold`` fraction of the grids.

        Uses decimal arithmetic because, in binary floating point, 0.58 * 50 is slightly less than 29.
        """
        return max(math.floor(Decimal(str(threshold)) * self.count), 0) + 1

    def signature(self) -> Column:
        """Quantize the ``sketch`` column: divide by the cell width, truncate toward zero, subtract 1 if negative."""
        return F.expr(
            f"transform(sketch, value -> int(value / {float(self.cell_width)!r}D) - int(value < 0))"
        )

    def cell_key(self) -> Column:
        """Return a posting's 64-bit ``cell_key``, ordered by grid and cell and roughly uniformly distributed.

        Each coordinate narrows an interval to its probability mass under a distribution scaled to the sketch values.
        The distribution is Student's t with two degrees of freedom, whose CDF is bit-for-bit reproducible across
        machines. Cells far in the tails of many dimensions may collide.
        """

        def cdf(bound: str) -> str:
            return f"(0.5D + {bound} / (2 * sqrt({bound} * {bound} + {2 * self.length / self.cell_width**2!r}D)))"

        quantile = "0D"
        for dim in reversed(self.dims):
            low = cdf(f"double({dim})")
            high = cdf(f"({dim} + 1D)")
            quantile = f"({low} + ({high} - {low}) * {quantile})"
        return F.expr(
            f"bigint(((grid_id + {quantile}) / {self.count} - 0.5D) * {2**64 - 2**16}D)"
        ).alias("cell_key")

    def split(self, values: Column) -> Column:
        """Split a sketch or signature into one array per grid."""
        grid_ids = F.sequence(F.lit(0), F.lit(self.count - 1))
        return F.transform(
            grid_ids,
            lambda grid_id: F.slice(values, grid_id * self.grid_dim + 1, self.grid_dim),
        )

    def votes(self, left: Column, right: Column) -> Column:
        """Count the grids in which two signatures fall in the same cell."""
        matches = F.zip_with(self.split(left), self.split(right), lambda a, b: a == b)
        return F.size(F.array_remove(matches, False))

    def quantize(self, sketches: np.ndarray) -> np.ndarray:
        """NumPy equivalent of ``signature``. Only the first ``sketch_size`` values of longer sketches are used."""
        values = sketches[:, : self.sketch_size]
        return (values / self.cell_width).astype(np.int32) - (values < 0)

    def sketch_votes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count the votes between corresponding rows of the left and right sketches."""
        matches = self.quantize(left) == self.quantize(right)
        return np.logical_and.reduce(
            [matches[:, dim :: self.grid_dim] for dim in range(self.grid_dim)]
        ).sum(axis=1)

    def agreement(
        self, left: np.ndarray, right: np.ndarray, reach: int = 0
    ) -> np.ndarray:
        """Return a ``(grid, left, right)`` mask of signature pairs whose coordinates all differ by at most ``reach``."""
        matches = np.ones((self.count, len(left), len(right)), bool)
        for i, (left_coords, right_coords) in enumerate(
            zip(left.T[:, :, None], np.ascontiguousarray(right.T), strict=True)
        ):
            in_range = (
                (right_coords >= left_coords - reach)
                & (right_coords <= left_coords + reach)
                if reach
                else left_coords == right_coords
            )
            matches[i // self.grid_dim] &= in_range
        return matches


def coarsen_signature(signature: Column, factor: Column) -> Column:
    """Return the signature for cells that are wider by an integer ``factor``."""
    return F.transform(
        signature, lambda coordinate: F.floor(coordinate / factor).cast("int")
    )
