"""Pairwise distances between the sliding windows of two segments, in constant time per pair."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from shapegrid.functions.blocks import Block, PairwiseDistances
from shapegrid.functions.shapes import centre_rows


class Windows(Block):
    """The sliding windows of one segment, excluding those that are constant or have a missing minute."""

    def __init__(self, sensor_id: int, start: int, values: np.ndarray, length: int):
        nan_counts = np.concatenate([[0], np.isnan(values).cumsum()])
        change_counts = np.concatenate([[0], (np.diff(values) != 0).cumsum()])
        offsets = np.flatnonzero(
            (nan_counts[length:] == nan_counts[:-length])
            & (change_counts[length - 1 :] != change_counts[: 1 - length])
        )
        points = np.lib.stride_tricks.sliding_window_view(values, length)[offsets]
        super().__init__(
            {
                "sensor_id": np.full(len(offsets), sensor_id),
                "start": start + offsets,
                "points": points,
            }
        )
        self._values = values
        self._shifts = offsets
        self.length = length

    @cached_property
    def sliding_form(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The mean-centred values the windows span, and each window's offset, mean and standard deviation in them."""
        segment = self._values[self._shifts[0] : self._shifts[-1] + self.length]
        segment_mean = np.nanmean(segment)
        means = (self["points"] - segment_mean).mean(axis=1)
        stds = centre_rows(self["points"])[1][:, 0]
        return (
            np.nan_to_num(segment - segment_mean),
            self._shifts - self._shifts[0],
            means,
            stds,
        )


class SlidingDistances(PairwiseDistances):
    """Pairwise window distances computed from incremental dot products (Zhu et al., 2016).

    Advancing both windows by one minute adds one term to their dot product and drops one, so all dot products are
    differences of prefix sums along the diagonals of one matrix. Their rounding error grows with the norm of the
    whole segment, so the error bound uses that norm instead of the window's.
    """

    def __init__(self, left: Windows, right: Windows):
        (a, rows, row_means, row_stds), (b, cols, col_means, col_stds) = (
            left.sliding_form,
            right.sliding_form,
        )
        length = left.length
        height = len(a) + 1
        width = len(b) + 1
        buffer = np.zeros(height * (width + 1))
        prefix_sums = buffer[: height * width].reshape(height, width)
        diagonals = buffer.reshape(height, width + 1)
        np.multiply.outer(a, b, out=prefix_sums[1:, 1:])
        # A view with rows one cell longer turns diagonals into columns. Carry-over between diagonals cancels below.
        for row in range(1, height):
            diagonals[row] += diagonals[row - 1]
        products = prefix_sums[length:, length:] - prefix_sums[:-length, :-length]
        if products.shape != (len(rows), len(cols)):
            products = products[np.ix_(rows, cols)]
        products -= np.outer(length * row_means, col_means)
        products *= np.outer(-2 / row_stds, 1 / col_stds)

        self.squared = np.add(products, 2 * length, out=products)
        self._left = left.vectors
        self._right = right.vectors
        self._left_norms = a @ a / row_stds**2
        self._right_norms = b @ b / col_stds**2
        self._relative_error = 4 * (height + width) * np.finfo(np.float64).eps
