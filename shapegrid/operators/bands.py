"""Banded join keys that find every pair with enough votes, without counting every shared cell.

A pair gets one *vote* for each grid in which both series fall in the same cell. A pair that needs v of
G votes differs in at most G - v grids, so if the grids are split into G - v + n *parts*, at least n parts
must match exactly (pigeonhole principle). A *band* is a combination of n parts, and its coordinates form
a join key. Unrelated series often collide in one cell but rarely in a whole band, so the join is small and
still exact. A pair that shares several bands is emitted only for the first, which avoids a ``distinct``.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.blocks import Block
from shapegrid.functions.grid import Grid
from shapegrid.operators.joins import is_broadcastable

MAX_DEPTH = 3
MAX_BANDS = 512
MAX_PROBED_COORDINATES = 5
PAIRS_PER_SHUFFLED_ROW = 100


@dataclass(frozen=True)
class Banding:
    """The banding scheme for one vote threshold, with ``depth`` parts per band."""

    grid: Grid
    min_votes: int
    depth: int = 1

    @classmethod
    def cheapest(cls, grid: Grid, min_votes: int, queries: int) -> Banding:
        """Choose the lowest-cost depth. Deeper bands add keys but reduce collisions, which suits large batches."""
        options = [
            cls(grid, min_votes, depth)
            for depth in range(1, min(MAX_DEPTH, min_votes) + 1)
        ]
        options = [
            option
            for option in options
            if option.depth == 1
            or math.comb(len(option.parts), option.depth) <= MAX_BANDS
        ]
        collision_prob = min(
            1.0, grid.cell_width / math.sqrt(2 * math.pi * grid.length)
        )

        def estimate_cost(option: Banding) -> float:
            return sum(
                PAIRS_PER_SHUFFLED_ROW + queries * collision_prob ** len(band)
                for band in option.bands
            )

        return min(options, key=estimate_cost)

    @property
    def parts(self) -> list[list[int]]:
        """The grid ids in each part."""
        n_parts = self.grid.count - self.min_votes + self.depth
        return [
            part.tolist()
            for part in np.array_split(np.arange(self.grid.count), n_parts)
        ]

    @property
    def bands(self) -> dict[tuple[int, ...], int]:
        """A mapping from each band's signature positions to the index of its last part."""
        positions = [
            [pos for grid_id in part for pos in self.grid.positions(grid_id)]
            for part in self.parts
        ]
        return {
            tuple(
                pos for part in part_indices for pos in positions[part]
            ): part_indices[-1]
            for part_indices in combinations(range(len(positions)), self.depth)
        }

    def owning_part(self, agreement: np.ndarray) -> np.ndarray:
        """Return the last part of each pair's first shared band, given one agreement matrix per grid."""
        match_count = np.zeros(agreement.shape[1:], np.int16)
        last_part = np.zeros_like(match_count)
        for part in self.parts:
            match_count += agreement[part[0] : part[-1] + 1].all(axis=0)
            last_part += match_count < self.depth
        return last_part


@dataclass(frozen=True)
class VoteRule:
    """The banding schemes for a batch of queries, each with its own ``min_votes``.

    Coordinates that differ by at most ``reach`` count as matching. Only rows with equal values in
    the ``scope`` columns are paired.
    """

    grid: Grid
    bandings: tuple[Banding, ...]
    queries: int
    max_probes: int
    reach: int = 0
    scope: tuple[str, ...] = ()

    @classmethod
    def of(cls, banding: Banding, queries: int = 0) -> VoteRule:
        """Build the rule for the given number of queries, all using the same banding."""
        return cls(banding.grid, (banding,), queries, queries * len(banding.bands))

    @classmethod
    def for_batch(
        cls, queries: DataFrame, grid: Grid, reach: int = 0, scope: tuple[str, ...] = ()
    ) -> VoteRule:
        """Build the rule for materialized queries. Those whose ``min_votes`` exceeds the grid count get no bands."""
        query_counts = dict(
            queries.groupBy(F.least("min_votes", F.lit(grid.count + 1)))
            .count()
            .collect()
        )
        bandings = {
            (
                Banding(grid, min_votes)
                if reach
                else Banding.cheapest(grid, min_votes, count)
            ): count
            for min_votes, count in sorted(query_counts.items())
            if min_votes <= grid.count
        }
        total_bands = sum(
            count * len(banding.bands) for banding, count in bandings.items()
        )
        max_probes = total_bands * (2**MAX_PROBED_COORDINATES if reach else 1)
        return cls(
            grid, tuple(bandings), sum(query_counts.values()), max_probes, reach, scope
        )

    @property
    def has_few_probes(self) -> bool:
        """Whether the batch's ``query_buckets`` are small enough to broadcast."""
        return is_broadcastable(self.max_probes)

    def series_buckets(self, series: DataFrame) -> DataFrame:
        """Return one row per series and band, with ``bucket`` as the join key."""
        key_positions = sorted(
            {self._keyed(band) for banding in self.bandings for band in banding.bands}
        )
        cell = F.transform(
            "positions", lambda pos: self._coarse(F.get("signature", pos))
        )
        banded = series.withColumn(
            "positions", F.explode(_literal(key_positions, "array<array<int>>"))
        )
        return banded.select(
            *series.columns, F.xxhash64("positions", cell, *self.scope).alias("bucket")
        )

    def query_buckets(self, queries: DataFrame) -> DataFrame:
        """Return one row per query and ``bucket`` to probe, with the band's ``last_part``."""
        bands = [
            {
                "needed": banding.min_votes,
                "positions": self._keyed(band),
                "last_part": last_part,
            }
            for banding in self.bandings
            for band, last_part in banding.bands.items()
        ]
        banded = queries.select(
            "*",
            F.inline(
                _literal(
                    bands,
                    "array<struct<needed: int, positions: array<int>, last_part: int>>",
                )
            ),
        ).where(F.col("needed") == F.col("min_votes"))

        def extend_cells(cells: Column, pos: Column) -> Column:
            coordinate = F.get("signature", pos)
            neighbors = F.sequence(
                self._coarse(coordinate - self.reach),
                self._coarse(coordinate + self.reach),
            )
            return F.flatten(
                F.transform(
                    cells,
                    lambda cell: F.transform(
                        neighbors, lambda c: F.array_append(cell, c)
                    ),
                )
            )

        cells = F.aggregate(
            "positions", _literal([[]], "array<array<bigint>>"), extend_cells
        )
        buckets = F.transform(
            cells, lambda cell: F.xxhash64("positions", cell, *self.scope)
        )
        return banded.select(
            *queries.columns, "last_part", F.explode(buckets).alias("bucket")
        )

    def in_first_band(self) -> Column:
        """Return whether a row's ``bucket`` equals its signature's bucket in the first band."""
        first_band = next(
            (band for banding in self.bandings for band in banding.bands), ()
        )
        positions = _literal(list(self._keyed(first_band)), "array<int>")
        cell = F.transform(positions, lambda pos: self._coarse(F.get("signature", pos)))
        return F.col("bucket") == F.xxhash64(positions, cell, *self.scope)

    def with_enough_votes(self, series: DataFrame, probes: DataFrame) -> DataFrame:
        """Filter ``series_buckets`` to candidates of a query in the same bucket. ``probes`` must be broadcastable."""

        def build_match_condition(pos: int) -> str:
            series_coord = f"get(signature, {pos})"
            query_coord = f"get(asked, {pos})"
            return (
                f"abs({series_coord} - {query_coord}) <= {self.reach:d}"
                if self.reach
                else f"{series_coord} = {query_coord}"
            )

        grid_conditions = [
            " AND ".join(map(build_match_condition, self.grid.positions(grid_id)))
            for grid_id in range(self.grid.count)
        ]
        aliased_probes = probes.selectExpr(
            "bucket AS probed", "signature AS asked", "min_votes"
        )
        return series.join(
            F.broadcast(aliased_probes),
            F.expr(f"bucket = probed AND {count_true(grid_conditions)} >= min_votes"),
            "semi",
        )

    def tally_all(
        self, queries: Block, series: Block, pair_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate mask and vote counts of all pairs, comparing each pair once regardless of bands."""
        votes = self.grid.agreement(
            queries["signature"], series["signature"], self.reach
        ).sum(axis=0, dtype=np.int16)
        for col_name in self.scope:
            pair_mask = pair_mask & (queries[col_name][:, None] == series[col_name])
        return pair_mask & (votes >= queries["min_votes"][:, None]), votes

    def tally(
        self, queries: Block, series: Block, pair_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mask of a tile's candidate pairs assigned to this band, and the vote counts of all pairs."""
        agreement = self.grid.agreement(
            queries["signature"], series["signature"], self.reach
        )
        votes = agreement.sum(axis=0, dtype=np.int16)
        candidates = pair_mask & (votes >= queries["min_votes"][:, None])
        for banding in self.bandings:
            rows = (
                slice(None)
                if len(self.bandings) == 1
                else queries["min_votes"] == banding.min_votes
            )
            candidates[rows] &= (
                banding.owning_part(agreement[:, rows])
                == queries["last_part"][rows, None]
            )
        return candidates, votes

    def _keyed(self, band: tuple[int, ...]) -> tuple[int, ...]:
        """Return the band positions used in the join key.

        With a nonzero ``reach``, each one can double a query's buckets, so the key is truncated and the
        remaining positions are checked in the tile.
        """
        return band[:MAX_PROBED_COORDINATES] if self.reach else band

    def _coarse(self, coordinate: Column) -> Column:
        return F.floor(coordinate / (2 * self.reach + 1))


def count_true(conditions: list[str]) -> str:
    """Build SQL that counts the true conditions. Bitmasks avoid ANSI mode's overflow check on every addition."""
    chunks = (conditions[start : start + 63] for start in range(0, len(conditions), 63))
    masks = (
        " | ".join(
            f"if({condition}, {1 << bit}L, 0L)" for bit, condition in enumerate(chunk)
        )
        for chunk in chunks
    )
    return " + ".join(f"bit_count({mask})" for mask in masks)


def _literal(value: list, ddl: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), ddl)
