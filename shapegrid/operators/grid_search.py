"""Approximate search: find candidates by their votes, then measure them by their points."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shapegrid.functions.arrays import matrix_udf
from shapegrid.functions.blocks import Block, PairwiseDistances, nonzero_indices
from shapegrid.functions.grid import DEFAULT_THRESHOLD, Grid, coarsen_signature
from shapegrid.functions.shapes import znormalize
from shapegrid.functions.warping import top_k_by_dtw, dtw_distances
from shapegrid.operators.bands import VoteRule
from shapegrid.operators.candidates import (
    DEFAULT_MATCH_CONSTRAINTS,
    PAIR_SCHEMA,
    Candidates,
    MatchConstraints,
    CandidateSelector,
    generate_candidates,
)
from shapegrid.operators.crossing import pack_series
from shapegrid.operators.exact_search import can_broadcast_queries, is_small_batch
from shapegrid.operators.joins import is_broadcastable, join_dimension
from shapegrid.operators.loose_search import count_candidates, nearest_candidates
from shapegrid.operators.ranking import DEFAULT_K, rankable_over_time, top_matches
from shapegrid.operators.tiles import SMALL_TILE_ROWS, TILE_ROWS
from shapegrid.runtime import (
    materialize,
    materialize_all,
    materialize_as_table,
    materialize_with_counts,
)

MATCH_COLUMNS = ["query_id", "series_id", "distance", "rank"]
# A large batch shuffles the points once per band. With more bands than this, it is ranked without them.
MAX_TILED_BANDS = 8


@dataclass(frozen=True)
class GridSearch:
    """Searches of one encoded collection.

    ``members`` has a row per series with its ``signature`` and ``content_key``. A stored index also
    has a ``shortlist``, which spares reading them all. ``collection`` holds the raw rows, which are read only
    for candidates. Every method takes usable queries with their ``signature`` and ``points``.
    """

    members: DataFrame
    collection: DataFrame
    grid: Grid
    shortlist: CandidateSelector | None = None

    def candidates(
        self, queries: DataFrame, threshold: float, k: int, reach: int = 0
    ) -> Candidates:
        """What it takes to rank the ``k`` nearest of each materialised query."""
        return self._gather(
            self._asking(queries, threshold, k), MatchConstraints(reach), k
        )

    def nearest(
        self,
        queries: DataFrame,
        threshold: float = DEFAULT_THRESHOLD,
        k: int = DEFAULT_K,
        reach: int = 0,
    ) -> DataFrame:
        """Each query's ``k`` nearest candidates, with ``votes``, ``distance``, ``correlation`` and ``rank``.

        A ``reach`` of 1 also counts the cells next to the query's, which raises recall.
        """
        return self._nearest(self._asking(materialize(queries), threshold, k), k, reach)

    def nearest_per_request(
        self,
        queries: DataFrame,
        threshold: float = DEFAULT_THRESHOLD,
        k: int = DEFAULT_K,
    ) -> DataFrame:
        """Like ``nearest``, but a query's own ``threshold`` and ``top_k`` apply where they are not null."""
        own_votes = F.floor(F.col("threshold") * self.grid.count).cast("int") + 1
        min_votes = F.greatest(
            F.coalesce(own_votes, F.lit(self.grid.min_votes(threshold))), F.lit(1)
        )
        options = {"min_votes": min_votes, "k": F.coalesce("top_k", F.lit(k))}
        requests = materialize(queries.withColumns(options).where(F.col("k") > 0))
        largest_k = requests.agg(F.max("k")).first()[0] or 1
        return self._nearest(requests, largest_k)

    def nearest_in_scope(
        self,
        queries: DataFrame,
        threshold: float = DEFAULT_THRESHOLD,
        k: int = DEFAULT_K,
    ) -> DataFrame:
        """Like ``nearest``, among series recorded by ``submitted_at`` in the query's ``dataset``, if it names one."""

        def already_recorded(asked: Block, stored: Block) -> np.ndarray:
            return stored["time"] <= asked["time"][:, None]

        own_dataset = F.xxhash64("dataset")
        any_dataset = F.xxhash64(F.lit(None))
        timed = queries.where(F.col("submitted_at").isNotNull()).withColumns(
            {"scope": own_dataset, "time": F.unix_micros("submitted_at")}
        )

        def in_their_scopes(requests: DataFrame, rule: VoteRule) -> DataFrame:
            members = self._near(requests, rule).where(F.col("recorded_at").isNotNull())
            scoped = members.withColumn(
                "scope", F.explode(F.array_distinct(F.array(own_dataset, any_dataset)))
            )
            return scoped.withColumn("time", F.unix_micros("recorded_at"))

        pairing = MatchConstraints(
            scope=("scope",),
            admit=already_recorded,
            carry=("time",),
            rankable=rankable_over_time,
        )
        requests = materialize(self._asking(timed, threshold, k))
        return (
            replace(self, shortlist=in_their_scopes)
            ._gather(requests, pairing, k)
            .nearest(k)
        )

    def nearest_widening(
        self,
        queries: DataFrame,
        factors: Sequence[int] = (1, 2, 4, 8),
        threshold: float = DEFAULT_THRESHOLD,
        k: int = DEFAULT_K,
    ) -> DataFrame:
        """Like ``nearest``, with cells widened by the first of ``factors`` that gives ``k`` candidates.

        A query that never has enough uses the widest. The factors are chosen on signatures alone,
        so the points are fetched once. The result has each query's ``cell_width``.
        """
        queries, members = materialize_all(queries, self.members)
        requests = self._asking(queries, threshold, k)
        signatures = pack_series(members.select("signature"))
        chosen = queries.select("query_id", F.lit(min(factors)).alias("factor"))
        for factor, wider in pairwise(sorted(factors)):
            is_tried = F.col("factor") == factor
            counts = count_candidates(
                requests.join(chosen.where(is_tried), "query_id"), signatures, self.grid
            )
            next_factor = F.when(
                is_tried & (F.coalesce("found", F.lit(0)) < k), wider
            ).otherwise(F.col("factor"))
            counted = chosen.join(counts, "query_id", "left")
            chosen = materialize_as_table(
                counted.select("query_id", next_factor.alias("factor"))
            )

        requests = materialize(requests.join(chosen, "query_id"))
        if can_broadcast_queries(requests):
            wider_cells = {
                "signature": coarsen_signature(F.col("signature"), F.col("factor"))
            }
            at_each = members.withColumn(
                "factor", F.explode(F.lit(list(factors)).cast("array<int>"))
            )
            widest_grid = replace(
                self.grid, cell_width=self.grid.cell_width * max(factors)
            )
            search = GridSearch(
                at_each.withColumns(wider_cells), self.collection, widest_grid
            )
            matches = search._gather(
                requests.withColumns(wider_cells),
                MatchConstraints(scope=("factor",)),
                k,
            ).nearest(k)
        else:
            matches = nearest_candidates(
                requests, members, self.collection, self.grid, k
            )
        widths = chosen.select(
            "query_id", (F.col("factor") * self.grid.cell_width).alias("cell_width")
        )
        return matches.join(widths, "query_id")

    def nearest_warped(
        self,
        queries: DataFrame,
        threshold: float = 0.2,
        k: int = DEFAULT_K,
        max_shift: int = 8,
    ) -> DataFrame:
        """Each query's ``k`` best candidates by time-warped ``distance``, with their ``rank``.

        Its ``k`` nearest by plain distance are warped first. The worst of them is its limit in every tile. Any ``k``
        candidates give a safe limit, so one band is searched for them; a query that has fewer there goes without.
        """

        def warped(asked: np.ndarray, stored: np.ndarray) -> np.ndarray:
            return dtw_distances(znormalize(asked), znormalize(stored), max_shift)

        def best_warped(
            asked: Block, stored: Block, candidates: np.ndarray, votes: np.ndarray
        ) -> tuple:
            rows, cols, distance = top_k_by_dtw(
                asked, stored, candidates, k, max_shift, asked["limit"]
            )
            return (
                asked["query_id"][rows],
                stored["series_id"][cols],
                votes[rows, cols],
                distance,
            )

        requests = materialize(self._asking(queries, threshold, k))
        found = self._gather(requests, DEFAULT_MATCH_CONSTRAINTS, k, SMALL_TILE_ROWS)
        has_enough = F.count("*").over(Window.partitionBy("query_id")) == k
        nearest = found.nearest(k, first_band=True).select(
            "query_id", "series_id", has_enough.alias("has_enough")
        )
        nearest, count = materialize_with_counts(
            nearest.where("has_enough").drop("has_enough")
        )
        stored = found.series.select("series_id", F.col("points").alias("stored"))
        if is_broadcastable(count):
            stored = stored.join(F.broadcast(nearest), "series_id", "left_semi")
        pairs = join_dimension(nearest, stored, "series_id").join(
            requests.select("query_id", "points"), "query_id"
        )
        measured = pairs.select(
            "query_id", matrix_udf(warped, "double")("points", "stored").alias("warped")
        )
        worst = measured.groupBy("query_id").agg(F.max("warped").alias("limit"))
        limits = (
            requests.select("query_id")
            .join(worst, "query_id", "left")
            .fillna({"limit": np.inf})
        )
        return top_matches(found.reduce(best_warped, PAIR_SCHEMA, limits), k)

    def all_candidates(
        self,
        queries: DataFrame,
        threshold: float = DEFAULT_THRESHOLD,
        pairing: MatchConstraints = DEFAULT_MATCH_CONSTRAINTS,
    ) -> DataFrame:
        """Every candidate pair with its ``votes`` and ``distance``."""

        def measure(
            asked: Block, stored: Block, candidates: np.ndarray, votes: np.ndarray
        ) -> tuple:
            rows, cols = nonzero_indices(candidates)
            distance = PairwiseDistances(asked, stored).rounded(rows, cols)
            return (
                asked["query_id"][rows],
                stored["series_id"][cols],
                votes[rows, cols],
                distance,
            )

        requests = materialize(self._asking(queries, threshold))
        return self._gather(requests, pairing, None, SMALL_TILE_ROWS).reduce(
            measure, PAIR_SCHEMA
        )

    def _asking(self, queries: DataFrame, threshold: float, k: int = 1) -> DataFrame:
        if k < 1:
            raise ValueError(f"the number of results must be at least 1, not {k}")
        return queries.withColumns(
            {"min_votes": F.lit(self.grid.min_votes(threshold)), "k": F.lit(k)}
        )

    def _nearest(
        self, requests: DataFrame, largest_k: int, reach: int = 0
    ) -> DataFrame:
        rule = VoteRule.for_batch(requests, self.grid)
        bands = {band for banding in rule.bandings for band in banding.bands}
        if reach or is_small_batch(rule.queries) or len(bands) <= MAX_TILED_BANDS:
            return self._gather(requests, MatchConstraints(reach), largest_k).nearest(
                largest_k
            )
        members = self._near(requests, rule)
        requests = requests.withColumn("factor", F.lit(1))
        return nearest_candidates(
            requests, members, self.collection, self.grid, largest_k
        )

    def _gather(
        self,
        requests: DataFrame,
        pairing: MatchConstraints,
        copies: int | None,
        tile_rows: int = TILE_ROWS,
    ) -> Candidates:
        return generate_candidates(
            requests, self._near, self.collection, self.grid, pairing, copies, tile_rows
        )

    def _near(self, requests: DataFrame, rule: VoteRule) -> DataFrame:
        return self.shortlist(requests, rule) if self.shortlist else self.members
