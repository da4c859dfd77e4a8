"""Finding a batch's candidates by their signatures, and bringing their points to its queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.blocks import Block, PairwiseDistances
from shapegrid.functions.grid import Grid
from shapegrid.operators.bands import VoteRule
from shapegrid.operators.exact_search import as_queries, is_small_batch, broadcast_scan
from shapegrid.operators.locating import fetch_points
from shapegrid.operators.ranking import rankable_copies, top_matches
from shapegrid.operators.tiles import TILE_ROWS, Kernel, tile
from shapegrid.operators.votes import owning_buckets
from shapegrid.runtime import materialize

PAIR_SCHEMA = "query_id bigint, series_id bigint, votes int, distance double"
# What a member needs only to find its points.
LOCATOR_COLUMNS = ("content_key", "file_key")

# Takes queries, series, which pairs are candidates and the votes of all pairs. Returns the output columns.
Reducer = Callable[[Block, Block, np.ndarray, np.ndarray], tuple]
# Takes a batch and its rule. Returns members among which are all the batch's candidates.
CandidateSelector = Callable[[DataFrame, VoteRule], DataFrame]


@dataclass(frozen=True)
class MatchConstraints:
    """Which queries and series may match, apart from their number of votes.

    Coordinates that differ by up to ``reach`` still agree. Only rows equal in the ``scope`` columns
    meet. ``admit`` tells which pairs of a tile are allowed, from their ids and the ``carry`` columns.
    ``rankable`` drops the copies of a series that no query could rank under that rule. With ``one_way``,
    the queries are the series themselves, so they need bring no points, and two different ones meet in only
    one direction.
    """

    reach: int = 0
    scope: tuple[str, ...] = ()
    admit: Callable[[Block, Block], np.ndarray] | None = None
    carry: tuple[str, ...] = ()
    rankable: Callable[..., DataFrame] = rankable_copies
    one_way: bool = False

    def __post_init__(self) -> None:
        if self.one_way and self.reach:
            raise ValueError(
                "series that are their own queries meet only in their own cells, without a reach"
            )

    @property
    def columns(self) -> tuple[str, ...]:
        return *self.scope, *self.carry


DEFAULT_MATCH_CONSTRAINTS = MatchConstraints()


@dataclass(frozen=True)
class Candidates:
    """The ``total`` candidates of a batch. ``series`` has their ids and points, which are null for the ``lacking``.

    ``reduce`` takes a ``Reducer``, its output schema, and optionally a table with further columns for each query.
    Where any candidates will do, ``first_band`` lets a large batch leave out those that belong to the other bands.
    """

    series: DataFrame
    total: int
    lacking: int
    reduce: Callable[..., DataFrame]

    def without_points(self) -> DataFrame:
        """The ids that cannot be measured, because their series has changed or left since it was indexed."""
        return self.series.where(F.col("points").isNull()).select("series_id")

    def nearest(self, largest_k: int, first_band: bool = False) -> DataFrame:
        """Each query's ``k`` nearest, with ``votes``, ``distance``, ``correlation`` and ``rank``."""

        def best(
            asked: Block, stored: Block, candidates: np.ndarray, votes: np.ndarray
        ) -> tuple:
            distances = PairwiseDistances(asked, stored)
            rows, cols, distance = distances.nearest(
                asked["k"], stored["series_id"], candidates
            )
            ids = asked["query_id"][rows], stored["series_id"][cols]
            return (
                *ids,
                votes[rows, cols],
                distance,
                distances.correlations(rows, cols),
                asked["k"][rows],
            )

        pairs = self.reduce(
            best, f"{PAIR_SCHEMA}, correlation double, k int", first_band=first_band
        )
        return (
            top_matches(pairs, largest_k).where(F.col("rank") <= F.col("k")).drop("k")
        )


def generate_candidates(
    requests: DataFrame,
    shortlist: CandidateSelector,
    collection: DataFrame,
    grid: Grid,
    pairing: MatchConstraints,
    copies: int | None,
    tile_rows: int = TILE_ROWS,
) -> Candidates:
    """The candidates of materialised requests, with no more than so many ``copies`` of one series.

    A small batch is broadcast to its candidates, and a large one meets them in tiles. The tiles are laid out on
    signatures alone, and a series goes only to those of the buckets in which it has a pair to measure.
    """
    admit, one_way = pairing.admit, pairing.one_way
    own_points = [] if one_way else ["points"]
    requests = requests.select(
        "query_id", "signature", *own_points, "min_votes", "k", *pairing.columns
    )
    rule = VoteRule.for_batch(requests, grid, pairing.reach, pairing.scope)
    members = shortlist(requests, rule)
    locators = [name for name in LOCATOR_COLUMNS if name in members.columns]
    compared = ["signature", *pairing.columns]
    members = members.select("series_id", *locators, *compared)
    probes = rule.query_buckets(requests.drop("points"))
    is_broadcast = rule.has_few_probes and is_small_batch(rule.queries)

    def tally(
        asked: Block, stored: Block, together: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        allowed = together & admit(asked, stored) if admit else together
        if one_way:
            # Tiles have chosen each pair's direction already.
            is_kept = np.less if is_broadcast else np.not_equal
            allowed = allowed & is_kept(asked["query_id"][:, None], stored["series_id"])
        return (
            rule.tally_all(asked, stored, allowed)
            if is_broadcast
            else rule.tally(asked, stored, allowed)
        )

    def rankable(series: DataFrame, *sameness: str) -> DataFrame:
        return (
            pairing.rankable(series, copies, *sameness, "content_key")
            if copies
            else series
        )

    if is_broadcast:
        found = rule.with_enough_votes(rule.series_buckets(members), probes)
        wanted = materialize(rankable(found, "bucket")).drop("bucket")
    elif one_way:
        needed = min((banding.min_votes for banding in rule.bandings), default=0)
        found = _filter_confirmed_members(
            members.withColumn("min_votes", F.lit(needed)), None, rule, tally, tile_rows
        )
        tiling = tile(None, materialize(found), tile_rows)
        wanted = _group_tiles_by_series(tiling.series, locators)
    else:
        probes = materialize(probes)
        if copies and rule.has_few_probes:
            # This join stops at a series' first hit, so a crowd of copies is thinned before its pairs are gone through.
            hits = rule.with_enough_votes(rule.series_buckets(members), probes)
            members = materialize(hits.drop("bucket").distinct())
        found = _filter_confirmed_members(
            rankable(members, *pairing.scope), probes, rule, tally, tile_rows
        )
        tiling = tile(probes, materialize(found), tile_rows)
        wanted = _group_tiles_by_series(tiling.series, locators)
    fetched = fetch_points(collection, wanted)

    def reduce(
        reducer: Reducer,
        schema: str,
        per_query: DataFrame | None = None,
        first_band: bool = False,
    ) -> DataFrame:
        asking = requests if per_query is None else requests.join(per_query, "query_id")

        def measure(asked: Block, stored: Block, together: np.ndarray) -> tuple:
            candidates, votes = tally(asked, stored, together)
            return reducer(asked, stored, candidates, votes) if candidates.any() else ()

        present = fetched.series.where(F.col("points").isNotNull())
        if is_broadcast:
            if one_way:
                asking = asking.join(
                    as_queries(present).select("query_id", "points"), "query_id"
                )
            return broadcast_scan(asking, present, measure, schema)
        is_needed = rule.in_first_band() if first_band else F.lit(True)
        series = present.select("series_id", "points", F.inline("places")).where(
            is_needed
        )
        if one_way:
            return replace(tiling, series=series).apply(measure, schema)
        request_key = ["query_id", *pairing.scope]
        visits = tiling.queries.where(is_needed).select(
            *request_key, "tile", "bucket", "last_part"
        )
        return replace(
            tiling, queries=visits.join(asking, request_key), series=series
        ).apply(measure, schema)

    return Candidates(*fetched, reduce)


def _filter_confirmed_members(
    members: DataFrame,
    probes: DataFrame | None,
    rule: VoteRule,
    tally: Kernel,
    tile_rows: int,
) -> DataFrame:
    """The members in each ``bucket`` to which one of their pairs belongs, and not in those that they merely share.

    Many probes take a pass over the signatures in tiles, which saves shuffling the points of all the others.
    Without ``probes``, the members are their own queries, and both series of a pair are kept.
    """
    is_self_join = probes is None
    if not is_self_join and rule.has_few_probes and not rule.reach:
        return owning_buckets(members, probes, rule)

    def confirm(asked: Block, stored: Block, together: np.ndarray) -> tuple:
        pairs = tally(asked, stored, together)[0]
        paired = [stored.take(pairs.any(axis=0))]
        if is_self_join:
            paired.append(asked.take(pairs.any(axis=1)))
        return tuple(
            np.concatenate([side[name] for side in paired])
            for name in ("bucket", "series_id")
        )

    members = materialize(members)
    in_buckets = rule.query_buckets if is_self_join else rule.series_buckets
    tiling = tile(
        probes,
        in_buckets(members.drop(*LOCATOR_COLUMNS)),
        tile_rows,
        min_series=2 if is_self_join else 1,
    )
    confirmed = tiling.apply(confirm, "bucket bigint, series_id bigint")
    buckets = confirmed.groupBy("series_id").agg(
        F.collect_set("bucket").alias("buckets")
    )
    found = in_buckets(members.join(buckets, "series_id"))
    return found.where(F.array_contains("buckets", F.col("bucket"))).drop("buckets")


def _group_tiles_by_series(tiled: DataFrame, locators: list[str]) -> DataFrame:
    """One materialised row per series, so that it is fetched once, with its ``places`` in the tiles."""
    place = F.struct(*tiled.drop("series_id", *locators).columns)
    return materialize(
        tiled.groupBy("series_id", *locators).agg(F.collect_list(place).alias("places"))
    )
