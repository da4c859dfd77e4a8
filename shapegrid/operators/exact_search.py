"""Exact distance search, with no index and no false negatives.

A small query batch is broadcast, and the collection is scanned without a shuffle. For a large
batch, the collection is partitioned into regions of shape space, and each query is compared only with
the regions within its radius. A nearest-neighbour query first derives that radius from its home
region. Both strategies return the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.arrays import arrow_schema, create_local_df, to_batch
from shapegrid.functions.blocks import (
    Block,
    PairwiseDistances,
    Embedding,
    ScoredPairs,
    nonzero_indices,
)
from shapegrid.functions.nearest import (
    PairIndices,
    prune_to_top_k,
    find_nearest_candidates,
    prefilter_pairs,
)
from shapegrid.functions.points import content_key
from shapegrid.functions.shapes import znormalize
from shapegrid.operators.partitioning import PartitionedSeries
from shapegrid.operators.ranking import (
    DEFAULT_K,
    rankable_copies,
    split_excess_duplicates,
    top_matches,
)
from shapegrid.operators.tiles import SMALL_TILE_ROWS, Kernel
from shapegrid.runtime import materialize

# Comparing a series with this many queries costs about as much as shuffling it once.
MAX_SCAN_QUERIES = 2048

PAIR_SCHEMA = "query_id bigint, series_id bigint, distance double"
LISTS_SCHEMA = "ids array<bigint>, distances array<double>"


def as_queries(series: DataFrame) -> DataFrame:
    return series.withColumnRenamed("series_id", "query_id")


def is_small_batch(count: int) -> bool:
    """Return whether ``count`` queries are few enough to broadcast with their points."""
    return count <= MAX_SCAN_QUERIES


def can_broadcast_queries(queries: DataFrame) -> bool:
    """Return whether the materialised queries are few enough to broadcast."""
    return is_small_batch(queries.count())


def broadcast_scan(
    queries: DataFrame,
    series: DataFrame,
    kernel: Kernel,
    schema: str,
    embed: Embedding = znormalize,
    unfold: Callable[[Block], Iterable[Block]] | None = None,
) -> DataFrame:
    """Broadcast a small batch of queries and run ``kernel`` on each block of the series.

    ``unfold`` expands an input block into the blocks to compare, for inputs where one row represents many series.
    """
    spark = queries.sparkSession
    query_table = queries.toArrow()
    output_schema = arrow_schema(schema)
    if not query_table.num_rows:
        return create_local_df(spark, schema, [])
    broadcast_queries = spark.sparkContext.broadcast(query_table)

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        query_block = Block.of(broadcast_queries.value, embed)
        series_blocks = Block.each_of(batches, embed)
        for series_block in (
            chain.from_iterable(map(unfold, series_blocks)) if unfold else series_blocks
        ):
            for query_chunk in query_block.slabs_against(series_block):
                if columns := kernel(
                    query_chunk,
                    series_block,
                    np.ones((len(query_chunk), len(series_block)), bool),
                ):
                    yield to_batch(columns, output_schema)

    return series.mapInArrow(compare_partition, schema)


def closest_pairs(
    asked: Block, stored: Block, allowed: np.ndarray, k: int, others_only: bool
) -> ScoredPairs:
    """Return each query's ``k`` nearest allowed series within its ``radius``. ``others_only`` excludes self-matches."""
    if others_only:
        allowed = allowed & (asked["query_id"][:, None] != stored["series_id"])
    return PairwiseDistances(asked, stored).nearest(
        k, stored["series_id"], allowed, asked["radius"]
    )


class ExactSearch:
    """Exact search over valid ``(series_id, points)`` rows, for queries with ``(query_id, points)``.

    Distance is the rounded Euclidean distance between the vectors produced by ``embed``. With
    ``others_only``, the queries are stored series and self-matches are excluded. ``carry`` lists
    extra series columns to pass through to the kernel.
    """

    def __init__(
        self,
        series: DataFrame,
        embed: Embedding = znormalize,
        others_only: bool = False,
        carry: tuple[str, ...] = (),
    ):
        self._series = series.select("series_id", "points", *carry)
        self._embed = embed
        self._others_only = others_only
        self._rankable: dict[int, PartitionedSeries] = {}

    def compare(self, queries: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
        """Run ``kernel`` so that it receives each pair within the query's ``radius`` exactly once."""
        queries = materialize(queries)
        if can_broadcast_queries(queries):
            return broadcast_scan(queries, self._series, kernel, schema, self._embed)
        min_radius = queries.agg(F.min("radius")).first()[0]
        partitioned = PartitionedSeries.of(
            materialize(self._series), min_radius, self._embed
        )
        return partitioned.compare(queries, kernel, schema, tile_rows=SMALL_TILE_ROWS)

    def within(self, queries: DataFrame) -> DataFrame:
        """Return every pair whose ``distance`` is at most the query's ``radius``."""

        def find_pairs_in_radius(
            asked: Block, stored: Block, allowed: np.ndarray
        ) -> tuple:
            distances = PairwiseDistances(asked, stored)
            rows, cols = nonzero_indices(distances.within(asked["radius"], allowed))
            return (
                asked["query_id"][rows],
                stored["series_id"][cols],
                distances.rounded(rows, cols),
            )

        return self.compare(
            queries.select("query_id", "points", "radius"),
            find_pairs_in_radius,
            PAIR_SCHEMA,
        )

    def nearest_within(
        self, queries: DataFrame, k: int = DEFAULT_K, near_enough: float = 0.0
    ) -> DataFrame:
        """Return each query's ``k`` nearest series within its ``radius``, with ``distance`` and ``rank``.

        If at least ``k`` series are closer to a query than ``near_enough``, any ``k`` of them may be returned.
        """
        queries = materialize(queries.select("query_id", "points", "radius"))
        if can_broadcast_queries(queries):
            return self._scan_nearest(queries, k)
        pending_queries = queries.withColumn("home_searched", F.lit(False))
        return top_matches(
            self._search_regions(pending_queries, k, 1.0, near_enough), k
        )

    def nearest(self, queries: DataFrame, k: int = DEFAULT_K) -> DataFrame:
        """Return each query's ``k`` nearest series, with ``distance`` and ``rank``."""
        queries = materialize(
            queries.select("query_id", "points", F.lit(math.inf).alias("radius"))
        )
        if can_broadcast_queries(queries):
            return self._scan_nearest(queries, k)
        home_matches, bounded_queries = self.search_home(queries, k)
        return top_matches(
            home_matches.unionByName(self.search_elsewhere(bounded_queries, k)), k
        )

    def search_home(self, queries: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
        """Return the nearest home-region matches, and the queries with a ``radius`` bounding their true top ``k``."""
        queries = queries.select("query_id", "points")
        partitioned = self._partitioned_for(k)
        unbounded_queries = queries.withColumn("radius", F.lit(math.inf))
        pairs = partitioned.compare_at_home(
            unbounded_queries, self._closest(k), PAIR_SCHEMA
        )
        home_matches = materialize(top_matches(pairs, k))
        kth_distances = home_matches.where(F.col("rank") == k).select(
            "query_id", F.col("distance").alias("radius")
        )
        bounded_queries = queries.join(kth_distances, "query_id", "left").fillna(
            {"radius": math.inf}
        )
        return home_matches.drop("rank"), bounded_queries.withColumn(
            "home_searched", F.lit(True)
        )

    def search_own_homes(self, k: int) -> tuple[DataFrame, DataFrame]:
        """Self-join variant of ``search_home`` for materialised series, which shuffles their points only once.

        Excess duplicates, and series in a region too large for one task, are only assigned a ``radius`` here. Their
        ``home_searched`` flag is false, so ``search_elsewhere`` finds all their neighbours.
        """
        _check_result_count(k)
        embed = self._embed
        others_only = self._others_only

        def find_local_neighbours(stored: Block) -> list[pa.Array]:
            infinite_radii = np.full(len(stored), math.inf)
            query_block = Block(
                {
                    "query_id": stored["series_id"],
                    "points": stored["points"],
                    "radius": infinite_radii,
                },
                embed,
            )
            chunk_results = []
            for query_chunk in query_block.slabs_against(stored):
                pair_mask = np.ones((len(query_chunk), len(stored)), bool)
                rows, cols, distance = closest_pairs(
                    query_chunk, stored, pair_mask, k, others_only
                )
                chunk_results.append(
                    (
                        np.bincount(rows, minlength=len(query_chunk)),
                        stored["series_id"][cols],
                        distance,
                    )
                )
            counts, *columns = map(np.concatenate, zip(*chunk_results, strict=True))
            return [
                pa.ListArray.from_arrays(np.append(0, counts.cumsum()), values)
                for values in columns
            ]

        rankable, duplicates = split_excess_duplicates(
            self._series.select("series_id", "points"), k + others_only, content_key()
        )
        partitioned = PartitionedSeries.of(rankable, None, embed).gathered(
            find_local_neighbours, LISTS_SCHEMA
        )
        series = partitioned.series
        neighbour_lists = as_queries(partitioned.series)
        self._rankable[k] = replace(
            partitioned, series=series.select("series_id", "points", "region", "bucket")
        )
        home_matches = neighbour_lists.where("whole").select(
            "query_id", F.inline(F.arrays_zip("ids", "distances"))
        )
        radius = F.coalesce(F.get("distances", k - 1), F.lit(math.inf))
        bounded_queries = neighbour_lists.select(
            "query_id",
            "points",
            radius.alias("radius"),
            F.col("whole").alias("home_searched"),
        )
        duplicate_queries = duplicates.select(
            "series_id", "points", F.lit(0.0), F.lit(False)
        )
        return home_matches.toDF(
            "query_id", "series_id", "distance"
        ), bounded_queries.unionAll(duplicate_queries)

    def search_elsewhere(
        self, queries: DataFrame, k: int, reach: float = 1.0
    ) -> DataFrame:
        """Return a superset of each query's ``k`` nearest pairs within its ``radius``, from regions not yet searched.

        If ``reach`` is below 1, only regions that begin within that fraction of a finite radius are searched.
        """
        return self._search_regions(queries, k, reach)

    def _search_regions(
        self, queries: DataFrame, k: int, reach: float, near_enough: float = 0.0
    ) -> DataFrame:
        top_k_kernel = self._closest(k)
        partitioned = self._partitioned_for(k)
        others_only = self._others_only
        if (regions := partitioned.regions) is None:
            return partitioned.compare_at_home(
                queries.where("NOT home_searched"), top_k_kernel, PAIR_SCHEMA
            )

        def search_partition(
            asked: Block, series_blocks: Iterator[Block]
        ) -> Iterator[tuple]:
            coordinates = np.ascontiguousarray(asked["place"].T)
            k_per_query = np.full(len(asked), k)
            max_distance = asked["radius"].astype(np.float64)
            probe_radius = max_distance * np.where(max_distance < math.inf, reach, 1)
            early_stop_distance = np.minimum(max_distance, near_enough)

            def generate_candidate_pairs(stored: Block) -> Iterator[PairIndices]:
                region = stored["region"][0]
                query_rows = regions.visitors(
                    coordinates,
                    np.where(
                        max_distance < early_stop_distance,
                        -1,
                        np.minimum(probe_radius, max_distance),
                    ),
                    region,
                )
                query_rows = query_rows[
                    (asked["home"][query_rows] != region)
                    | ~asked["home_searched"][query_rows]
                ]
                for rows, cols in prefilter_pairs(
                    asked, stored, query_rows, max_distance
                ):
                    allowed = (
                        asked["query_id"][rows] != stored["series_id"][cols]
                        if others_only
                        else slice(None)
                    )
                    yield rows[allowed], cols[allowed]

            matches = (
                (rows, stored["series_id"][cols], distance)
                for stored in series_blocks
                for rows, cols, distance in find_nearest_candidates(
                    asked,
                    stored,
                    generate_candidate_pairs(stored),
                    k_per_query,
                    max_distance,
                )
            )
            for rows, ids, distance in prune_to_top_k(
                matches, k_per_query, max_distance
            ):
                yield asked["query_id"][rows], ids, distance

        return partitioned.cross(queries, search_partition, PAIR_SCHEMA, outlined=True)

    def _partitioned_for(self, k: int) -> PartitionedSeries:
        """Return the partitioned collection, without duplicates that cannot rank in any query's top ``k``."""
        if k not in self._rankable:
            keyed = self._series.select(
                "series_id", "points", content_key().alias("content_key")
            )
            rankable = rankable_copies(
                keyed, k + self._others_only, "content_key"
            ).drop("content_key")
            self._rankable[k] = PartitionedSeries.of(
                materialize(rankable), None, self._embed
            )
        return self._rankable[k]

    def _closest(self, k: int) -> Kernel:
        _check_result_count(k)
        others_only = self._others_only

        def select_top_k(asked: Block, stored: Block, allowed: np.ndarray) -> tuple:
            rows, cols, distance = closest_pairs(asked, stored, allowed, k, others_only)
            return asked["query_id"][rows], stored["series_id"][cols], distance

        return select_top_k

    def _scan_nearest(self, queries: DataFrame, k: int) -> DataFrame:
        series = (
            self._rankable[k].series if k in self._rankable else self._series
        ).select("series_id", "points")
        return top_matches(
            broadcast_scan(queries, series, self._closest(k), PAIR_SCHEMA, self._embed),
            k,
        )


def _check_result_count(k: int) -> None:
    if k < 1:
        raise ValueError(f"the number of results must be at least 1, not {k}")
