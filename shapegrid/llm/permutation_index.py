"""Approximate nearest neighbour search by cosine similarity using a permutation index (Amato and Savino, 2008).

Each vector is represented by the ranked list of its nearest pivots, and is added to each of those pivots'
posting lists along with the pivot's rank. A query reads the posting lists of its own nearest pivots to
compute Spearman's footrule distance between the two rankings. The closest candidates by footrule are
reranked exactly, and the candidate set grows while the newest candidates still score close to the best.

The index is partitioned into regions by nearest pivot. Large regions are hash-partitioned into shards of
bounded size, each with its own posting lists. A query probes only the regions of its nearest pivots; the
number of probes is calibrated at build time. Queries are joined to shards in blocks, hot shards are salted
across several tasks, and each shard returns at most k matches per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from shapegrid.functions.arrays import (
    arrow_schema,
    create_local_df,
    matrix_udf,
    to_batch,
    to_numpy,
)
from shapegrid.llm.blocks import flatten_lists
from shapegrid.llm.pivots import Pivots, PivotRegions, rescale_rows
from shapegrid.operators.partitioning import sample_by_hash
from shapegrid.runtime import materialize
from shapegrid.sources.store import Store, publish

VECTORS_PER_SHARD = 8192
QUERIES_PER_BLOCK = 2048
BLOCKS_PER_TASK = 8
QUERIES_PER_ROUTING = 64
SAMPLE_PER_PIVOT = 4
MIN_RERANKED = 256

# The probe count is calibrated to cover this fraction of the true neighbours of a sample of vectors.
COVERAGE = 0.97
TRIAL_QUERIES = 256
TRIAL_NEIGHBOURS = 10

# Footrule order is unreliable for vectors whose cosines to a query differ by less than this fraction of the
# standard deviation of the query's cosines to the pivots.
MARGIN_SHARE = 0.4

SHARD_SCHEMA = (
    "region int, shard int, vec_ids array<bigint>, vectors array<double>,"
    " file_sizes array<int>, slots array<int>, positions array<smallint>"
)
PLACED_SCHEMA = "vec_id bigint, vector array<double>, region int"
QUERY_BLOCK_SCHEMA = "region int, block int, query_ids array<bigint>, queries array<double>, orders array<int>, margins array<double>"
MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double, region int"
RANKED_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


@dataclass(frozen=True)
class PermutationIndex:
    """A sharded permutation index.

    ``shards`` has one row per shard with its vectors and posting lists. Each query searches ``probes`` regions.
    """

    pivots: Pivots
    depth: int
    regions: PivotRegions
    shards: DataFrame
    probes: int

    @property
    def n_shards(self) -> int:
        return sum(_parts(self.regions.sizes, VECTORS_PER_SHARD))

    @classmethod
    def build(
        cls, embeddings: DataFrame, n_pivots: int = 1024, depth: int = 96
    ) -> PermutationIndex:
        """Index every valid ``(vec_id, embedding)`` row under its ``depth`` nearest pivots.

        Pivots are selected from a hash-based sample of ``SAMPLE_PER_PIVOT * n_pivots`` rows, and ``probes`` is
        calibrated by running an exact search for ``TRIAL_QUERIES`` of those rows.

        A row is dropped if its id is null, or if its vector is null, all zeros, or has a null or non-finite
        component. Rows are deduplicated by id, keeping the maximum vector. Mixed dimensions raise an error; see
        ``nearest_neighbours``. Empty input produces an index that returns no matches; extra columns are ignored.
        """
        valid_df, count, dim = _validate_dimensions(embeddings)
        sample_size = SAMPLE_PER_PIVOT * n_pivots
        oversampled_df = sample_by_hash(
            valid_df, ["vec_id"], 2 * sample_size / max(count, 1)
        )
        sample = (
            oversampled_df.orderBy(F.xxhash64("vec_id")).limit(sample_size).toArrow()
        )
        pivots = Pivots.choose(
            flatten_lists(sample["vector"]).reshape(-1, dim), n_pivots
        )
        depth, assigned_schema, schema = (
            min(depth, len(pivots)),
            arrow_schema(PLACED_SCHEMA),
            arrow_schema(SHARD_SCHEMA),
        )
        nearest_pivot_udf = matrix_udf(
            lambda vectors: pivots.nearest(vectors, 1)[:, 0], "int"
        )
        pivot_counts = (
            valid_df.select(nearest_pivot_udf("vector").alias("pivot"))
            .groupBy("pivot")
            .count()
        )
        regions = PivotRegions.pack(dict(pivot_counts.collect()), VECTORS_PER_SHARD)

        def assign_regions(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                region = regions.of(pivots.nearest(to_numpy(batch["vector"]), 1)[:, 0])
                yield to_batch([*batch.columns, region], assigned_schema)

        def build_shard(members: pa.Table) -> pa.Table:
            members = members.sort_by("vec_id")
            vectors = rescale_rows(to_numpy(members["vector"]))
            rankings = pivots.nearest(vectors, depth).ravel()
            slots, positions = np.divmod(np.argsort(rankings, kind="stable"), depth)
            return _pack_part(
                members,
                schema,
                vectors,
                np.bincount(rankings, minlength=len(pivots)),
                slots,
                positions,
            )

        shard_groups = _group_by_region_part(
            valid_df.mapInArrow(assign_regions, PLACED_SCHEMA),
            _parts(regions.sizes, VECTORS_PER_SHARD),
        )
        shards = materialize(shard_groups.applyInArrow(build_shard, SHARD_SCHEMA))
        return cls(pivots, depth, regions, shards, len(regions))._calibrated(
            sample[-TRIAL_QUERIES:]
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PermutationIndex:
        store = Store.open(spark, path)
        shards = store.read("shards")
        metadata = store.properties
        if "regions" not in metadata:
            raise ValueError(f"{path} was built by an earlier release; build it again")
        pivots = Pivots(
            flatten_lists(store.read("pivots").toArrow()["values"]).reshape(
                -1, metadata["dimensions"]
            )
        )
        return cls(
            pivots,
            metadata["depth"],
            PivotRegions(**metadata["regions"]),
            shards,
            metadata["probes"],
        )

    def save(self, path: str) -> None:
        """Publish the index as a new version under ``path``."""
        spark = self.shards.sparkSession
        pivots = self.pivots.rows
        tables = {
            "shards": self.shards,
            "pivots": create_local_df(
                spark, "values array<double>", [(pivots.ravel(),)]
            ),
        }
        metadata = {
            "depth": self.depth,
            "regions": asdict(self.regions),
            "dimensions": pivots.shape[1],
        }
        publish(spark, path, tables, probes=self.probes, **metadata)

    def search(
        self, queries: DataFrame, k: int = 5, rerank_share: float = 0.08
    ) -> DataFrame:
        """Return the top ``k`` matches for each ``(vec_id, embedding)`` row as ``(query_id, rank, vec_id, score)``.

        Each probed shard initially reranks ``rerank_share`` of its vectors, and at least ``MIN_RERANKED``. If a
        query hits a cluster of near-duplicates, reranking continues past the cluster, up to the whole shard. A
        ``rerank_share`` of 1 runs an exact search over all regions. ``score`` is the cosine similarity in double
        precision, and ties go to the smaller id. A query never matches its own id. Invalid queries (see ``build``)
        produce no rows, and queries whose dimension differs from the index's raise an error.
        """
        (valid_df, count, query_dim), index_dim = (
            _validate_dimensions(queries),
            self.pivots.rows.shape[1],
        )
        if not count or not len(self.pivots):
            return create_local_df(queries.sparkSession, RANKED_SCHEMA, [])
        if query_dim != index_dim:
            raise ValueError(
                f"the queries have {query_dim} components, but the index's vectors have {index_dim}"
            )
        return self._nearest(valid_df, k, rerank_share).drop("region")

    def recall(
        self, queries: DataFrame, k: int = 5, rerank_share: float = 0.08
    ) -> float:
        """Return the recall@k of ``search``, measured against a brute-force search."""
        approx_matches = self.search(queries, k, rerank_share).select(
            "query_id", "vec_id", F.lit(1.0).alias("found")
        )
        ground_truth = self.search(queries, k, 1.0).join(
            approx_matches, ["query_id", "vec_id"], "left"
        )
        return ground_truth.agg(
            F.coalesce(F.avg(F.coalesce("found", F.lit(0.0))), F.lit(1.0))
        ).first()[0]

    def _calibrated(self, sample: pa.Table) -> PermutationIndex:
        """Return the index with the fewest ``probes`` that cover ``COVERAGE`` of the sample's true neighbours."""
        if len(self.regions) == 1:
            return self
        ranked_regions = self.regions.ranked(
            self.pivots.nearest(to_numpy(sample["vector"]), len(self.pivots))
        )
        region_ranks = dict(
            zip(
                sample["vec_id"].to_pylist(),
                np.argsort(ranked_regions, axis=1),
                strict=True,
            )
        )
        ground_truth = self._nearest(
            self.shards.sparkSession.createDataFrame(sample), TRIAL_NEIGHBOURS, 1.0
        )
        required_probes = [
            region_ranks[match.query_id][match.region] + 1
            for match in ground_truth.collect()
        ]
        return replace(
            self, probes=int(np.quantile(required_probes, COVERAGE, method="higher"))
        )

    def _nearest(self, queries: DataFrame, k: int, rerank_share: float) -> DataFrame:
        """Run ``search`` on validated, materialised queries, keeping the ``region`` of each match."""
        depth = self.depth
        min_candidates = max(MIN_RERANKED, k + 1)
        schema = arrow_schema(MATCH_SCHEMA)

        def search_shards(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                shard = _Shard(row, depth)
                rerank_count = max(
                    min_candidates, math.ceil(rerank_share * len(shard.vec_ids))
                )
                query_ids, margins = flatten_lists(row["query_ids"]), flatten_lists(
                    row["margins"]
                )
                vectors, rankings = (
                    flatten_lists(row[name]).reshape(len(query_ids), -1)
                    for name in ("queries", "orders")
                )
                query_args = zip(query_ids, vectors, rankings, margins, strict=True)
                results = [shard.search(*args, rerank_count, k) for args in query_args]
                columns = [
                    np.concatenate(column) for column in zip(*results, strict=True)
                ]
                yield to_batch(
                    [*columns, to_numpy(row["region"]).repeat(len(columns[0]))], schema
                )

        routes = self._routes(
            queries,
            self.probes if rerank_share < 1 else len(self.regions),
            min_candidates,
        )
        matches = self._visits(routes).mapInArrow(search_shards, MATCH_SCHEMA)
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return matches.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "region"
        ).where(F.col("rank") <= k)

    def _routes(self, queries: DataFrame, probes: int, least: int) -> DataFrame:
        """Return one row per query and probed region."""
        pivots = self.pivots
        regions = self.regions
        schema = arrow_schema(PLACED_SCHEMA)

        def route_queries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), QUERIES_PER_ROUTING):
                    chunk = batch.slice(start, QUERIES_PER_ROUTING)
                    rows, region_ids = regions.visits(
                        pivots.nearest(to_numpy(chunk["vector"]), len(pivots)),
                        probes,
                        least,
                    )
                    yield to_batch([*chunk.take(rows).columns, region_ids], schema)

        return queries.mapInArrow(route_queries, PLACED_SCHEMA)

    def _visits(self, routes: DataFrame) -> DataFrame:
        """Group each region's queries into blocks and join every block to each shard of that region."""
        pivots = self.pivots
        depth = self.depth
        schema = arrow_schema(QUERY_BLOCK_SCHEMA)

        def build_query_block(members: pa.Table) -> pa.Table:
            vectors = rescale_rows(to_numpy(members["vector"]))
            margins = MARGIN_SHARE * pivots.spreads(vectors)
            return _pack_part(
                members, schema, vectors, pivots.nearest(vectors, depth), margins
            )

        query_counts = dict(routes.groupBy("region").count().collect())
        block_counts = _parts(
            (query_counts.get(region, 0) for region in range(len(self.regions))),
            QUERIES_PER_BLOCK,
        )
        n_salts = _lookup_by_region(_parts(block_counts, BLOCKS_PER_TASK))
        shard_ids = F.sequence(
            F.lit(0),
            _lookup_by_region(_parts(self.regions.sizes, VECTORS_PER_SHARD)) - 1,
        )
        blocks = _group_by_region_part(routes, block_counts).applyInArrow(
            build_query_block, QUERY_BLOCK_SCHEMA
        )
        blocks = blocks.select(
            "*",
            (F.col("block") % n_salts).alias("salt"),
            F.explode(shard_ids).alias("shard"),
        )
        shards = self.shards.where(n_salts > 0).withColumn(
            "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        # Force a sort-merge join: both sides have few but large rows, so a size estimate could trigger a broadcast.
        return blocks.join(shards.hint("merge"), ["region", "shard", "salt"])


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 5
) -> DataFrame:
    """Build and search one index per vector dimension, since cosine similarity requires equal dimensions."""
    dim_col = F.size("embedding")
    dims = sorted(
        row[0]
        for row in queries.where(dim_col > 0).select(dim_col).distinct().collect()
    )
    inputs_by_dim = (
        (embeddings.where(dim_col == dim), queries.where(dim_col == dim))
        for dim in dims
    )
    results = (
        PermutationIndex.build(embeddings_df).search(queries_df, k)
        for embeddings_df, queries_df in inputs_by_dim
    )
    return reduce(
        DataFrame.unionByName,
        results,
        create_local_df(queries.sparkSession, RANKED_SCHEMA, []),
    )


class _Shard:
    """In-memory view of one index shard. A slot is a vector's index within the shard, in id order."""

    def __init__(self, row: pa.RecordBatch, depth: int):
        self.vec_ids, vectors, self._file_sizes, slots, positions = (
            flatten_lists(row[name])
            for name in ("vec_ids", "vectors", "file_sizes", "slots", "positions")
        )
        self._vectors = vectors.reshape(len(self.vec_ids), -1)
        self._norms = np.linalg.norm(self._vectors, axis=1)
        end_offsets = np.cumsum(self._file_sizes)
        self._slots = np.split(slots, end_offsets)
        self._positions = np.split(positions, end_offsets)
        self._depth = depth

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        ranking: np.ndarray,
        margin: float,
        count: int,
        k: int,
    ) -> tuple[np.ndarray, ...]:
        """Return the top ``k`` matches among at least ``count`` candidates; ``count`` must exceed ``k``."""
        slots = np.flatnonzero(self.vec_ids != query_id)
        if count >= len(slots):
            scores = self._cosines(slice(None), query)[slots]
        else:
            slots, scores = self._rerank(slots, query, ranking, margin, count, k)
        top_k = np.flatnonzero(
            scores >= (np.partition(scores, -k)[-k] if len(scores) > k else -np.inf)
        )
        top_k = top_k[np.lexsort((slots[top_k], -scores[top_k]))[:k]]
        return np.full(len(top_k), query_id), self.vec_ids[slots[top_k]], scores[top_k]

    def _rerank(
        self,
        slots: np.ndarray,
        query: np.ndarray,
        ranking: np.ndarray,
        margin: float,
        count: int,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return at least the first ``count`` slots in footrule order, with their exact scores.

        Footrule order is almost random among near-duplicates, so a fixed cutoff would lose true neighbours.
        ``count`` is therefore doubled until the newest half has no score within ``margin`` of the k-th best.
        The cutoff never splits vectors that tie on footrule distance and share a pivot with the query.
        """
        distances = self._footrule(ranking)
        max_distance = self._depth * (self._depth + 1)
        # Cast to the narrowest integer type so that NumPy uses radix sort.
        slots = slots[
            np.argsort(
                distances[slots].astype(np.min_scalar_type(max_distance)), kind="stable"
            )
        ]
        distances = distances[slots]
        scores = self._cosines(slots[: count // 2], query)
        while len(scores) < len(slots):
            if count < len(slots) and distances[count - 1] < max_distance:
                count = np.searchsorted(distances, distances[count - 1], side="right")
            new_scores = self._cosines(slots[len(scores) : count], query)
            scores = np.concatenate([scores, new_scores])
            count = 2 * count
            if np.count_nonzero(scores > new_scores.max() + margin) >= k:
                break
        return slots[: len(scores)], scores

    def _footrule(self, ranking: np.ndarray) -> np.ndarray:
        """Compute each slot's footrule distance from a query's pivot ranking.

        A pivot missing from a ranking is given position ``depth``. Disjoint rankings then have distance
        ``depth * (depth + 1)``, and a pivot shared at positions i and j subtracts ``2 * (depth - max(i, j))``.
        """
        pivots = ranking.tolist()
        query_positions = np.repeat(
            np.arange(self._depth, dtype=np.int16), self._file_sizes[ranking]
        )
        slots, positions = (
            np.concatenate([postings[pivot] for pivot in pivots])
            for postings in (self._slots, self._positions)
        )
        overlap = np.bincount(
            slots,
            self._depth - np.maximum(positions, query_positions),
            minlength=len(self.vec_ids),
        )
        return self._depth * (self._depth + 1) - 2 * overlap

    def _cosines(self, slots: np.ndarray | slice, query: np.ndarray) -> np.ndarray:
        # Sum row by row so that identical vectors get identical scores regardless of their position.
        return np.einsum("ij,j->i", self._vectors[slots], query) / (
            self._norms[slots] * np.linalg.norm(query)
        )


def _get_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors_df = embeddings.select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall(
        "vector", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    valid_df = vectors_df.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _validate_dimensions(embeddings: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the valid rows, their count and their vector dimension. Raise if the dimensions differ."""
    valid_df = materialize(_get_valid_embeddings(embeddings))
    count, min_dim, max_dim = valid_df.agg(
        F.count("*"), F.min(F.size("vector")), F.max(F.size("vector"))
    ).first()
    if min_dim != max_dim:
        raise ValueError(f"the vectors have from {min_dim} to {max_dim} components")
    return valid_df, count, max_dim or 1


def _parts(sizes: Iterable[int], capacity: int) -> list[int]:
    return [math.ceil(size / capacity) for size in sizes]


def _lookup_by_region(values: list[int]) -> Column:
    return F.get(F.lit(values), "region")


def _group_by_region_part(rows: DataFrame, parts: list[int]) -> GroupedData:
    """Hash-partition each region's rows into ``parts[region]`` groups."""
    return rows.withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), _lookup_by_region(parts))
    ).groupBy("region", "part")


def _pack_part(members: pa.Table, schema: pa.Schema, *arrays: np.ndarray) -> pa.Table:
    """Pack one group into a single row: its region, part number, ids, and each array as a flat list."""
    keys = [to_numpy(members[name])[:1] for name in ("region", "part")]
    list_columns = [
        values.reshape(1, -1) for values in (to_numpy(members["vec_id"]), *arrays)
    ]
    return pa.table(to_batch([*keys, *list_columns], schema))
