"""Partition series by shape and route each query to the partitions that may contain its matches."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shapegrid.functions.arrays import arrow_schema, matrix_udf, to_batch, to_numpy
from shapegrid.functions.blocks import Block, Embedding
from shapegrid.functions.nearest import summarize_vectors
from shapegrid.functions.regions import RegionTree, dct_basis
from shapegrid.functions.shapes import znormalize
from shapegrid.operators.crossing import (
    CrossJoinKernel,
    cross,
    pack_buckets,
    pack_queries,
    pack_runs,
)
from shapegrid.operators.tiles import TILE_ROWS, Kernel, tile
from shapegrid.runtime import materialize

MIN_REGION_ROWS = 512
MAX_REGION_ROWS = 3072
MAX_REGIONS = 16_384
SAMPLE_PER_REGION = 32
# A query is shuffled to each of its regions only if it probes at most this many.
MAX_TILED_REGIONS = 4
MAX_PIECE_ROWS = 8192
GATHERED_ROWS_PER_TASK = 32_768

# Takes a block of co-located series and returns additional columns with one value per series.
PartitionKernel = Callable[[Block], Sequence[np.ndarray | pa.Array]]


def sample_by_hash(
    rows: DataFrame, keys: list[str], fraction: float | Column
) -> DataFrame:
    """Sample rows with probability ``fraction``, hashing their keys so that retries select the same rows."""
    return rows.where(
        F.shiftrightunsigned(F.xxhash64(*keys, F.lit("sample")), 11) / 2**53 < fraction
    )


@dataclass(frozen=True)
class PartitionedSeries:
    """Up to ``total`` series, each assigned to a ``region`` and a ``bucket``."""

    series: DataFrame
    regions: RegionTree | None
    embed: Embedding
    scope: tuple[str, ...]
    total: int
    is_gathered: bool = False

    @classmethod
    def of(
        cls,
        series: DataFrame,
        radius: float | None,
        embed: Embedding = znormalize,
        scope: tuple[str, ...] = (),
    ) -> PartitionedSeries:
        """Partition materialised series for range queries of about this ``radius``, or for top-k search if it is None.

        Small regions suit a short radius. Large regions suit top-k search, since an isolated query must
        probe most of them. Only rows with equal values in the ``scope`` columns are compared.
        """
        total, max_scope_rows = (
            series.groupBy(*scope).count().agg(F.sum("count"), F.max("count")).first()
        )
        rows_per_task = (total or 0) // (
            2 * series.sparkSession.sparkContext.defaultParallelism
        )
        region_rows = (
            max(MIN_REGION_ROWS, min(rows_per_task, MAX_REGION_ROWS))
            if radius is None
            else MIN_REGION_ROWS
        )
        num_regions = min(math.ceil((max_scope_rows or 0) / region_rows), MAX_REGIONS)
        regions = None
        if num_regions > 1:
            sample = sample_by_hash(
                series, ["series_id", *scope], num_regions * SAMPLE_PER_REGION / total
            )
            regions = RegionTree.fit(
                _collect_sample_summaries(sample, embed), num_regions, radius or 0.0
            )

        def assign_region(points: np.ndarray) -> np.ndarray:
            return regions.home(embed(points))

        assigned = series.withColumn(
            "region",
            matrix_udf(assign_region, "int")("points") if regions else F.lit(0),
        )
        return cls(
            assigned.withColumn("bucket", F.xxhash64("region", *scope)),
            regions,
            embed,
            scope,
            total or 0,
        )

    def gathered(self, kernel: PartitionKernel, schema: str) -> PartitionedSeries:
        """Co-locate the series by region in one shuffle and append the columns that ``kernel`` computes per region.

        A region with more than ``MAX_PIECE_ROWS`` rows is salted into pieces of about that size, with ``whole`` false.
        """
        embed = self.embed
        added_schema = arrow_schema(schema)
        cores = self.series.sparkSession.sparkContext.defaultParallelism

        def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Buffer the whole input first: a worker's socket can deadlock when it is full in both directions.
            if not (buffered := list(filter(len, batches))):
                return
            keys = [to_numpy(batch["piece"]) for batch in buffered]
            for piece in np.unique(np.concatenate(keys)):
                parts = [
                    batch.filter(key == piece)
                    for batch, key in zip(buffered, keys, strict=True)
                ]
                (rows,) = pa.Table.from_batches(parts).combine_chunks().to_batches()
                columns = to_batch(kernel(Block.of(rows, embed)), added_schema).columns
                yield pa.record_batch(
                    [*rows.columns, *columns], [*rows.schema.names, *added_schema.names]
                )

        skewed_buckets = materialize(
            self.series.groupBy("bucket").count().where(F.col("count") > MAX_PIECE_ROWS)
        )
        salt = F.pmod(F.xxhash64("series_id"), F.ceil(F.col("count") / MAX_PIECE_ROWS))
        salted = self.series.join(F.broadcast(skewed_buckets), "bucket", "left").select(
            *self.series.columns,
            F.isnull("count").alias("whole"),
            F.xxhash64("bucket", salt).alias("piece"),
        )
        num_partitions = cores * (self.total // (cores * GATHERED_ROWS_PER_TASK) + 1)
        output_schema = StructType(
            [*salted.schema, *StructType.fromDDL(schema)]
        ).toNullable()
        enriched = salted.repartition(num_partitions, "piece").mapInArrow(
            apply_kernel, output_schema
        )
        return replace(
            self, series=materialize(enriched.drop("piece")), is_gathered=True
        )

    def home(self) -> Column:
        """Return each query's own region as a single-element array."""
        regions, embed = self.regions, self.embed

        def assign_regions(points: np.ndarray) -> np.ndarray:
            return regions.home(embed(points))[:, None]

        return (
            matrix_udf(assign_regions, "array<int>")("points")
            if regions
            else F.lit([0])
        )

    def within(self, reach: Column) -> Column:
        """Return the regions that may contain a series within distance ``reach`` of each query."""
        regions, embed = self.regions, self.embed

        def find_regions_in_radius(points: np.ndarray, radius: np.ndarray) -> pa.Array:
            return regions.within(embed(points), radius)

        return (
            matrix_udf(find_regions_in_radius, "array<int>")("points", reach)
            if regions
            else F.lit([0])
        )

    def compare(
        self,
        queries: DataFrame,
        kernel: Kernel,
        schema: str,
        tile_rows: int = TILE_ROWS,
        one_way: bool = False,
    ) -> DataFrame:
        """Run ``kernel`` on each query against all the regions within its ``radius``.

        Most queries probe a few regions and are joined to them in tiles. Queries that probe a skewed region or have
        a large radius would be replicated more as the collection grows, so they are cross-joined with their regions.
        """
        routed = materialize(
            queries.withColumn("regions", self.within(F.col("radius")))
        )

        def compare_tiled(routed_queries: DataFrame) -> DataFrame:
            return tile(
                self._probes(routed_queries), self.series, tile_rows, one_way
            ).apply(kernel, schema, self.embed)

        if self.scope or self.regions is None:
            return compare_tiled(routed)
        region_sizes = self.series.groupBy("region").count()
        skewed_regions = [
            row.region
            for row in region_sizes.where(
                F.col("count") > MAX_TILED_REGIONS * tile_rows // 2
            ).collect()
        ]
        has_high_fanout = (F.size("regions") > MAX_TILED_REGIONS) | F.exists(
            "regions", lambda region: region.isin(skewed_regions)
        )
        probed_regions = [
            row.col
            for row in routed.where(has_high_fanout)
            .select(F.explode("regions"))
            .distinct()
            .collect()
        ]
        if not probed_regions:
            return compare_tiled(routed)
        pruned = replace(
            self,
            series=self.series.where(
                F.expr(f"region IN ({', '.join(map(str, probed_regions))})")
            ),
        )
        cross_joined = pruned._compare_crossed(
            routed.where(has_high_fanout).drop("regions"), kernel, schema, one_way
        )
        return compare_tiled(routed.where(~has_high_fanout)).unionByName(cross_joined)

    def compare_at_home(
        self, queries: DataFrame, kernel: Kernel, schema: str
    ) -> DataFrame:
        """Run ``kernel`` on each materialised query against its own region."""
        probes = self._probes(queries.withColumn("regions", self.home()))
        return tile(probes, self.series).apply(kernel, schema, self.embed)

    def cross(
        self,
        queries: DataFrame,
        kernel: CrossJoinKernel,
        schema: str,
        outlined: bool = False,
    ) -> DataFrame:
        """Cross-join queries with single-``region`` blocks of series and run ``kernel`` on them.

        Each query gets ``place`` and ``home`` columns and is stored once, however many regions it probes.
        If ``outlined`` is true, both sides also get an ``outline`` column.
        """
        regions, embed = self.regions, self.embed

        def compute_series_columns(points: np.ndarray) -> dict[str, np.ndarray]:
            return (
                {"outline": summarize_vectors(embed(points.astype(np.float64)))}
                if outlined
                else {}
            )

        def compute_query_columns(points: np.ndarray) -> dict[str, np.ndarray]:
            vectors = embed(points.astype(np.float64))
            return {
                "place": regions.places(vectors),
                "home": regions.home(vectors),
                **compute_series_columns(points),
            }

        packed_queries = pack_queries(queries, compute_query_columns, self.home()[0])
        if self.is_gathered:
            return cross(
                packed_queries,
                pack_runs(self.series, compute_series_columns),
                kernel,
                schema,
                embed,
            )
        return cross(
            packed_queries,
            pack_buckets(self.series, self.total, compute_series_columns),
            kernel,
            schema,
            embed,
        )

    def _compare_crossed(
        self, queries: DataFrame, kernel: Kernel, schema: str, one_way: bool
    ) -> DataFrame:
        regions = self.regions

        def compare_blocks(
            query_block: Block, series_blocks: Iterator[Block]
        ) -> Iterator[tuple]:
            axes = np.ascontiguousarray(query_block["place"].T)
            for series_block in series_blocks:
                region_queries = query_block.take(
                    regions.visitors(
                        axes, query_block["radius"], series_block["region"][0]
                    )
                )
                for chunk in region_queries.slabs_against(series_block):
                    all_pairs = np.ones((len(chunk), len(series_block)), bool)
                    yield kernel(
                        chunk,
                        series_block,
                        (
                            chunk["id_hash"][:, None] <= series_block["id_hash"]
                            if one_way
                            else all_pairs
                        ),
                    )

        hashed = replace(
            self, series=self.series.withColumn("id_hash", F.xxhash64("series_id"))
        )
        return hashed.cross(
            queries.withColumn("id_hash", F.xxhash64("query_id")),
            compare_blocks,
            schema,
        )

    def _probes(self, routed: DataFrame) -> DataFrame:
        exploded = routed.withColumn("region", F.explode("regions"))
        return exploded.select(
            *routed.drop("regions").columns,
            F.xxhash64("region", *self.scope).alias("bucket"),
        )


def _collect_sample_summaries(sample: DataFrame, embed: Embedding) -> np.ndarray:
    """Collect a few dozen DCT coefficients per series; the sample has about ``SAMPLE_PER_REGION`` series per region."""

    def summarize(points: np.ndarray) -> np.ndarray:
        vectors = embed(points)
        return vectors @ dct_basis(vectors.shape[1])

    return to_numpy(
        sample.select(matrix_udf(summarize, "array<double>")("points"))
        .toArrow()
        .column(0)
    )
