"""Skew-resistant joins of queries and series on ``bucket``, using tiles of bounded size.

A large bucket is salted on both sides: its queries are hashed into m groups and its series into
n, and each of the m x n combinations is one *tile*. Every pair appears in exactly one tile, and no
tile holds more than a few thousand rows, however skewed the buckets are. Small buckets are packed
into shared tiles to reduce the number of Python UDF calls.

A self-join needs each pair in one direction only. The groups are ranges of the id hashes, so the
row with the lower hash can always be the query, and the symmetric half of the tiles is never built. When one
table serves as both sides, a row that is both a query and a series in a tile is shuffled to it only once.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shapegrid.functions.arrays import arrow_schema, to_batch
from shapegrid.functions.blocks import Block, Embedding
from shapegrid.functions.shapes import znormalize
from shapegrid.operators.joins import is_broadcastable, join_dimension
from shapegrid.runtime import materialize

TILE_ROWS = 4096
# For kernels with a high compute cost or large output per pair.
SMALL_TILE_ROWS = 1024
FULL_TILES_PER_TASK = 16

# Takes queries, series and a mask of the pairs to consider, and returns the output columns or an empty sequence.
Kernel = Callable[[Block, Block, np.ndarray], Sequence[np.ndarray]]
# Takes all the queries and series of a tile, and returns the output columns in any number of batches.
TileKernel = Callable[[Block, Block], Iterable[Sequence[np.ndarray]]]


@dataclass(frozen=True)
class Tiling:
    """Queries and series with a ``tile`` column, and the number of tasks to process them with.

    If ``queries`` is None, ``series`` serves as both sides, with ``is_query`` and ``is_series`` flags on each row.
    """

    queries: DataFrame | None
    series: DataFrame
    tasks: int
    one_way: bool

    def join(self) -> DataFrame:
        """Equi-join the two tables on ``bucket``, for callers that filter or aggregate the result in the same stage."""
        queries, series = (
            df.repartition(self.tasks, "tile", "bucket")
            for df in (self.queries, self.series)
        )
        pairs = (
            queries.hint("merge")
            .join(series, ["tile", "bucket"])
            .drop("tile", "bucket")
        )
        return (
            pairs.where(F.xxhash64("query_id") <= F.xxhash64("series_id"))
            if self.one_way
            else pairs
        )

    def apply(
        self, kernel: Kernel, schema: str, embed: Embedding = znormalize
    ) -> DataFrame:
        """Apply ``kernel`` to each tile, so that only the pairs it returns become rows."""
        one_way = self.one_way

        def build_pair_mask(left: Block, right: Block) -> np.ndarray:
            same_bucket = left["bucket"][:, None] == right["bucket"]
            return (
                same_bucket & (left["id_hash"][:, None] <= right["id_hash"])
                if one_way
                else same_bucket
            )

        def apply_in_chunks(
            left: Block, right: Block
        ) -> Iterable[Sequence[np.ndarray]]:
            return (
                kernel(chunk, right, build_pair_mask(chunk, right))
                for chunk in left.slabs_against(right)
            )

        return self.reduce(apply_in_chunks, schema, embed)

    def reduce(
        self, kernel: TileKernel, schema: str, embed: Embedding = znormalize
    ) -> DataFrame:
        """Like ``apply``, but the kernel receives the whole tile and must match rows on ``bucket`` itself."""
        output_schema = arrow_schema(schema)
        one_way = self.one_way

        def compare_tile(queries: pa.Table, series: pa.Table) -> pa.Table:
            if not queries.num_rows or not series.num_rows:
                return output_schema.empty_table()
            results = kernel(Block.of(queries, embed), Block.of(series, embed))
            return pa.Table.from_batches(
                [to_batch(columns, output_schema) for columns in results if columns],
                output_schema,
            )

        def group_by_tile(df: DataFrame, key: str) -> GroupedData:
            keyed_df = df.withColumn("id_hash", F.xxhash64(key)) if one_way else df
            # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
            return (
                keyed_df.toDF(*keyed_df.columns)
                .repartition(self.tasks, "tile")
                .groupBy("tile")
            )

        def compare_self_join_tile(table: pa.Table) -> pa.Table:
            queries = table.filter(table["is_query"])
            queries = queries.append_column("query_id", queries["series_id"])
            return compare_tile(queries, table.filter(table["is_series"]))

        series = group_by_tile(self.series, "series_id")
        if self.queries is None:
            return series.applyInArrow(compare_self_join_tile, schema)
        return (
            group_by_tile(self.queries, "query_id")
            .cogroup(series)
            .applyInArrow(compare_tile, schema)
        )


def tile(
    queries: DataFrame | None,
    series: DataFrame,
    tile_rows: int = TILE_ROWS,
    one_way: bool = False,
    min_series: int = 1,
) -> Tiling:
    """Assign rows with ``(query_id, bucket)`` and ``(series_id, bucket)`` to tiles.

    A tile holds at most about ``tile_rows`` rows from each side. Buckets that appear on only one side or have
    fewer than ``min_series`` series are dropped. Both inputs are read twice.

    With ``one_way``, both sides share the same ids: each pair of ids appears in only one direction, which is the
    same in every bucket, and each id is also paired with itself. If ``queries`` is None, the series are
    self-joined in the same way.
    """
    tile_rows = min(tile_rows, TILE_ROWS)
    shared_tile_rows = max(tile_rows // 8, 1)
    sizes = materialize(
        _bucket_sizes(queries, series).where(F.col("series") >= min_series)
    )
    query_count = F.col("queries")
    series_count = F.col("series")
    is_small = query_count + series_count <= shared_tile_rows // 4
    query_groups = F.ceil(query_count / tile_rows)
    series_groups = F.ceil(series_count / tile_rows)
    totals = sizes.agg(
        F.count("*"),
        F.sum(F.when(is_small, query_count + series_count)),
        F.sum(query_count.cast("double") * series_groups),
        F.sum(series_count.cast("double") * query_groups),
        F.sum(query_count.cast("double") * series_count),
    )
    num_buckets, small_bucket_rows, query_rows, series_rows, num_pairs = (
        int(total or 0) for total in totals.first()
    )
    shared_tile = F.array(
        F.pmod(F.xxhash64("bucket"), F.lit(small_bucket_rows // shared_tile_rows + 1))
    )

    def join_sizes(df: DataFrame) -> DataFrame:
        return (
            df.join(F.broadcast(sizes), "bucket")
            if is_broadcastable(num_buckets)
            else join_dimension(df, sizes, "bucket")
        )

    def assign_tiles(
        df: DataFrame, first: Column, last: Column, tile_id: Callable[[Column], Column]
    ) -> DataFrame:
        tiles = F.when(is_small, shared_tile).otherwise(
            F.transform(F.sequence(first, last), tile_id)
        )
        return join_sizes(df).select(*df.columns, F.explode(tiles).alias("tile"))

    query_group = _hash_group("query_id", query_groups)
    series_group = _hash_group("series_id", series_groups)
    parallelism = series.sparkSession.sparkContext.defaultParallelism
    total_rows = query_rows + series_rows
    full_tiles = max(total_rows / (2 * tile_rows), num_pairs / tile_rows**2)
    num_tasks = int(
        max(
            min(parallelism, total_rows // shared_tile_rows + 1),
            full_tiles // FULL_TILES_PER_TASK,
        )
    )
    if queries is None:
        own_group = series_group
        other_group = F.col("other_group")
        pair_tile = F.xxhash64(
            "bucket",
            F.least(own_group, other_group),
            F.greatest(own_group, other_group),
        )
        replicated_df = join_sizes(series).withColumn(
            "other_group", F.explode(F.sequence(F.lit(0), series_groups - 1))
        )
        tiled_df = replicated_df.select(
            *series.columns,
            F.when(is_small, shared_tile[0]).otherwise(pair_tile).alias("tile"),
            (own_group <= other_group).alias("is_query"),
            (own_group >= other_group).alias("is_series"),
        )
        return Tiling(None, tiled_df, num_tasks, one_way=True)

    first_series_group = _hash_group("query_id", series_groups) if one_way else F.lit(0)
    last_query_group = (
        _hash_group("series_id", query_groups) if one_way else query_groups - 1
    )
    return Tiling(
        assign_tiles(
            queries,
            first_series_group,
            series_groups - 1,
            lambda group: F.xxhash64("bucket", query_group, group),
        ),
        assign_tiles(
            series,
            F.lit(0),
            last_query_group,
            lambda group: F.xxhash64("bucket", group, series_group),
        ),
        num_tasks,
        one_way,
    )


def _hash_group(key: str, num_groups: Column) -> Column:
    """Map an id to one of ``num_groups`` equal-width hash ranges. Distinct 64-bit ids never have the same hash."""
    return F.shiftright((F.shiftright(F.xxhash64(key), 33) + 2**30) * num_groups, 31)


def _bucket_sizes(queries: DataFrame | None, series: DataFrame) -> DataFrame:
    if queries is None:
        return series.groupBy("bucket").agg(
            F.count("*").alias("queries"), F.count("*").alias("series")
        )
    return (
        queries.select("bucket", F.lit(True).alias("is_query"))
        .unionAll(series.select("bucket", F.lit(False)))
        .groupBy("bucket")
        .agg(
            F.count_if("is_query").alias("queries"),
            F.count_if(~F.col("is_query")).alias("series"),
        )
        .where("queries > 0 AND series > 0")
    )
