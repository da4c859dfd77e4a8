"""Cell lookups and statistics computed from an index's postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shapegrid.functions.grid import Grid
from shapegrid.operators.averages import mean_shapes
from shapegrid.operators.joins import is_broadcastable, join_dimension
from shapegrid.operators.ranking import top_k_per_group
from shapegrid.operators.sketching import to_postings
from shapegrid.operators.tiles import tile
from shapegrid.operators.zones import BY_CELL
from shapegrid.runtime import materialize, materialize_with_counts


def build_cell_keys(
    cells: DataFrame, grid: Grid, reach: int = 0
) -> tuple[DataFrame, int]:
    """Return the materialised keys and key count for ``(grid_id, dim_1, ...)`` cells and those within ``reach``."""
    for dim in grid.dims if reach else ():
        cells = cells.distinct().withColumn(
            dim, F.explode(F.sequence(F.col(dim) - reach, F.col(dim) + reach))
        )
    return materialize_with_counts(cells.select(grid.cell_key()).distinct())


def lookup_postings(
    stored_postings: DataFrame, cells: DataFrame, grid: Grid
) -> DataFrame:
    """Return the stored postings matching the cells' keys. Only their zones are read, regardless of the cell count."""
    return BY_CELL.matching(stored_postings, *build_cell_keys(cells, grid)).drop(
        "cell_key"
    )


def find_cell_matches(
    queries: DataFrame, stored_postings: DataFrame, grid: Grid
) -> DataFrame:
    """Join queries to stored postings on cell, returning one row per query, grid and matching series."""
    queries, query_count = materialize_with_counts(
        queries.select("query_id", "signature")
    )
    cells = to_postings(queries, grid, "query_id")
    postings = lookup_postings(stored_postings, cells, grid)
    if is_broadcastable(query_count * grid.count):
        return postings.join(F.broadcast(cells), grid.cell_columns)
    bucket = F.xxhash64(*grid.cell_columns).alias("bucket")
    return tile(cells.select("*", bucket), postings.select("series_id", bucket)).join()


def cell_sizes(postings: DataFrame, grid: Grid) -> DataFrame:
    return postings.groupBy(*grid.cell_columns).agg(F.count("*").alias("size"))


def occupancy_stats(postings: DataFrame, grid: Grid) -> DataFrame:
    """Summarise the distribution of cell sizes in each grid.

    The median is computed from a histogram of cell sizes, which has at most sqrt(2n) bins for n series.
    """
    size, cell_count = F.col("size"), F.col("cells")
    grid_window = Window.partitionBy("grid_id")
    reaches_median = 2 * F.sum(cell_count).over(grid_window.orderBy(size)) >= F.sum(
        cell_count
    ).over(grid_window)
    return (
        cell_sizes(postings, grid)
        .groupBy("grid_id", "size")
        .agg(F.count("*").alias("cells"))
        .withColumn("reaches_middle", reaches_median)
        .groupBy("grid_id")
        .agg(
            F.sum(cell_count).alias("cells"),
            F.sum(F.when(size == 1, cell_count).otherwise(0)).alias("singletons"),
            F.max(size).alias("max_size"),
            F.min(F.when(F.col("reaches_middle"), size)).alias("median_size"),
            F.sum(cell_count * F.expr("size * (size - 1) div 2")).alias(
                "colliding_pairs"
            ),
        )
    )


def find_largest_cells(encoded: DataFrame, grid: Grid, top_n: int = 10) -> DataFrame:
    """Return each grid's ``top_n`` largest cells with their ``mean_shape``, given series with signature and points."""
    encoded = materialize(encoded.select("signature", "points"))
    ranked = top_k_per_group(
        cell_sizes(to_postings(encoded, grid), grid),
        top_n,
        ["grid_id"],
        [F.desc("size"), *grid.dims],
    )
    top_cells = F.broadcast(
        materialize(
            ranked.withColumn("place", F.col("grid_id") * top_n + F.col("rank"))
        )
    )
    shapes = mean_shapes(
        to_postings(encoded, grid, "points").join(top_cells, grid.cell_columns), "place"
    )
    return shapes.join(top_cells, "place").select(
        *grid.cell_columns,
        F.col("size").alias("series_count"),
        "rank",
        F.col("mean").alias("mean_shape"),
    )


def estimate_query_costs(
    queries: DataFrame, postings: DataFrame, grid: Grid
) -> DataFrame:
    """Count the postings in each query's cells. Postings are aggregated before the join to avoid generating pairs."""
    cell = F.struct(*grid.cell_columns).alias("cell")
    query_cells = to_postings(
        materialize(queries.select("query_id", "signature")), grid, "query_id"
    ).select("query_id", cell)
    return (
        join_dimension(
            query_cells, cell_sizes(postings, grid).select(cell, "size"), "cell", "left"
        )
        .fillna({"size": 0})
        .groupBy("query_id")
        .agg(
            F.sum("size").alias("postings"),
            F.max("size").alias("largest_cell"),
            F.count_if(F.col("size") == 0).cast("int").alias("empty_cells"),
        )
    )


def build_removal_report(before: DataFrame, after: DataFrame, grid: Grid) -> DataFrame:
    """Count the removed and remaining postings and cells in each grid."""
    combined = before.withColumn("is_after", F.lit(False)).unionByName(
        after.withColumn("is_after", F.lit(True))
    )
    count_before = F.col("had")
    count_after = F.col("has")
    return (
        combined.groupBy(*grid.cell_columns)
        .agg(
            F.count_if(~F.col("is_after")).alias("had"),
            F.count_if("is_after").alias("has"),
        )
        .groupBy("grid_id")
        .agg(
            F.sum(count_before - count_after).alias("postings_removed"),
            F.sum(count_after).alias("postings_kept"),
            F.count_if(count_after > 0).alias("cells_kept"),
            F.count_if(count_after == 0).alias("cells_emptied"),
        )
    )


def find_posting_mismatches(
    stored_postings: DataFrame, expected_postings: DataFrame, grid: Grid
) -> DataFrame:
    """Return series whose stored postings are ``missing``, ``orphaned`` or ``stale``, with the affected grid count."""
    join_keys = ["series_id", "grid_id"]
    cell = F.struct(*grid.dims)
    actual = stored_postings.select(*join_keys, cell.alias("found"))
    expected = expected_postings.select(*join_keys, cell.alias("wanted"))
    mismatch_type = (
        F.when(F.count("found") == 0, "missing")
        .when(F.count("wanted") == 0, "orphaned")
        .otherwise("stale")
    )
    is_mismatch = ~F.col("found").eqNullSafe(F.col("wanted"))
    return (
        actual.join(expected, join_keys, "full")
        .groupBy("series_id")
        .agg(
            mismatch_type.alias("finding"),
            F.count_if(is_mismatch).cast("int").alias("grids_affected"),
        )
        .where(F.col("grids_affected") > 0)
    )
