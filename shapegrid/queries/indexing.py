"""Queries that build and maintain an index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shapegrid.functions.grid import Grid
from shapegrid.functions.points import SERIES_LENGTH
from shapegrid.index import GridIndex
from shapegrid.operators import cells, changes, profiles, validation
from shapegrid.operators.sketching import generate_random_vectors, to_postings
from shapegrid.plans import indexing, loading, maintenance
from shapegrid.queries import sql
from shapegrid.queries.inputs import Inputs
from shapegrid.sources.tables import ARRIVALS, CHANGES, SERIES, VECTORS

PROJECTION_MATRIX_SQL = (
    f"SELECT * FROM {sql.drawn_vectors(f'coalesce({sql.STANDARD_LENGTH}, 256)')}"
)


def projection_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the collection's series length and generate the random projection vectors for an initial run."""
    length_df = profiles.get_standard_length_df(SERIES.load(spark, data_dir)).fillna(
        SERIES_LENGTH
    )
    return generate_random_vectors(length_df, Grid.sketch_size)


SKETCH_TABLE_SQL = f"SELECT series_id, sketch FROM {sql.SERIES}"


def sketch_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, store and return the sketch of each series."""
    return (
        Inputs(spark, data_dir)
        .stored_sketches()
        .read("sketches")
        .select("series_id", "sketch")
    )


SKETCH_SPLIT_SQL = f"""
SELECT series_id, g::INT AS grid_id, sketch[2 * g + 1 : 2 * g + 2] AS position FROM {sql.SERIES}, range(15) t(g)
"""


def sketch_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' exact position in every grid, before quantization to a cell."""
    data = Inputs(spark, data_dir)
    positions = F.posexplode(data.grid.split(F.col("sketch"))).alias(
        "grid_id", "position"
    )
    return data.encoder.sketches(data.series).select("series_id", positions)


GRID_CELLS_SQL = f"""
SELECT series_id, list_transform(sketch, lambda v: {sql.coordinate("v")}) AS signature FROM {sql.SERIES}
"""


def grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' signature: its cell coordinates across all grids."""
    return Inputs(spark, data_dir).members().select("series_id", "signature")


BUILD_INDEX_SQL = (
    f"SELECT series_id, grid_id, dim_1, dim_2 FROM {sql.postings(sql.SERIES)}"
)


def build_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index and return its stored postings."""
    return Inputs(spark, data_dir).stored_index().postings()


INDEX_REOPEN_SQL = (
    f"SELECT query_id, grid_id, dim_1, dim_2 FROM {sql.postings(sql.QUERIES)}"
)


def index_reopen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reopen a stored index and compute each query's cells using only the index's persisted state."""
    data = Inputs(spark, data_dir)
    index = GridIndex.open(spark, data.stored_index().store.path)
    return to_postings(index.encoder.probes(data.queries), index.grid, "query_id")


INDEX_APPEND_SQL = f"""
SELECT series_id, grid_id, dim_1, dim_2, false AS appended FROM {sql.postings(sql.SERIES)}
UNION ALL SELECT series_id, grid_id, dim_1, dim_2, true FROM {sql.postings(sql.APPENDED)}
"""


def index_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new series to an existing index and return all postings, flagging the appended ones."""
    data = Inputs(spark, data_dir)
    index = indexing.append_to_index(
        spark, data.path(ARRIVALS), data.stored_index().store.path
    )
    return index.postings((F.col("version") > index.built_in).alias("appended"))


INDEX_CLUSTER_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY grid_id ORDER BY dim_1, dim_2, series_id) AS sort_pos FROM ({BUILD_INDEX_SQL})
"""


def index_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the postings by cell and return each with its stored sort position within its grid."""
    unclustered_index = Inputs(spark, data_dir).stored_index()
    return maintenance.get_postings_with_sort_position(
        maintenance.cluster_index(spark, unclustered_index.store.path)
    )


INDEX_BUILD_RESUME_SQL = f"""
WITH supplied AS (
    SELECT * FROM {sql.with_sketch(sql.shapes("time_series", "dataset, series_id"))}
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY dataset NULLS LAST) = 1
)
SELECT d.dataset, rows_read, count(DISTINCT series_id) AS series_added, count(series_id) AS postings,
       count(DISTINCT (grid_id, dim_1, dim_2)) FILTER (grid_id IS NOT NULL) AS cells
FROM (SELECT dataset, count(*) AS rows_read FROM time_series GROUP BY dataset) d
LEFT JOIN {sql.postings("supplied")} p ON p.dataset IS NOT DISTINCT FROM d.dataset GROUP BY ALL
"""


def index_build_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop an index build after one commit, resume it and return the load statistics for each dataset."""
    data = Inputs(spark, data_dir)
    paths = (data.path(SERIES), data.scratch("index"))
    vectors_path = data.path(VECTORS)
    loading.load_datasets(
        spark, *paths, vectors_path=vectors_path, datasets_per_commit=16, max_commits=1
    )
    return loading.load_datasets(spark, *paths).store.read("datasets")


INDEX_UPSERT_SQL = f"""
SELECT series_id, grid_id, dim_1, dim_2 FROM {sql.postings(sql.with_sketch(sql.shapes(sql.MERGED_COLLECTION)))}
"""


def index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log's upserts and deletes to a stored index and return its postings."""
    data = Inputs(spark, data_dir)
    return maintenance.update_index(
        spark, data.stored_index().store.path, data.path(CHANGES)
    ).postings()


INDEX_EXPIRE_SQL = f"""
WITH aged AS (
    SELECT *, coalesce(max(epoch_us(recorded_at)) OVER () - epoch_us(recorded_at) > 504 * 3600000000, false) AS gone
    FROM {sql.postings(sql.SERIES)}
)
SELECT grid_id, sum(removed)::BIGINT AS postings_removed, sum(kept)::BIGINT AS postings_kept,
       count_if(kept > 0)::BIGINT AS cells_kept, count_if(kept = 0)::BIGINT AS cells_emptied
FROM (SELECT grid_id, dim_1, dim_2, count_if(gone) AS removed, count_if(NOT gone) AS kept FROM aged GROUP BY ALL)
GROUP BY grid_id
"""


def index_expire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire series older than 21 days and count the postings and cells removed and retained per grid."""
    data_index = Inputs(spark, data_dir).stored_index()
    pruned_index = maintenance.expire_index(spark, data_index.store.path)
    return cells.build_removal_report(
        data_index.postings(), pruned_index.postings(), pruned_index.grid
    )


INDEX_REGRID_SQL = f"""
SELECT series_id, g::INT AS grid_id,
       list_transform(sketch[3 * g + 1 : 3 * g + 3], lambda v: {sql.coordinate("v", "4")}) AS cell
FROM {sql.SERIES}, range(10) t(g)
"""


def index_regrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index with three-dimensional cells of width 4, using only stored sketches."""
    data = Inputs(spark, data_dir)
    index = indexing.index_sketches(
        spark,
        data.stored_sketches().path,
        data.scratch("index"),
        grid_dim=3,
        cell_width=4,
    )
    return index.postings().select(
        "series_id", "grid_id", F.array(*index.grid.dims).alias("cell")
    )


INDEX_AUDIT_SQL = f"""
SELECT series_id, count(*)::INT AS grids_affected,
       CASE WHEN count(a.dim_1) = 0 THEN 'missing' WHEN count(b.dim_1) = 0 THEN 'orphaned' ELSE 'stale' END AS finding
FROM ({BUILD_INDEX_SQL}) a FULL JOIN ({INDEX_UPSERT_SQL}) b USING (series_id, grid_id)
WHERE a.dim_1 IS DISTINCT FROM b.dim_1 OR a.dim_2 IS DISTINCT FROM b.dim_2 GROUP BY series_id
"""


def index_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series that are missing, orphaned or stale in a stored index after the collection has changed."""
    data = Inputs(spark, data_dir)
    current_df = changes.apply_changes(
        validation.deduplicate_by_id(data.series), data.load(CHANGES)
    )
    return maintenance.find_index_inconsistencies(data.stored_index(), current_df)
