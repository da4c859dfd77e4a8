"""Analyses of candidate generation, before any points are fetched: cells, votes and candidate pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shapegrid.operators import cells, votes
from shapegrid.plans import maintenance, searching
from shapegrid.queries import sql
from shapegrid.queries.inputs import Inputs
from shapegrid.sources.tables import PATTERNS, QUERIES

_CELL_SIZES = f"(SELECT grid_id, dim_1, dim_2, count(*) AS size FROM {sql.postings(sql.SERIES)} GROUP BY ALL)"

CELL_LOOKUP_SQL = f"""
SELECT pattern_id, grid_id, dim_1, dim_2, series_id
FROM {sql.postings(sql.with_sketch(sql.shapes("watch_patterns", "pattern_id")))}
JOIN {sql.postings(sql.SERIES)} USING (grid_id, dim_1, dim_2)
"""


def cell_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored postings that share a cell with a watched pattern."""
    inputs = Inputs(spark, data_dir)
    index = maintenance.clustered(inputs.stored_index())
    patterns = index.encoder.probes(
        inputs.load(PATTERNS).withColumnRenamed("pattern_id", "query_id")
    )
    matches = cells.find_cell_matches(patterns, index.stored("postings"), index.grid)
    return matches.selectExpr(
        "query_id AS pattern_id", *index.grid.cell_columns, "series_id"
    )


COLLISION_VOTES_SQL = f"SELECT pattern_id, series_id, count(*)::INT AS votes FROM ({CELL_LOOKUP_SQL}) GROUP BY ALL"


def collision_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the votes (shared cells) for each pair of watched pattern and series with at least one cell in common."""
    inputs = Inputs(spark, data_dir)
    patterns = inputs.encoder.probes(
        inputs.load(PATTERNS).withColumnRenamed("pattern_id", "query_id")
    )
    return votes.candidate_pairs(
        patterns, inputs.members(), inputs.grid, 0
    ).withColumnRenamed("query_id", "pattern_id")


CANDIDATE_PAIRS_SQL = f"SELECT * FROM {sql.ALL_VOTES} WHERE votes > 9"


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's candidates with their vote counts."""
    inputs = Inputs(spark, data_dir)
    return votes.candidate_pairs(inputs.probes(), inputs.members(), inputs.grid)


THRESHOLD_SWEEP_SQL = sql.sweep_thresholds(sql.SERIES)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidate pairs at each threshold, to help with threshold tuning."""
    inputs = Inputs(spark, data_dir)
    return searching.sweep_thresholds(
        spark, inputs.stored_index().store.path, inputs.path(QUERIES)
    )


HAS_CANDIDATES_SQL = f"""
WITH tallies AS (
    SELECT query_id, count(*) FILTER (votes > 9) AS candidates, coalesce(max(votes), 0) AS best_votes
    FROM {sql.QUERY_SHAPES} LEFT JOIN {sql.ALL_VOTES} USING (query_id) GROUP BY query_id
)
SELECT *, CASE WHEN candidates > 0 THEN 'matched' WHEN candidates = 0 THEN 'unmatched' ELSE 'unusable' END AS status
FROM (SELECT DISTINCT query_id FROM query_series) LEFT JOIN tallies USING (query_id)
"""


def has_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's match status, candidate count and highest vote count, even if below the threshold."""
    inputs = Inputs(spark, data_dir)
    paths = (
        inputs.stored_index().store.path,
        inputs.path(QUERIES),
        inputs.scratch("report"),
    )
    return searching.check_candidates(spark, *paths).read("statuses")


QUERY_COST_SQL = f"""
SELECT query_id, coalesce(sum(size), 0)::BIGINT AS postings, coalesce(max(size), 0) AS largest_cell,
       count_if(size IS NULL)::INT AS empty_cells
FROM {sql.postings(sql.QUERIES)} LEFT JOIN {_CELL_SIZES} USING (grid_id, dim_1, dim_2) GROUP BY query_id
"""


def query_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each query's cost as the number of postings in its cells."""
    inputs = Inputs(spark, data_dir)
    return cells.estimate_query_costs(inputs.probes(), inputs.postings(), inputs.grid)


CELL_OCCUPANCY_SQL = f"""
SELECT grid_id, count(*) AS cells, count_if(size = 1)::BIGINT AS singletons, max(size) AS max_size,
       list_sort(list(size))[(count(*) + 1) // 2] AS median_size, sum(size * (size - 1) // 2)::BIGINT AS colliding_pairs
FROM {_CELL_SIZES} GROUP BY grid_id
"""


def cell_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cell size statistics for each grid, showing how skewed its cells are."""
    inputs = Inputs(spark, data_dir)
    return cells.occupancy_stats(inputs.postings(), inputs.grid)


CROWDED_CELLS_SQL = f"""
SELECT * EXCLUDE (members),
       list_transform(range(1, 257), lambda i: list_avg(list_transform(members, lambda z: z[i]))) AS mean_shape
FROM (
    SELECT grid_id, dim_1, dim_2, count(*) AS series_count, list(z) AS members,
           row_number() OVER (PARTITION BY grid_id ORDER BY count(*) DESC, dim_1, dim_2)::INT AS rank
    FROM {sql.postings(sql.SERIES)} GROUP BY grid_id, dim_1, dim_2 QUALIFY rank <= 10
)
"""


def crowded_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest cells of each grid, with the mean shape of the series in each."""
    inputs = Inputs(spark, data_dir)
    return cells.find_largest_cells(
        inputs.encoder.probes(inputs.series, "series_id"), inputs.grid
    )
