"""Grid-based similarity search queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shapegrid.functions.points import SERIES_LENGTH, negate
from shapegrid.functions.text import parse_result
from shapegrid.operators.grid_search import MATCH_COLUMNS
from shapegrid.operators.joins import join_dimension
from shapegrid.operators.ranking import collect_list_ordered
from shapegrid.plans import collection, indexing, maintenance, searching
from shapegrid.queries import sql
from shapegrid.queries.inputs import Inputs
from shapegrid.sources.manifest import export_datasets
from shapegrid.sources.store import Store
from shapegrid.sources.tables import (
    ARRIVALS,
    MANIFEST_LINES,
    PATTERNS,
    QUERIES,
    SERIES,
    VECTORS,
)

SIMILARITY_SEARCH_SQL = (
    f"SELECT * FROM {sql.ranked(sql.candidates(sql.QUERIES, sql.SERIES))}"
)


def similarity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most similar series for each query using a stored index, ranked by exact distance."""
    return _search_stored_index(Inputs(spark, data_dir)).read("matches")


_PATTERNS = sql.with_sketch(
    sql.shapes(
        "(SELECT pattern_id AS query_id, radius, points FROM watch_patterns)",
        "query_id",
    )
)
SELECTIVE_INDEX_SEARCH_SQL = f"""
WITH pairs AS (
    SELECT query_id, series_id, {sql.votes()} AS votes, {sql.DISTANCE} AS distance
    FROM {_PATTERNS} q, {sql.SERIES} s WHERE votes > 9
)
SELECT * RENAME (query_id AS pattern_id) FROM {sql.ranked("pairs")}
"""


def selective_index_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each watch pattern's nearest series, reading only the relevant parts of a clustered index and collection."""
    data = Inputs(spark, data_dir)
    series_path = collection.store_collection(
        spark, data.path(SERIES), data.scratch("collection")
    ).path
    index = indexing.build_index(
        spark, series_path, data.scratch("index"), vectors_path=data.path(VECTORS)
    )
    paths = (
        maintenance.clustered(index).store.path,
        series_path,
        data.path(PATTERNS),
        data.scratch("result"),
    )
    matches_df = searching.search_patterns(spark, *paths).read("matches")
    return matches_df.select(
        F.col("query_id").alias("pattern_id"), "series_id", "votes", "distance", "rank"
    )


BUILD_AND_SEARCH_SQL = (
    f"WITH projection_vectors AS {sql.drawn_vectors()} {SIMILARITY_SEARCH_SQL}"
)


def build_and_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate projection vectors, build the index and run the queries, starting with no saved state."""
    data = Inputs(spark, data_dir)
    paths = (
        data.scratch("index"),
        data.path(SERIES),
        data.path(QUERIES),
        data.scratch("result"),
    )
    return searching.build_and_search(spark, *paths, length=SERIES_LENGTH).read(
        "matches"
    )


MULTI_INPUT_SEARCH_SQL = f"""
WITH supplied AS {sql.MANIFEST_SERIES}
SELECT r.*, dataset FROM {sql.ranked(sql.candidates(sql.QUERIES, "supplied"))} r JOIN supplied USING (series_id)
"""


def multi_input_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index and search the manifest's datasets, returning each match with its source dataset."""
    data = Inputs(spark, data_dir)
    manifest_path, _ = export_datasets(
        data.series, data.load(MANIFEST_LINES), data.scratch("datasets")
    )
    work_dir = data.scratch("cycle")
    result = searching.full_cycle(
        spark,
        manifest_path,
        data.path(QUERIES),
        work_dir,
        vectors_path=data.path(VECTORS),
    )
    dataset_lookup_df = (
        Store.open(spark, result.properties["index_path"])
        .read("members")
        .select("series_id", "dataset")
    )
    return join_dimension(
        result.read("matches"), dataset_lookup_df, "series_id"
    ).select(*MATCH_COLUMNS, "dataset")


CANDIDATE_DISTANCES_SQL = f"SELECT * FROM {sql.candidates(sql.QUERIES, sql.SERIES)} NATURAL JOIN {sql.ALL_VOTES}"


def candidate_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate with its vote count and exact distance, before top-k filtering."""
    data = Inputs(spark, data_dir)
    return data.search().all_candidates(data.probes())


MATCHES_PER_QUERY_SQL = f"""
SELECT query_id, list(series_id ORDER BY rank) AS series_ids, list(distance ORDER BY rank) AS distances
FROM ({SIMILARITY_SEARCH_SQL}) GROUP BY query_id
"""


def matches_per_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per query, with its matches collected into arrays in rank order."""
    data = Inputs(spark, data_dir)
    agg_exprs = (
        collect_list_ordered("rank", F.col(name)).alias(f"{name}s")
        for name in ("series_id", "distance")
    )
    return data.search().nearest(data.probes()).groupBy("query_id").agg(*agg_exprs)


def result_text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the results as text, one line per query including all points, and read them back."""
    lines_df = _search_stored_index(Inputs(spark, data_dir), as_text=True).read("lines")
    return lines_df.select(
        *parse_result(F.col("value")), F.col("value").alias("result_line")
    )


RESULT_REFRESH_SQL = f"""
WITH a AS ({SIMILARITY_SEARCH_SQL}), b AS {sql.ranked(sql.candidates(sql.QUERIES, sql.SERIES_AFTER_APPEND))}
SELECT query_id, series_id, coalesce(a.distance, b.distance) AS distance, a.rank AS old_rank, b.rank AS new_rank
FROM a FULL JOIN b USING (query_id, series_id) WHERE a.rank IS DISTINCT FROM b.rank
"""


def result_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh saved results after appending new series, returning the added, removed and re-ranked matches."""
    data = Inputs(spark, data_dir)
    result_store = _search_stored_index(data)
    index_path = result_store.properties["index_path"]
    indexing.append_to_index(spark, data.path(ARRIVALS), index_path)
    return searching.refresh_results(
        spark, index_path, data.path(ARRIVALS), result_store.path
    ).read("changes")


PER_REQUEST_SEARCH_SQL = f"""
WITH pairs AS (
    SELECT query_id, series_id, top_k, {sql.DISTANCE} AS distance, {sql.votes()} AS votes
    FROM {sql.QUERIES} q, {sql.SERIES} s WHERE votes >= 1 AND votes > 15 * coalesce(threshold, 0.6)
)
SELECT query_id, series_id, distance, rank, votes FROM {sql.ranked("pairs", "coalesce(top_k, 10)")}
"""


def per_request_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a batch search in which each query specifies its own threshold and top-k limit."""
    data = Inputs(spark, data_dir)
    return (
        data.search().nearest_per_request(data.probes()).select(*MATCH_COLUMNS, "votes")
    )


_IN_SCOPE = (
    "s.recorded_at <= q.submitted_at AND (q.dataset IS NULL OR q.dataset = s.dataset)"
)
SCOPED_SEARCH_SQL = (
    f"SELECT * FROM {sql.ranked(sql.candidates(sql.QUERIES, sql.SERIES, _IN_SCOPE))}"
)


def scoped_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search only series recorded by each query's submission time, within its dataset if it specifies one."""
    data = Inputs(spark, data_dir)
    return data.search().nearest_in_scope(data.probes()).select(*MATCH_COLUMNS)


MULTI_PROBE_SEARCH_SQL = f"""
WITH pairs AS (
    SELECT query_id, series_id, {sql.DISTANCE} AS distance, {sql.votes(reach=1)} AS votes
    FROM {sql.QUERIES} q, {sql.SERIES} s WHERE votes > 9
)
SELECT * FROM {sql.ranked("pairs")}
"""


def multi_probe_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search each query's cells and their adjacent cells to improve recall with the same grids."""
    data = Inputs(spark, data_dir)
    return data.search().nearest(data.probes(), reach=1).select(*MATCH_COLUMNS, "votes")


ANTICORRELATED_SEARCH_SQL = f"""
WITH mirrored AS (SELECT query_id, list_transform(points, lambda x: -x) AS points FROM {sql.QUERY_SHAPES}),
pairs AS (
    SELECT query_id, series_id, {sql.DISTANCE} AS distance, -list_dot_product(q.z, s.z) / 256 AS correlation
    FROM {sql.with_sketch(sql.with_znormalized("mirrored"))} q, {sql.SERIES} s WHERE {sql.votes()} > 9
)
SELECT * FROM {sql.ranked("pairs")}
"""


def anticorrelated_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series that are negatively correlated with each query by searching for the negated query."""
    data = Inputs(spark, data_dir)
    negated_probes_df = data.encoder.probes(
        data.queries.withColumn("points", negate(F.col("points")))
    )
    return (
        data.search()
        .nearest(negated_probes_df)
        .select(*MATCH_COLUMNS, (-F.col("correlation")).alias("correlation"))
    )


WIDENING_SEARCH_SQL = f"""
WITH pairs AS (
    SELECT query_id, series_id, cell_width, {sql.DISTANCE} AS distance
    FROM {sql.QUERIES} q, {sql.SERIES} s, (VALUES (2), (4), (8), (16)) t(cell_width)
    WHERE {sql.votes("cell_width")} > 9
    QUALIFY cell_width = 16 OR count(*) OVER (PARTITION BY query_id, cell_width) >= 10
),
narrowest AS (SELECT * FROM pairs QUALIFY cell_width = min(cell_width) OVER (PARTITION BY query_id))
SELECT * FROM {sql.ranked("narrowest")}
"""


def widening_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's matches at the smallest cell width (2, 4, 8 or 16) with at least ten candidates, else 16."""
    data = Inputs(spark, data_dir)
    return (
        data.search()
        .nearest_widening(data.probes())
        .select(*MATCH_COLUMNS, F.col("cell_width").cast("int"))
    )


def warped_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-rank a relaxed candidate set by dynamic time warping (DTW) distance to match slightly time-shifted series."""
    data = Inputs(spark, data_dir)
    return (
        data.search()
        .nearest_warped(data.probes())
        .select(*MATCH_COLUMNS)
        .withColumnRenamed("distance", "warped")
    )


def _search_stored_index(data: Inputs, as_text: bool = False) -> Store:
    paths = (
        data.stored_index().store.path,
        data.path(SERIES),
        data.path(QUERIES),
        data.scratch("result"),
    )
    return searching.search_index(data.spark, *paths, as_text=as_text)
