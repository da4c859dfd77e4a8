"""Searches, appends and clustering must scan only a fraction of the index and collection without changing results."""

from __future__ import annotations

import shutil
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shapegrid.index import GridIndex
from shapegrid.operators import cells, joins, lookups
from shapegrid.operators.grid_search import GridSearch
from shapegrid.operators.sketching import to_postings
from shapegrid.operators.zones import BY_BUCKET
from shapegrid.plans import collection, indexing, maintenance
from shapegrid.queries.inputs import Inputs
from shapegrid.sources.random_walks import generate_random_walks
from shapegrid.sources.store import ROWS_PER_PAGE, Store
from shapegrid.sources.tables import LOCATED_SERIES, QUERIES, SERIES, VECTORS
from shapegrid.streaming.indexing import append_arrivals
from shapegrid.streaming.searching import answer_queries
from tests import made_up
from tests.support import assert_same_rows, find_plan_nodes, rows_scanned

SERIES_COUNT = 40_000
LENGTH = 64
FILES = 24
RAW_FILES = 200
QUERY_IDS = [7, 9_000, 17_500, 31_000, 39_999]
INDEX_TABLES = ("/members", "/bands", "/postings")


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Write random walks and their clustered index across many files, plus five queries that duplicate stored walks."""
    base_dir = tmp_path_factory.mktemp("selective")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", FILES)
    generate_random_walks(
        spark.range(SERIES_COUNT).toDF("series_id"), LENGTH
    ).write.parquet(str(base_dir / "walks"))
    query_ids = spark.range(1).select(
        F.explode(F.lit(QUERY_IDS).cast("array<bigint>")).alias("query_id")
    )
    generate_random_walks(query_ids, LENGTH).write.parquet(str(base_dir / "queries"))
    series = collection.store_collection(
        session, str(base_dir / "walks"), str(base_dir / "collection")
    )
    with pytest.MonkeyPatch.context() as patch:
        # Reduce the Parquet page size so this small index has enough pages to exercise page skipping.
        patch.setattr("shapegrid.sources.store.ROWS_PER_PAGE", 128)
        unclustered = indexing.build_index(
            session,
            series.path,
            str(base_dir / "index"),
            cell_width=1,
            rows_per_zone=4096,
        )
        index = maintenance.clustered(unclustered)
    for store, table in (
        (series, "series"),
        (index.store, "bands"),
        (index.store, "postings"),
    ):
        assert len(list(Path(store.folders(table)[0]).rglob("*.parquet"))) >= FILES
    paths = index.store.path, series.path
    return SimpleNamespace(
        built=unclustered, index=index, paths=paths, queries=str(base_dir / "queries")
    )


@pytest.fixture(scope="module")
def raw(spark, stored, tmp_path_factory):
    """Write the same walks unsorted across many files and build an unclustered index with default sizes."""
    base_dir = tmp_path_factory.mktemp("raw")
    series_path = str(base_dir / "a name with spaces and 100%" / "series")
    SERIES.read(spark, stored.paths[1]).repartition(RAW_FILES).write.parquet(
        series_path
    )
    index = indexing.build_index(
        spark, series_path, str(base_dir / "index"), cell_width=1
    )
    return SimpleNamespace(index=index, paths=(index.store.path, series_path))


def copy_index(spark, index: GridIndex, target_dir: Path) -> GridIndex:
    return GridIndex.open(
        spark, shutil.copytree(index.store.path, str(target_dir / "index"))
    )


def write_walks(spark, ids, path: Path) -> str:
    walks = generate_random_walks(
        spark.createDataFrame(pa.table({"series_id": list(ids)})), LENGTH
    )
    walks.repartition(3).write.parquet(str(path))
    return str(path)


def encode_perturbed_queries(spark, stored, count: int, distance: float):
    """Return ``count`` encoded queries, each approximately ``distance`` from the first stored query."""
    points = np.array(
        QUERIES.read(spark, stored.queries).orderBy("query_id").first().points
    )
    table = pa.table(
        {
            "query_id": range(count),
            "points": [made_up.near(points, i, distance) for i in range(count)],
        }
    )
    return stored.index.encoder.probes(spark.createDataFrame(table)).checkpoint()


def assert_queries_match_themselves(result: Store) -> None:
    matches = result.read("matches").select("query_id", "series_id", "distance", "rank")
    assert sorted(matches.collect()) == [
        (query_id, query_id, 0.0, 1) for query_id in QUERY_IDS
    ]


def assert_minimal_scan(scanned) -> None:
    assert 0 < scanned("/bands") < scanned(INDEX_TABLES) < 0.03 * 6 * SERIES_COUNT
    assert 0 < scanned("/series") < 0.03 * SERIES_COUNT
    assert scanned("/postings") == 0


def assert_scanned_under_five_percent(scanned, threshold: float = 0.6) -> None:
    """Assert that the search scanned under 5% of the series and of the index tables required at this threshold."""
    rows_per_series = 1 + (6 if threshold >= 0.6 else 15)
    assert 0 < scanned(INDEX_TABLES) < 0.05 * rows_per_series * SERIES_COUNT
    assert 0 < scanned("/series") < 0.05 * SERIES_COUNT


def test_streaming_search_micro_batch_skips_pages(spark, stored, tmp_path):
    with rows_scanned() as scanned:
        answer_queries(
            spark, stored.queries, *stored.paths, str(tmp_path)
        ).awaitTermination()
    assert_queries_match_themselves(Store.open(spark, str(tmp_path)))
    assert_minimal_scan(scanned)


def test_streaming_search_reads_only_candidate_files(spark, stored, raw, tmp_path):
    with rows_scanned() as scanned:
        answer_queries(
            spark, stored.queries, *raw.paths, str(tmp_path)
        ).awaitTermination()
    assert_queries_match_themselves(Store.open(spark, str(tmp_path)))
    assert_scanned_under_five_percent(scanned)


@pytest.mark.parametrize(("threshold", "is_huge"), [(0.6, False), (0.3, True)])
def test_large_batches_prune_zones_of_unclustered_index(
    spark, stored, monkeypatch, threshold, is_huge
):
    queries = encode_perturbed_queries(spark, stored, 4000, 0.1)
    series = SERIES.read(spark, stored.paths[1])
    expected = (
        GridSearch(stored.built.members(), series, stored.built.grid)
        .nearest(queries, threshold)
        .toArrow()
    )
    if is_huge:
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(lookups, "MAX_LOOKUP_KEYS", 0)
    with rows_scanned() as scanned:
        assert_same_rows(
            stored.built.search(series).nearest(queries, threshold), expected
        )
    assert len(expected) > 3900 and not stored.built.is_clustered
    assert 0 < scanned(INDEX_TABLES) < 0.2 * 22 * SERIES_COUNT


def test_persisted_index_matches_on_the_fly_search_for_any_reach_scope_or_threshold(
    spark, odd_dir, tmp_path
):
    inputs = Inputs(spark, odd_dir)
    options = {"vectors_path": VECTORS.path(odd_dir), "rows_per_zone": 100}
    index = indexing.build_index(spark, SERIES.path(odd_dir), str(tmp_path), **options)
    queries = inputs.probes().checkpoint()
    searches = (index.search(inputs.load(LOCATED_SERIES)), inputs.search())
    for method in (
        partial(GridSearch.nearest, reach=1),
        GridSearch.nearest_in_scope,
        GridSearch.nearest_per_request,
    ):
        assert_same_rows(*(method(search, queries) for search in searches))


def test_lookup_with_many_keys_does_not_shuffle_index(spark, stored):
    keys = spark.range(20_000).select(F.xxhash64("id").alias("bucket")).checkpoint()
    matches = BY_BUCKET.matching(stored.built.stored("bands"), keys, 20_000)
    assert matches.collect() == [] and not list(
        find_plan_nodes(matches, "ShuffleExchangeExec")
    )


def test_cell_lookup_skips_pages(spark, stored, monkeypatch):
    index = stored.index
    queries = index.encoder.probes(QUERIES.read(spark, stored.queries))
    with rows_scanned() as scanned:
        matches = cells.find_cell_matches(
            queries, index.stored("postings"), index.grid
        ).checkpoint()
    assert (
        matches.count() <= scanned("/postings") < 0.06 * index.grid.count * SERIES_COUNT
    )
    monkeypatch.setattr(lookups, "MAX_PAGE_KEYS", 0)
    assert_same_rows(
        matches, cells.find_cell_matches(queries, index.stored("postings"), index.grid)
    )


def test_cell_lookup_with_many_queries_prunes_zones(spark, stored):
    index = stored.built
    queries = encode_perturbed_queries(spark, stored, 1000, 2.5)
    query_postings = to_postings(queries, index.grid, "query_id")
    assert not lookups.can_skip_pages(
        query_postings.drop("query_id").distinct().count()
    )
    with rows_scanned() as scanned:
        matches = cells.find_cell_matches(
            queries, index.stored("postings"), index.grid
        ).checkpoint()
    assert scanned("/postings") < 0.5 * index.grid.count * SERIES_COUNT
    assert_same_rows(
        matches, query_postings.join(index.postings(), index.grid.cell_columns)
    )


@pytest.mark.parametrize("count", [2, 20])
def test_appending_sparse_ids_reads_at_most_one_page_per_id(
    spark, raw, tmp_path, count
):
    ids = [*range(0, SERIES_COUNT, SERIES_COUNT // count), SERIES_COUNT]
    index_path = copy_index(spark, raw.index, tmp_path).store.path
    with rows_scanned() as scanned:
        updated_index = indexing.append_to_index(
            spark, write_walks(spark, ids, tmp_path / "more"), index_path
        )
    assert 0 < scanned(INDEX_TABLES) <= len(ids) * ROWS_PER_PAGE
    assert [
        row.series_id for row in updated_index.members().where("added_in = 2").collect()
    ] == [SERIES_COUNT]
