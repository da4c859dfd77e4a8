"""Tests for skew handling, query plans and scratch directory configuration when running on a cluster."""

from __future__ import annotations

from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shapegrid.operators import bands, components, joins
from shapegrid.operators.exact_search import ExactSearch
from shapegrid.operators.ranking import rankable_over_time
from shapegrid.operators.tiles import tile
from shapegrid.queries import candidates, searching
from shapegrid.queries.inputs import Inputs
from shapegrid.runtime import new_scratch_path, get_shared_dir
from tests import brute_force
from tests.support import assert_same_rows, physical_plan, run_sql


def create_skewed_df(spark, count, key):
    """Create a DataFrame with a third of its rows in bucket 0 and the rest spread across small buckets."""
    return spark.range(count).select(
        F.col("id").alias(key),
        F.expr("if(id % 3 = 0, 0, id % 200 + 1)").alias("bucket"),
    )


def test_tiles_have_bounded_size_and_contain_each_pair_once(spark):
    queries = create_skewed_df(spark, 600, "query_id")
    series = create_skewed_df(spark, 3000, "series_id")
    tiling = tile(queries, series, tile_rows=64)
    for side in (tiling.queries, tiling.series):
        assert side.groupBy("tile").count().agg(F.max("count")).first()[0] < 2 * 64
    assert_same_rows(tiling.join(), queries.join(series, "bucket").drop("bucket"))


@pytest.mark.parametrize("stored_count", [1500, 900])
def test_self_join_emits_each_pair_once_without_shuffling_symmetric_tiles(
    spark, stored_count
):
    def list_pairs(query_block, series_block, mask):
        rows, cols = np.nonzero(mask)
        return query_block["query_id"][rows], series_block["series_id"][cols]

    queries = create_skewed_df(spark, 1500, "query_id")
    series = create_skewed_df(spark, stored_count, "series_id")
    tilings = triangular_tiling, _ = [
        tile(queries, series, 32, is_triangular) for is_triangular in (True, False)
    ]
    pairs = triangular_tiling.apply(
        list_pairs, "query_id bigint, series_id bigint"
    ).checkpoint()
    assert_same_rows(pairs, triangular_tiling.join())
    ordered = pairs.selectExpr(
        "least(query_id, series_id) AS query_id",
        "greatest(query_id, series_id) AS series_id",
    )
    expected = (
        queries.join(series, "bucket").where("query_id <= series_id").drop("bucket")
    )
    assert_same_rows(ordered.where(F.col("series_id") < stored_count), expected)
    triangular_count, full_count = (
        t.queries.unionAll(t.series).where("bucket = 0").count() for t in tilings
    )
    assert triangular_count < 0.6 * full_count


def test_single_table_tiling_replicates_rows_once_per_tile(spark):
    def list_pairs(query_block, series_block, mask):
        rows, cols = np.nonzero(mask)
        return tuple(
            np.sort(
                [query_block["query_id"][rows], series_block["series_id"][cols]], axis=0
            )
        )

    series = create_skewed_df(spark, 900, "series_id")
    tiling = tile(
        None,
        series.unionAll(spark.range(1000, 1100).selectExpr("id", "id")),
        256,
        min_series=2,
    )
    expected = (
        create_skewed_df(spark, 900, "query_id")
        .join(series, "bucket")
        .where("query_id <= series_id")
        .drop("bucket")
    )
    assert_same_rows(
        tiling.apply(list_pairs, "query_id bigint, series_id bigint"), expected
    )
    # The skewed bucket (300 rows) is split into two groups, so each of its rows appears in two tiles.
    assert tiling.series.count() == 600 + 2 * 300


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, tight_limits, how):
    facts = create_skewed_df(spark, 900, "fact").withColumn(
        "bucket", F.nullif("bucket", F.lit(2))
    )
    dimension = spark.range(150).select(
        F.col("id").alias("bucket"), (F.col("id") * 2).alias("value")
    )
    assert_same_rows(
        joins.join_dimension(facts, dimension, "bucket", how),
        facts.join(dimension, "bucket", how),
    )


def test_connected_components_of_long_chain_and_large_star(
    spark, monkeypatch, tight_limits
):
    chain = np.random.default_rng(0).permutation(600).tolist()
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((-1, leaf) for leaf in range(1000, 1400)),
        (5000, 5001),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    monkeypatch.setattr(components, "LINKS_PER_CONTRACTION", 40)
    nodes_by_component = defaultdict(list)
    graph = session.createDataFrame(
        pa.table(list(zip(*edges, strict=True)), ["a", "b"])
    )
    for node, component in components.connected_components(graph).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, brute_force.components(edges))
    )


def test_pruning_duplicates_preserves_point_in_time_top_k(spark):
    times = np.random.default_rng(0).integers(1000, size=5000)
    duplicates = pa.table(
        {"series_id": np.arange(5000), "shape": np.arange(5000) % 2, "time": times}
    )
    pruned = rankable_over_time(
        spark.createDataFrame(duplicates).coalesce(1), 3, "shape"
    ).toPandas()
    assert len(pruned) < 100
    for cutoff in (0, 1, 10, 500, 999):
        actual, expected = (
            pdf[pdf.time <= cutoff].groupby("shape").series_id.nsmallest(3)
            for pdf in (pruned, duplicates.to_pandas())
        )
        assert actual.tolist() == expected.tolist()


def test_deeper_bands_give_the_same_results(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(bands, "PAIRS_PER_SHUFFLED_ROW", 0)
    assert_same_rows(
        candidates.candidate_pairs(spark, odd_dir),
        run_sql(candidates.CANDIDATE_PAIRS_SQL, odd_dir),
    )
    assert_same_rows(
        searching.matches_per_query(spark, odd_dir),
        run_sql(searching.MATCHES_PER_QUERY_SQL, odd_dir),
    )


def test_encoding_shuffles_once_without_points_column(spark, sample_dir):
    plan = physical_plan(Inputs(spark, sample_dir).members())
    (exchange,) = (node for node in plan.split("\n\n")[1:] if ") Exchange" in node)
    assert "points" not in exchange
    assert plan.count(") ArrowEvalPython") == 1


def test_searches_avoid_cross_joins_and_limit_before_shuffle(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    ranked = [
        inputs.search().nearest(inputs.probes()),
        ExactSearch(inputs.usable_series()).nearest(inputs.usable_queries()),
    ]
    for plan in map(physical_plan, ranked):
        assert "Cartesian" not in plan and "NestedLoop" not in plan
        assert "row_number(), 10, Partial" in plan


def test_initial_search_runs_bounded_number_of_jobs(spark, sample_dir):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "first search")
    try:
        searching.build_and_search(spark, sample_dir)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("first search")) <= 33


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "anything").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_shared_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=sc, conf={}))
