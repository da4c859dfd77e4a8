"""Tests that batches too large to broadcast match the same rows in a bucketed index, without shuffling the index."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from shapegrid.index import ZONING_BY_TABLE, GridIndex
from shapegrid.operators import joins
from shapegrid.operators.buckets import BucketedTable, choose_bucket_count
from shapegrid.operators.grid_search import GridSearch
from shapegrid.plans import indexing, maintenance
from shapegrid.queries.inputs import Inputs
from shapegrid.sources.random_walks import generate_random_walks
from shapegrid.sources.tables import CHANGES, SERIES
from tests.support import (
    assert_same_rows,
    crash_before_publishing,
    find_plan_nodes,
    rows_scanned,
)


@pytest.fixture(scope="module")
def bucketed(spark, new_odd_index) -> GridIndex:
    return maintenance.bucket_index(spark, new_odd_index())


@pytest.fixture
def moved(spark, bucketed, tmp_path) -> GridIndex:
    return GridIndex.open(
        spark, shutil.copytree(bucketed.store.path, str(tmp_path / "index"))
    )


@pytest.fixture
def no_broadcast(monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)


def count_bucketed_scans_and_shuffles(df) -> tuple[int, int]:
    """Count the bucketed scans in the executed plan and the shuffles downstream of them."""
    scan_count = sum(
        scan.bucketedScan() for scan in find_plan_nodes(df, "FileSourceScanExec")
    )
    return scan_count, sum(
        "SelectedBucketsCount" in node.treeString()
        for node in find_plan_nodes(df, "ShuffleExchangeExec")
    )


def run_and_verify_lookup(index: GridIndex, table: str):
    """Look up a table's even keys, check the result against a plain filter, and return it."""
    key = ZONING_BY_TABLE[table].key
    expected = index.stored(table).where(F.col(key) % 2 == 0)
    keys = expected.select(key).checkpoint()
    actual = index.matching(table, keys, keys.count())
    assert_same_rows(actual, expected.select(*actual.columns))
    return actual


@pytest.mark.parametrize("table", ZONING_BY_TABLE)
def test_bucketed_join_does_not_shuffle_index(bucketed, no_broadcast, table):
    assert count_bucketed_scans_and_shuffles(
        run_and_verify_lookup(bucketed, table)
    ) == (1, 0)


def test_small_lookup_still_uses_zone_pruning(bucketed):
    assert count_bucketed_scans_and_shuffles(
        run_and_verify_lookup(bucketed, "bands")
    ) == (0, 0)


@pytest.mark.parametrize("threshold", [0.6, 0.3])
def test_large_batch_matches_unbucketed_search(
    spark, odd_dir, bucketed, monkeypatch, threshold
):
    queries = Inputs(spark, odd_dir).probes().checkpoint()
    series = SERIES.read(spark, SERIES.path(odd_dir))
    expected = (
        GridSearch(bucketed.members(), series, bucketed.grid)
        .nearest(queries, threshold)
        .toArrow()
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    with rows_scanned() as scanned:
        assert_same_rows(bucketed.search(series).nearest(queries, threshold), expected)
    assert len(expected) > 0 and scanned("/rows") > 0
    assert scanned(("/members", "/postings", "/bands")) == 0


def test_bucketed_tables_are_still_used_after_append(
    spark, moved, no_broadcast, tmp_path
):
    new_series = generate_random_walks(
        spark.range(10**9, 10**9 + 20).toDF("series_id"), moved.grid.length
    )
    new_series.write.parquet(str(tmp_path / "more"))
    updated = indexing.append_to_index(spark, str(tmp_path / "more"), moved.store.path)
    for table in ("members", "bands"):
        actual = run_and_verify_lookup(updated, table)
        assert count_bucketed_scans_and_shuffles(actual) == (1, 0)
        assert not actual.where(F.col("series_id").between(10**9, 10**9 + 20)).isEmpty()


def test_stale_bucketed_tables_are_skipped_until_rebuilt(
    spark, odd_dir, moved, monkeypatch, caplog
):
    updated = maintenance.update_index(spark, moved.store.path, CHANGES.path(odd_dir))
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert count_bucketed_scans_and_shuffles(
        run_and_verify_lookup(updated, "bands")
    ) == (0, 0)
    assert "out of date" in caplog.text
    assert count_bucketed_scans_and_shuffles(
        run_and_verify_lookup(updated.bucketed(), "bands")
    ) == (1, 0)


def test_lookup_returns_no_duplicates_after_clustering(moved, no_broadcast):
    assert count_bucketed_scans_and_shuffles(
        run_and_verify_lookup(maintenance.clustered(moved), "postings")
    ) == (0, 0)


def test_bucketing_is_idempotent_and_atomic(spark, moved):
    assert maintenance.bucket_index(spark, moved.store.path).version == moved.version
    postings_metadata = moved.store.properties["bucketed"]["postings"]
    with crash_before_publishing(moved.store.path):
        moved.bucketed(
            rows_per_bucket=postings_metadata["rows"]
            // (2 * postings_metadata["buckets"])
        )
    assert (
        GridIndex.open(spark, moved.store.path).store.properties
        == moved.store.properties
    )
    assert spark.sql("SHOW TABLES LIKE 'shapegrid_*'").isEmpty()


def test_skewed_key_is_salted_across_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    table = BucketedTable(str(tmp_path / "it's 100% [odd]"), df.schema, "key", 16)
    table.write(df)
    actual = table.matching(spark.range(-5, 30_000).toDF("key")).withColumn(
        "task", F.spark_partition_id()
    )
    assert_same_rows(actual.drop("task"), df)
    partition_sizes = actual.groupBy("task").count()
    assert max(size for _, size in partition_sizes.collect()) < 1.5 * 30_000 / 16
    # The groupBy does shuffle, which confirms that the other tests would detect a shuffle.
    assert count_bucketed_scans_and_shuffles(partition_sizes) == (1, 1)


def test_empty_table_returns_no_matches(spark, tmp_path):
    df = spark.range(0)
    table = BucketedTable(
        str(tmp_path / "empty"), df.schema, "id", choose_bucket_count(spark, 0)
    )
    table.write(df)
    assert table.matching(spark.range(5)).collect() == []
    with pytest.raises(ValueError, match="at least one row"):
        choose_bucket_count(spark, 10, 0)
