"""Tests for input readers and the versioned output store."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shapegrid.functions.arrays import create_local_df
from shapegrid.plans import collection, maintenance
from shapegrid.sources.random_walks import generate_random_walks
from shapegrid.sources.store import Store, TableWrite, publish
from shapegrid.sources.tables import QUERIES, SERIES


def pairs(spark, *rows):
    return create_local_df(spark, "key string, value int", rows)


def test_reader_snapshot_is_isolated_from_later_writes(spark, tmp_path):
    first = publish(
        spark, str(tmp_path), {"rows": pairs(spark, ("a", 1))}, note="first"
    )
    publish(spark, str(tmp_path), {"rows": pairs(spark, ("b", 2))})
    assert (
        first.read("rows").collect()
        == Store.open(spark, str(tmp_path), 1).read("rows").collect()
        == [("a", 1)]
    )
    latest = Store.open(spark, str(tmp_path))
    assert (latest.version, latest.properties, latest.read("rows").collect()) == (
        2,
        {},
        [("b", 2)],
    )


def test_compaction_does_not_restore_superseded_rows(spark, tmp_path):
    store = publish(
        spark,
        str(tmp_path),
        {"rows": pairs(spark, ("a", 1), ("b", 2), (None, 3), ("c", 4))},
    )
    keys_df = pairs(spark, ("a", 0), ("b", 0), (None, 0)).select("key")
    store = store.commit(TableWrite("rows", pairs(spark, ("a", 5)), supersedes=keys_df))
    store = store.commit(TableWrite("rows", pairs(spark, ("b", 6))))
    compacted = maintenance.compact_output(spark, store.path)
    assert len(compacted.folders("rows")) == 1
    for snapshot in (store, compacted):
        assert sorted(snapshot.read("rows").collect()) == [("a", 5), ("b", 6), ("c", 4)]


def test_incremental_compaction_bounds_part_count_and_preserves_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shapegrid.sources.store.PARTS_PER_FOLD", 3)
    expected = {key: 0 for key in "abcdefg"}
    store = publish(spark, str(tmp_path), {"rows": pairs(spark, *expected.items())})
    (base_part,) = store.folders("rows")
    for step in range(1, 20):
        upsert_key, delete_key = "abcde"[step % 5], "cdf"[step % 3]
        keys_df = pairs(spark, (upsert_key, 0), (delete_key, 0)).select("key")
        store = store.fold_recent().commit(
            TableWrite("rows", pairs(spark, (upsert_key, step)), supersedes=keys_df)
        )
        expected = {
            key: value for key, value in expected.items() if key != delete_key
        } | {upsert_key: step}
        assert sorted(store.read("rows").collect()) == sorted(expected.items())
        assert store.folders("rows")[0] == base_part
        assert max(len(store.folders(table)) for table in store.tables) <= 7
    assert len(store.folders("rows")) <= 4


def test_failed_write_publishes_no_tables(spark, tmp_path):
    failing_df = spark.range(1).select(
        F.raise_error("disk full").cast("int").alias("value")
    )
    with pytest.raises(Exception, match="disk full"):
        publish(
            spark, str(tmp_path), {"good": pairs(spark, ("a", 1)), "bad": failing_df}
        )
    assert "good" not in Store.open(spark, str(tmp_path))


def test_conflicting_commit_fails(spark, tmp_path):
    snapshot = Store.open(spark, str(tmp_path))
    snapshot.commit(winner="first")
    with pytest.raises(FileExistsError):
        snapshot.commit(winner="second")
    assert Store.open(spark, str(tmp_path)).properties == {"winner": "first"}


def test_open_resolves_latest_version(spark, tmp_path):
    for expected in range(1, 20):
        assert Store.open(spark, str(tmp_path)).commit().version == expected


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_collection_requires_only_id_and_points_columns(spark, tmp_path, file_format):
    path = str(tmp_path / f"series.{file_format}")
    spark.createDataFrame(
        [(7, [1.5, 0.1])], "series_id long, points array<double>"
    ).write.save(path, file_format)
    assert SERIES.read(spark, path).collect() == [(7, None, None, [1.5, 0.1])]
    with pytest.raises(ValueError, match="dataset, recorded_at"):
        SERIES.read(spark, path, strict=True)
    with pytest.raises(ValueError, match="query_id"):
        QUERIES.read(spark, path)


def test_ingest_text_parses_series_and_quarantines_malformed_lines(spark, tmp_path):
    # Synthetic input with one deliberately truncated line.
    (tmp_path / "export.txt").write_text(
        "(1,[1,2.5,1e39,-1e99999999999,1e-60])\n\n(2,[1,\n"
    )
    output = collection.ingest_text(
        spark, str(tmp_path / "export.txt"), str(tmp_path / "out")
    )
    series_df = SERIES.read(spark, output.path).select("series_id", "points")
    assert series_df.collect() == [(1, [1, 2.5, float("inf"), float("-inf"), 0])]
    (invalid_row,) = output.read("quarantine").collect()
    assert invalid_row.raw_text == "(2,[1," and invalid_row.file_name.endswith(
        "export.txt"
    )


def test_random_walks_depend_on_seed_but_not_partitioning(spark):
    single_df = spark.range(50, numPartitions=1)
    partitioned_df = spark.range(50, numPartitions=7)
    assert sorted(generate_random_walks(single_df).collect()) == sorted(
        generate_random_walks(partitioned_df).collect()
    )
    seed1_df, seed2_df = (
        generate_random_walks(single_df, seed=seed).select("points") for seed in (1, 2)
    )
    assert seed1_df.intersect(seed2_df).isEmpty()
