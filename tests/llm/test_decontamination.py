"""Tests that winnowing finds every occurrence of every benchmark window, with no false positives."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shapegrid.llm import decontamination, queries
from shapegrid.llm.decontamination import find_contamination, winnow
from shapegrid.llm.expressions import bound
from tests.brute_force import rows as stored_rows
from tests.llm import brute_force, made_up
from tests.support import assert_same_rows, find_plan_nodes, run_sql


def search(spark, rows, items, **options):
    benchmark = made_up.table(spark, items, item_id=pa.int64(), text=pa.string())
    return find_contamination(
        made_up.documents(spark, rows), benchmark, **options
    ).collect()


def assert_matches_brute_force(actual, rows, items, window=10):
    results = brute_force.compute_contamination(
        [text for _, text in rows], items, window
    )
    expected = [
        (doc_id, *result, result[1] > 0)
        for (doc_id, _), result in zip(rows, results, strict=True)
    ]
    assert made_up.to_sorted_tuples(
        (*row[:4], row.contaminated) for row in actual
    ) == made_up.to_sorted_tuples(expected)
    assert all(
        sum(span.end - span.start for span in row.spans) == row.n_hit for row in actual
    )


def test_edge_case_rows_and_window_length_boundary(spark):
    item_words = [f"w{i}" for i in range(30)]
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[:10])),
        (9, " ".join(item_words[:10])),
        (3, "TWO words"),
        (4, "École"),
    ]
    items += [
        (5, None),
        (6, "?!"),
        (None, "one"),
        (7, made_up.prose(902, 60_000)[-200:]),
        (8, made_up.prose(906, 12)),
    ]
    rows = [
        (1, f"a b {', '.join(item_words[:10]).upper()} c {'_'.join(item_words[18:])}"),
        (2, " ".join(item_words[5:14])),
    ]
    rows += made_up.make_edge_case_rows()
    actual = search(spark, rows, items)
    assert_matches_brute_force(actual, rows, items)
    by_id = {row.doc_id: row for row in actual}
    assert (by_id[1].item_ids, by_id[1].spans) == (["10", "9"], [(2, 12), (13, 25)])
    assert not by_id[2].contaminated and by_id[2**63 - 1].contaminated


@pytest.mark.parametrize("window", [3, 10])
def test_repetitive_texts_with_tied_hashes(
    scattered, tight_limits, monkeypatch, window
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_FINGERPRINTS", 0)
    rng = random.Random(window)
    rows = [(i, " ".join(rng.choices("aab", k=i))) for i in range(90)] + [
        (99, "a " * 40)
    ]
    items = [
        (length, " ".join(rng.choices("ab", k=length)))
        for length in (2, 3, 5, 7, 9, 10, 11, 25)
    ]
    items += [(100 + i, "a " * 10) for i in range(8)]
    assert_matches_brute_force(
        search(scattered, rows, items, window=window), rows, items, window
    )


def test_empty_tables(spark):
    assert [row[:3] for row in search(spark, [(1, "some words")], [])] == [(1, 2, 0)]
    assert search(spark, [], [(1, "some words")]) == []


def test_winnow_keeps_about_a_third_of_hashes(spark):
    words = made_up.documents(spark, [(1, made_up.prose(1, 3000))]).select(
        F.split("text", " ").alias("words")
    )
    fingerprints = words.select(
        bound(F.col("words"), lambda bound_words: winnow(bound_words, 10))
    ).first()[0]
    assert 900 < len(fingerprints) < 1100


def test_sample_corpus_matches_brute_force_and_sql(spark, sample_dir):
    rows = stored_rows(sample_dir, "documents")
    items = [
        (row["item_id"], row["text"]) for row in stored_rows(sample_dir, "benchmark")
    ]
    results = brute_force.compute_contamination([row["text"] for row in rows], items)
    expected = [
        (
            row["doc_id"],
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for row, (n_words, n_hit, ids) in zip(rows, results, strict=True)
    ]
    actual = queries.benchmark_contamination(spark, sample_dir)
    assert sorted(actual.collect()) == sorted(expected)
    assert_same_rows(actual, run_sql(queries.BENCHMARK_CONTAMINATION_SQL, sample_dir))
    assert any(row[-1] for row in expected)


def test_instruction_shared_by_all_items_is_joined_once_per_document(
    spark, monkeypatch
):
    join_row_counts = []
    materialize = decontamination.materialize

    def materialize_with_metrics(df):
        result = materialize(df)
        join_nodes = (
            node
            for strategy in ("SortMerge", "BroadcastHash")
            for node in find_plan_nodes(df, f"{strategy}JoinExec")
        )
        join_row_counts.extend(
            node.metrics().apply("numOutputRows").value() for node in join_nodes
        )
        return result

    monkeypatch.setattr(decontamination, "materialize", materialize_with_metrics)
    instruction = " ".join(f"step{i}" for i in range(20))
    num_docs = 2000
    documents = made_up.documents(
        spark, [(i, f"text{i} {instruction}") for i in range(num_docs)]
    )
    items = documents.selectExpr(
        "doc_id AS item_id", "replace(text, 'text', 'item') AS text"
    )
    actual = materialize_with_metrics(
        find_contamination(documents, items).selectExpr("n_hit", "size(item_ids)")
    )
    assert actual.collect() == [(20, num_docs)] * num_docs
    assert 0 < max(join_row_counts) < 50 * num_docs
