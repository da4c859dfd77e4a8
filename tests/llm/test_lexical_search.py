"""Test that stratified BM25 search returns the same ranking as scoring every document."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shapegrid.llm import lexical_search, queries
from shapegrid.llm.lexical_search import LexicalIndex, BM25Params
from tests.llm import brute_force, made_up
from tests.support import assert_same_rows, run_sql


def items(spark, rows):
    return made_up.table(spark, rows, item_id=pa.string(), text=pa.string())


def make_edge_case_corpus() -> list[tuple]:
    """Return a corpus in which a third of the rows are duplicates that tie on score and share a stratum."""
    rows = [
        (i, made_up.prose(i, 1 + i % 90) if i % 3 else "Ka-LO,mi ka")
        for i in range(450)
    ]
    return [*rows, *made_up.make_edge_case_rows(long_words=5000), (None, "ka lo mi ka")]


def edge_case_documents() -> list[tuple]:
    rows = [(f"item {i}", made_up.prose(500 + i, 1 + i)) for i in range(12)]
    rows += [(f"odd {i}", text) for i, text in enumerate(made_up.EDGE_CASE_TEXTS)]
    rows += [
        ("twice", "ka"),
        ("twice", "ka"),
        ("twice", "MI"),
        (None, "lo lo"),
        ("unknown", "zzz"),
        ("case", "École"),
    ]
    return [
        *rows,
        ("long", made_up.prose(902, 5000)),
        ("repeats", made_up.prose(904, 30)),
    ]


def assert_ranking_matches_brute_force(index, documents, query_rows, k, **scoring):
    actual = index.search(items(index.strata.sparkSession, query_rows), k).collect()
    assert made_up.to_sorted_tuples(actual) == made_up.to_sorted_tuples(
        brute_force.ranked(documents, query_rows, k, **scoring)
    )


def test_reopened_index_ranks_edge_case_rows(spark, tmp_path):
    LexicalIndex.build(
        made_up.documents(spark, make_edge_case_corpus()),
        str(tmp_path),
        BM25Params(12, 75),
    )
    index = LexicalIndex.open(spark, str(tmp_path))
    assert_ranking_matches_brute_force(
        index,
        make_edge_case_corpus(),
        edge_case_documents(),
        200,
        k1_tenths=12,
        b_percent=75,
    )


def test_edge_case_rows_with_small_segments_and_blocks_without_broadcast(
    scattered, tight_limits, monkeypatch
):
    monkeypatch.setattr(lexical_search, "SEGMENT_BYTES", 600)
    monkeypatch.setattr(lexical_search, "QUERIES_PER_BLOCK", 10)
    index = LexicalIndex.build(made_up.documents(scattered, make_edge_case_corpus()))
    assert_ranking_matches_brute_force(
        index, make_edge_case_corpus(), edge_case_documents(), 5
    )


def test_duplicate_rows_are_distributed_across_segments(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SEGMENT_BYTES", 2500)
    index = LexicalIndex.build(made_up.documents(spark, [(7, "same text")] * 3000))
    segment_sizes = [
        row[0]
        for row in index.postings.where("term IS NULL")
        .select(F.size("doc_ids"))
        .collect()
    ]
    assert sum(segment_sizes) == 3000 and max(segment_sizes) < 150


def test_prunes_strata_that_cannot_reach_top_k(spark, monkeypatch):
    visit_counts = []
    original_visit = lexical_search._QueryBatch.visit

    def spy_visit(batch, visits_df, k):
        visit_counts.append(visits_df.count())
        return original_visit(batch, visits_df, k)

    monkeypatch.setattr(lexical_search._QueryBatch, "visit", spy_visit)
    rows = [(i, ("needle " if i % 2 else "") + "hay " * i) for i in range(400)]
    index = LexicalIndex.build(made_up.documents(spark, rows))
    assert_ranking_matches_brute_force(index, rows, [("short ones win", "needle")], 5)
    assert index.strata.count() > 90 and visit_counts == [
        lexical_search.STRATA_IN_FIRST_WAVE
    ]


def test_breaks_ties_by_doc_id_across_strata(spark):
    rows = [(-i, ("needle " if i % 2 else "") + "hay " * i) for i in range(60)]
    index = LexicalIndex.build(
        made_up.documents(spark, rows), scoring=BM25Params(k1_tenths=0)
    )
    assert_ranking_matches_brute_force(
        index, rows, [("all tie", "needle")], 2, k1_tenths=0
    )


def test_empty_inputs_and_invalid_parameters(spark):
    assert (
        LexicalIndex.build(made_up.documents(spark, []))
        .search(items(spark, [("a", "ka")]))
        .isEmpty()
    )
    index = LexicalIndex.build(made_up.documents(spark, [(1, "ka")]))
    assert index.search(items(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="at least 1"):
        index.search(items(spark, []), k=0)
    with pytest.raises(ValueError, match="between 0 and 100"):
        BM25Params(b_percent=101)


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries.BENCHMARK_RETRIEVAL_SQL, sample_dir)
    assert len(expected) > 0
    assert_same_rows(queries.benchmark_retrieval(spark, sample_dir), expected)
