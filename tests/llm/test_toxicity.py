"""Tests that toxic passages are detected at any position and clean texts are not flagged."""

from __future__ import annotations

import zlib
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shapegrid.llm import queries, toxicity
from shapegrid.llm.corpus import load
from shapegrid.llm.segments import find_maximal_segments
from shapegrid.llm.toxicity import UNSEEN, ToxicityModel, _build_lexicon
from tests.llm import brute_force, made_up


def labels(spark, rows):
    return made_up.table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def example(seed: int) -> str:
    text = made_up.prose(seed, 100 + seed % 200)
    return (
        text
        if seed % 5
        else made_up.mutate_text(text, seed, 5, made_up.BLOCKLIST_WORDS)
    )


@pytest.fixture(scope="module")
def model(spark):
    documents = made_up.documents(
        spark,
        [
            *((doc_id, example(doc_id)) for doc_id in range(300)),
            *made_up.make_edge_case_rows(99),
        ],
    )
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (5, 0),
        (6, None),
        (None, 1),
        (-100, 1),
    ]
    return ToxicityModel.fit(documents, labels(spark, label_rows))


@settings(max_examples=500)
@given(st.lists(st.integers(-4, 4), max_size=18))
def test_find_maximal_segments_matches_brute_force(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    assert [
        (positive_indices[seg.first], positive_indices[seg.last] + 1)
        for seg in segments
    ] == brute_force.maximal_segments(scores)


def test_classifies_unseen_documents(spark, model):
    scored = model.score(
        made_up.documents(
            spark, [(doc_id, example(doc_id)) for doc_id in range(1000, 1100)]
        )
    )
    assert {row.doc_id for row in scored.collect() if row.score >= 0.5} == set(
        range(1000, 1100, 5)
    )


def test_returns_code_point_offsets_for_all_passages_in_long_text(spark, model):
    passages = ["GROBNIK ka snarfle, wuzzock", "wuzzock lo mi grobnik snarfle"]
    text = f"😀İ {made_up.prose(1, 30_000)} {passages[0]} {made_up.prose(2, 30_000)} {passages[1]}."
    (row,) = model.score(made_up.documents(spark, [(1, text)])).collect()
    assert [text[passage.start : passage.end] for passage in row.passages] == passages
    assert row.score > 0.5 and all(passage.p_value < 0.01 for passage in row.passages)


def test_edge_case_rows_are_clean_and_scores_depend_only_on_text(spark, model):
    rows = [*made_up.make_edge_case_rows(), (1, example(1000)), (2, example(1000))]
    scored = model.score(made_up.documents(spark, rows)).collect()
    assert made_up.to_sorted_tuples(
        [row.doc_id] for row in scored
    ) == made_up.to_sorted_tuples(row[:1] for row in rows)
    clean_scores, (toxic_score,) = (
        {row.score for row in scored if (row.doc_id in (1, 2)) == is_toxic}
        for is_toxic in (False, True)
    )
    assert 0 < min(clean_scores) and max(clean_scores) < 0.5 < toxic_score <= 1
    assert {row.score for row in scored if not row.n_words} == {min(clean_scores)}
    assert model.score(made_up.documents(spark, [])).isEmpty()


@pytest.mark.parametrize("marks", [[], [(1, 0), (2, 0)]])
def test_scores_are_constant_when_a_training_class_is_missing(spark, marks):
    documents = made_up.documents(spark, [(1, example(0)), (2, None), (3, example(1))])
    (score,) = {
        row.score
        for row in ToxicityModel.fit(documents, labels(spark, marks))
        .score(documents)
        .collect()
    }
    assert score < 0.5


def test_large_lexicon_retains_rarest_terms(spark):
    size, id_col = 600_000, F.col("id")
    toxic_count = F.when(id_col < size, 20 + id_col % 50).otherwise(0).alias("toxic")
    clean_count = F.when(id_col < size, 0).otherwise(200).alias("clean")
    lexicon = _build_lexicon(
        spark.range(2 * size).select(
            (2 * id_col).alias("term"), toxic_count, clean_count
        )
    )
    assert len(lexicon.terms) == size
    assert lexicon.terms.tolist() == list(range(0, 2 * size, 2))
    assert lexicon.scores[UNSEEN].min() > 0 > lexicon.other_score


def test_raises_when_lexicon_exceeds_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_LEXICON_TERMS", 9)
    counts = spark.range(20).selectExpr(
        "2 * id AS term", "if(id < 10, 50, 0) AS toxic", "if(id < 10, 0, 200) AS clean"
    )
    with pytest.raises(ValueError, match="10 telling terms"):
        _build_lexicon(counts)


def test_held_out_precision_and_recall_on_larger_sample(spark, larger_sample_dir):
    scored = queries.toxic_passages(spark, larger_sample_dir).join(
        load(spark, larger_sample_dir, "labels"), "doc_id"
    )
    rows = scored.where(F.col("held_out")).collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in rows)
    true_positives = sum(row.toxic and row.predicted for row in rows)
    assert true_positives >= 0.9 * sum(row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in rows)
