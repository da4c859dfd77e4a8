"""Test that importance resampling selects text similar to the target and samples in proportion to weight."""

from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shapegrid.llm import queries
from shapegrid.llm.corpus import load
from shapegrid.llm.resampling import (
    FeatureConfig,
    ImportanceModel,
    gumbel_top_k,
    select_by_quality,
)
from tests.llm import made_up


def labels(spark, rows):
    return made_up.table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def test_rejects_low_quality_text_and_ranks_edge_case_rows(scattered):
    clean_rows = [(i, made_up.prose(i, 20 + i * 3)) for i in range(120)]
    low_quality_rows = [
        (i, made_up.make_low_quality_text(i, 60 + i)) for i in range(200, 230)
    ]
    label_rows = [
        (doc_id, int(doc_id < 200))
        for doc_id, _ in [*clean_rows[::2], *low_quality_rows[::2]]
    ] + [(1, None), (None, 0), (200, 1)]
    rows = [
        *clean_rows,
        *low_quality_rows,
        *made_up.make_edge_case_rows(long_words=20_000),
    ]
    results = select_by_quality(
        made_up.documents(scattered, rows), labels(scattered, label_rows)
    ).collect()

    assert sorted(row.rank for row in results) == list(range(1, len(rows) + 1))
    selected_ids = [row.doc_id for row in results if row.selected]
    assert (
        set(selected_ids) >= {*range(120), 2**63 - 1, None}
        and selected_ids.count(-7) == 3
    )
    assert not set(selected_ids) & {*range(200, 230), -100, -101, -102}
    assert {row.log_weight for row in results if row.rank > len(rows) - 4} == {0}


@pytest.mark.parametrize("damping", [0, 1 / 512])
def test_log_weights_match_exact_ngram_counts_for_any_text_length(spark, damping):
    def count_ngrams(text):
        return Counter([*text.split(), *pairwise(text.split())])

    lengths = [1, 5, 255, 256, 257, 3000, 200_000]
    texts = [
        " ".join(word[:2] for word in made_up.prose(length, length).split())
        for length in lengths
    ]
    raw_counts, target_counts = (
        sum(map(count_ngrams, corpus), Counter()) for corpus in (texts, texts[:4])
    )
    scale = target_counts.total() / raw_counts.total()
    log_ratios = {
        ngram: math.log((target_counts[ngram] + 10) / (count * scale + 10))
        for ngram, count in raw_counts.items()
    }
    expected = [
        sum(map(log_ratios.get, counts.elements())) / (1 + damping * counts.total())
        for counts in map(count_ngrams, texts)
    ]

    raw_df = made_up.documents(spark, enumerate(texts))
    # Use enough buckets to avoid hash collisions in this small feature set.
    model = ImportanceModel.fit(
        raw_df, raw_df.where("doc_id < 4"), FeatureConfig(1 << 20, mark_stutters=False)
    )
    assert [
        row.log_weight for row in sorted(model.weigh(raw_df, damping).collect())
    ] == pytest.approx(expected)


def test_selects_exactly_k_rows_when_tied_at_cutoff(spark):
    results = select_by_quality(
        made_up.documents(spark, [(1, "a b")] * 3), labels(spark, []), k=2
    ).collect()
    assert sorted((row.rank, row.selected) for row in results) == [
        (1, True),
        (2, True),
        (3, False),
    ]


def test_selects_all_rows_without_labels_unless_limited_by_k(spark):
    docs_df = made_up.documents(spark, enumerate(["a b", "c", "| | |"]))
    empty_labels_df = labels(spark, [])
    assert select_by_quality(docs_df, empty_labels_df).where("selected").count() == 3
    assert (
        select_by_quality(docs_df, empty_labels_df, k=2).where("selected").count() == 2
    )
    assert select_by_quality(made_up.documents(spark, []), empty_labels_df).isEmpty()


def test_samples_rows_in_proportion_to_weight(scattered):
    log_weight = (F.col("id") % 2 * math.log(3)).alias("log_weight")
    weights_df = scattered.range(100_000).select(
        F.col("id").alias("row_key"), F.lit(1).alias("n_features"), log_weight
    )
    sample, repartitioned_sample, reseeded_sample = (
        {
            row.row_key
            for row in gumbel_top_k(df, 2000, seed).where("selected").collect()
        }
        for df, seed in (
            (weights_df, 1),
            (weights_df.repartition(3), 1),
            (weights_df, 2),
        )
    )
    assert (
        len(sample) == 2000
        and sample == repartitioned_sample
        and len(sample & reseeded_sample) < 200
    )
    assert sum(key % 2 for key in sample) / 2000 == pytest.approx(0.75, abs=0.035)


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels_df = load(spark, sample_dir, "labels")
    is_held_out = F.col("doc_id") % 3 == 0
    result_df = select_by_quality(
        load(spark, sample_dir, "documents"), labels_df.where(~is_held_out)
    )
    held_out_by_quality = result_df.join(
        labels_df.where(is_held_out), "doc_id"
    ).groupBy("quality")
    selection_rates = dict(
        held_out_by_quality.agg(F.avg(F.col("selected").cast("int"))).collect()
    )
    assert selection_rates[1] >= 0.99 and selection_rates[0] <= 0.1
    assert queries.quality_resampling(spark, sample_dir).count() == result_df.count()
