"""Tests that the Jaccard join finds exactly the same links as an all-pairs comparison."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from shapegrid.llm import jaccard, links, prefix_postings, queries, shingles
from shapegrid.llm.prefixes import compute_prefix_lengths
from tests.brute_force import rows as stored_rows
from tests.llm import brute_force, made_up
from tests.support import assert_same_rows, run_sql


def run_jaccard_join(spark, rows, **options):
    result = jaccard.jaccard_join(made_up.documents(spark, rows), **options).drop(
        "row_key"
    )
    return made_up.to_sorted_tuples(result.collect())


def expected(texts, *args):
    return made_up.to_sorted_tuples(
        (doc_id, *result)
        for doc_id, result in brute_force.compute_jaccard_components(
            texts, *args
        ).items()
    )


def make_numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + count))


def make_skewed_corpus() -> dict[int, str]:
    """Build a corpus: a third exact duplicates, a third near-duplicates, and the rest share a passage or form a chain."""
    original = made_up.prose(1, 150)
    passage = made_up.prose(2, 80)
    texts = [made_up.prose(3, 60)] * 120
    texts += [made_up.mutate_text(original, seed, seed % 6) for seed in range(120)]
    texts += [
        f"{passage}\n{made_up.prose(seed, seed % 40)}" for seed in range(100, 180)
    ]
    texts += [make_numbered_words(5 * i, 60) for i in range(40)]
    return dict(
        zip(random.Random(0).sample(range(10**12), len(texts)), texts, strict=True)
    )


@pytest.fixture
def small_pieces(monkeypatch, tight_limits):
    monkeypatch.setattr(jaccard, "SHINGLES_PER_BUCKET", 3000)
    monkeypatch.setattr(links, "MEMBERS_PER_BLOCK", 16)
    monkeypatch.setattr(shingles, "SHINGLE_BLOCK_BYTES", 20_000)
    monkeypatch.setattr(shingles, "MIN_COMMON_COUNT", 10)
    monkeypatch.setattr(shingles, "MAX_COMMON_SHINGLES", 150)
    monkeypatch.setattr(prefix_postings, "MAX_RECOUNTED_TOKENS", 100)
    monkeypatch.setattr(prefix_postings, "TOKENS_PER_STEP", 500)


@pytest.fixture
def work(monkeypatch):
    """Count the candidate ``pairs`` in a join's tiles and the token lists ``sent`` to those tiles."""
    totals, original_stars = Counter(), links._stars

    def stars_with_metrics(blocks, tiles, percent):
        sizes = dict(blocks.selectExpr("block", "size(members)").collect())
        totals.update(
            pairs=sum(math.comb(size, 2) for size in sizes.values()),
            sent=sum(sizes.values()),
        )
        for block, other_block in tiles.collect():
            totals.update(
                pairs=sizes[block] * sizes[other_block],
                sent=sizes[block] + sizes[other_block],
            )
        return original_stars(blocks, tiles, percent)

    monkeypatch.setattr(links, "_stars", stars_with_metrics)
    return totals


def test_skewed_corpus_matches_brute_force(scattered, small_pieces):
    texts = make_skewed_corpus()
    assert run_jaccard_join(scattered, texts.items()) == expected(texts)


def test_skips_most_tiles_of_dense_cluster_when_not_counting_links(
    spark, small_pieces, monkeypatch
):
    tile_counts, original_stars = [], links._stars

    def stars_with_tile_count(blocks, tiles, percent):
        tile_counts.append(tiles.count())
        return original_stars(blocks, tiles, percent)

    monkeypatch.setattr(links, "_stars", stars_with_tile_count)
    near_duplicates = {
        -i: made_up.mutate_text(made_up.prose(4, 200), i, 1) for i in range(1, 641)
    }
    texts = make_skewed_corpus() | near_duplicates
    assert run_jaccard_join(
        spark, texts.items(), count_links=False
    ) == made_up.to_sorted_tuples(row[:3] for row in expected(texts))
    assert sum(tile_counts) < math.comb(640 // links.MEMBERS_PER_BLOCK, 2) / 3


def test_shared_paragraphs_produce_few_candidate_pairs(spark, work):
    paragraphs = [made_up.prose(seed, 25 + seed % 31) for seed in range(300)]
    texts = {
        seed: "\n".join(random.Random(seed).sample(paragraphs, 6))
        for seed in range(16_000)
    }
    near_duplicates = {
        20_000 + seed: made_up.mutate_text(texts[seed], seed, 2) for seed in range(100)
    }
    actual = run_jaccard_join(
        spark, (texts | near_duplicates).items(), count_links=False
    )
    assert {row[0]: row[2] for row in actual if row[0] != row[2]} == {
        doc_id: doc_id - 20_000 for doc_id in near_duplicates
    }
    assert work["pairs"] < 0.05 * math.comb(len(actual), 2) and work["sent"] < 10 * len(
        actual
    )


def test_single_shingle_overlaps_send_no_token_lists(spark, work):
    # Each pair of documents shares exactly one word, so every word is shared but no pair is similar.
    texts = {
        i: " ".join(f"{min(i, j)}-{max(i, j)}" for j in range(60) if j != i)
        for i in range(60)
    }
    assert run_jaccard_join(spark, texts.items(), shingle_words=1) == expected(
        texts, 1, 80
    )
    assert work["sent"] == 0


@pytest.mark.parametrize("short_list", [1, 60, 1000])
def test_dense_sets_at_low_threshold(spark, small_pieces, monkeypatch, short_list):
    monkeypatch.setattr(prefix_postings, "MAX_SHORT_LIST", short_list)
    texts = {
        seed: " ".join(random.Random(seed).choices("abcde", k=2 + seed % 25))
        for seed in range(150)
    }
    assert run_jaccard_join(
        spark, texts.items(), shingle_words=2, percent=55
    ) == expected(texts, 2, 55)


def test_edge_case_rows_and_threshold_boundary(spark):
    long_text = made_up.prose(902, 60_000)
    texts = {
        1: make_numbered_words(0, 14),
        2: make_numbered_words(0, 12),
        3: make_numbered_words(100, 104),
        4: make_numbered_words(100, 83),
    }
    texts |= {
        5: "two words",
        6: "",
        7: "École",
        8: "école",
        9: made_up.mutate_text(long_text, 1, 500),
    }
    texts |= {
        doc_id: text
        for doc_id, text in made_up.make_edge_case_rows()
        if doc_id not in (None, -8)
    }
    extra_rows = [(-7, 26, -7, 0)] * 2 + [
        (None, 26, None, 0),
        (None, 0, None, 0),
        (-8, 26, -8, 0),
        (-8, 36, -8, 0),
    ]
    actual = run_jaccard_join(
        spark,
        [
            *((doc_id, texts[doc_id]) for doc_id in range(1, 10)),
            *made_up.make_edge_case_rows(),
        ],
    )
    assert actual == made_up.to_sorted_tuples(expected(texts) + extra_rows)
    assert {
        (2, 8, 1, 1),
        (4, 79, 4, 0),
        (5, 1, -104, 1),
        (6, 0, 6, 0),
        (8, 1, 8, 0),
    } <= set(actual)
    assert [row[2:] for row in actual if row[0] == 2**63 - 1] == [(9, 1)]


def test_empty_table(spark):
    assert run_jaccard_join(spark, []) == []


def test_sample_corpus_matches_brute_force_and_sql(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in stored_rows(sample_dir, "documents")}
    actual = queries.jaccard_components(spark, sample_dir)
    assert made_up.to_sorted_tuples(actual.collect()) == made_up.to_sorted_tuples(
        row[:3] for row in expected(texts)
    )
    assert_same_rows(actual, run_sql(queries.JACCARD_COMPONENTS_SQL, sample_dir))
    with_link_counts = run_jaccard_join(spark, texts.items())
    assert with_link_counts == expected(texts) and any(
        n_links for *_, n_links in with_link_counts
    )


def test_prefix_extends_while_posting_lists_are_short():
    def prefix_length(size, frequencies):
        weights = np.ones(len(frequencies), int)
        return compute_prefix_lengths(
            np.array([0]), np.array([size]), weights, np.array(frequencies), 80
        )[0]

    assert prefix_length(20, [5] * 5 + [9000] * 15) == 5
    assert prefix_length(20, [5] * 8 + [9000] * 12) == 8
    assert prefix_length(20, [5] * 15) == 0
