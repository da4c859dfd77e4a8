"""Test that source mixing meets per-source targets with full blocks distributed evenly across shards."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shapegrid.llm import queries
from shapegrid.llm.apportionment import allocate_capped_shares
from shapegrid.llm.mixing import mix_sources
from tests.brute_force import rows as stored_rows
from tests.llm import brute_force, made_up

WEIGHTS_AND_CAPS = st.lists(
    st.tuples(st.integers(0, 9), st.integers(0, 60)), min_size=1, max_size=7
)


def create_documents_df(spark, rows):
    return made_up.table(
        spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string()
    )


def redistribute_capped_budget(budget, weights, caps):
    """Allocate the budget by weight, redistributing the excess until no share exceeds its cap."""
    capped = set()
    while True:
        remaining = budget - sum(caps[source] for source in capped)
        total_weight = sum(
            weight for source, weight in enumerate(weights) if source not in capped
        )
        shares = [
            caps[s] if s in capped else remaining * weight / (total_weight or 1)
            for s, weight in enumerate(weights)
        ]
        if not (
            over_cap := {
                source for source, share in enumerate(shares) if share > caps[source]
            }
        ):
            return shares
        capped |= over_cap


def assert_meets_training_targets(actual, rows):
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += len(brute_force.split_on_whitespace(text))
    sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights = ([5, 2, 1] * len(sources))[: len(sources)]
    caps = [2 * word_counts[source] for source in sources]
    targets = dict(
        zip(
            sources,
            redistribute_capped_budget(
                Fraction(3, 2) * word_counts.total(), weights, caps
            ),
            strict=True,
        )
    )
    expected = [
        (
            i,
            len(brute_force.split_on_whitespace(text)),
            word_counts[s],
            float(targets[s]),
        )
        for i, text, s in rows
    ]
    assert made_up.to_sorted_tuples(
        row[:4] for row in actual
    ) == made_up.to_sorted_tuples(expected)
    for source, target in targets.items():
        source_rows = [row for row in actual if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert all(0 <= row.taken <= 2 * row.size for row in source_rows)
        assert sum(row.taken % max(row.size, 1) > 0 for row in source_rows) <= 1


@given(budget=st.integers(0, 300), parties=WEIGHTS_AND_CAPS)
def test_capped_shares_match_iterative_redistribution(budget, parties):
    weights = [Fraction(weight) for weight, _ in parties]
    caps = [cap for _, cap in parties]
    assert allocate_capped_shares(
        Fraction(budget), weights, caps
    ) == redistribute_capped_budget(Fraction(budget), weights, caps)


def build_mix_with_targets(spark, targets, blocks_per_shard):
    """Build a mix with the given per-source word targets and a block size of two words."""
    rows = [(i, "word " * target, str(i)) for i, target in enumerate(targets)]
    return mix_sources(
        create_documents_df(spark, rows),
        lambda _: targets,
        block_size=2,
        blocks_per_shard=blocks_per_shard,
    )


@pytest.mark.parametrize("votes", [[9, 0, 27, 3, 9, 1, 45], [200, 199, 7]])
def test_assigns_slots_by_highest_sainte_lague_quotient(scattered, votes):
    quotients = [
        (-Fraction(target, divisor), source)
        for source, target in enumerate(votes)
        for divisor in range(1, target + 1, 2)
    ]
    slots = (
        build_mix_with_targets(scattered, votes, 10)
        .seats.orderBy("shard", "slot")
        .collect()
    )
    assert [slot.source_no for slot in slots] == [
        source for _, source in sorted(quotients)
    ]


def test_quotas_match_textbook_sainte_lague_example(spark):
    first_shard_df = (
        build_mix_with_targets(spark, [53, 24, 23], 7)
        .quotas()
        .where("shard = 0")
        .orderBy("source")
    )
    assert [row.blocks for row in first_shard_df.collect()] == [3, 2, 2]


@pytest.mark.parametrize("words", [30, 3000, 300_000])
def test_respects_block_size_for_any_corpus_size(spark, words):
    rows = [(i, "word " * (words // 30), "ab"[i % 2]) for i in range(30)]
    pieces = (
        mix_sources(create_documents_df(spark, rows), {"a": 2, "b": 1}, block_size=512)
        .pieces()
        .toPandas()
    )
    for source, target in (("a", 2 * words // 3), ("b", words // 3)):
        block_sizes = (
            pieces[pieces.source == source].groupby(["shard", "slot"]).length.sum()
        )
        assert block_sizes.tolist() == [512] * (target // 512) + [target % 512]


def test_edge_case_rows_with_skewed_source(scattered):
    sources = ["hot", "Z", "é", "hot", None, "\U0001f600", "hot", "￮", ""]
    rows = [(i, made_up.prose(i, i % 50), sources[i % 9]) for i in range(300)]
    rows += [(*row, "odd") for row in made_up.make_edge_case_rows(long_words=2000)] + [
        (999, None, "silent")
    ]
    mix = queries.build_training_mix(create_documents_df(scattered, rows))
    actual = mix.documents().collect()
    assert_meets_training_targets(actual, rows)
    reversed_input_result = (
        queries.build_training_mix(create_documents_df(scattered, rows[::-1]))
        .documents()
        .collect()
    )
    assert made_up.to_sorted_tuples(reversed_input_result) == made_up.to_sorted_tuples(
        actual
    )


def test_shards_meet_quotas_with_full_blocks(scattered):
    rows = [(i, "word " * (100 + i), "abcd"[i % 4]) for i in range(400)]
    mix = mix_sources(
        create_documents_df(scattered, rows),
        {"a": 5, "b": 3, "c": 2},
        0.8,
        block_size=4,
        blocks_per_shard=1000,
    )
    quotas = (
        mix.quotas().toPandas().pivot(index="shard", columns="source", values="blocks")
    )
    assert quotas[:-1].drop_duplicates().to_dict("records") == [
        {"a": 500, "b": 300, "c": 200}
    ]
    pieces = mix.pieces().toPandas()
    assert set(pieces.groupby(["shard", "slot"]).length.sum()) == {4}
    assert not pieces.duplicated(["doc_id", "epoch", "start"]).any()
    assert set(pieces[pieces.epoch == 1].source) == {"a"}


def test_includes_source_smaller_than_one_block(spark):
    rows = [(1, "word " * 50_000, "large"), (2, "three small words", "tiny")]
    mix = queries.build_training_mix(create_documents_df(spark, rows))
    assert (
        mix.block_size > 100 and mix.documents().where("doc_id = 2").first().taken == 6
    )


def test_empty_input_and_negative_weights(spark):
    assert (
        queries.build_training_mix(create_documents_df(spark, [])).documents().isEmpty()
    )
    with pytest.raises(ValueError, match="negative"):
        mix_sources(create_documents_df(spark, [(1, "a", "a")]), {"a": -1})


def test_sample_corpus_meets_training_targets(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in stored_rows(sample_dir, "documents")
    ]
    assert_meets_training_targets(queries.source_mix(spark, sample_dir).collect(), rows)
