"""Tests that fill-in-the-middle splits texts at the sampled positions and is reversible."""

from __future__ import annotations

import random
import re
from dataclasses import astuple

import pytest
from pyspark.sql import functions as F

from shapegrid.llm import queries
from shapegrid.llm.infilling import Sentinels, SplitUnit, fill_in_middle
from tests.llm import brute_force, made_up
from tests.support import assert_same_rows, physical_plan, run_sql

REFERENCE_PATTERNS = {
    SplitUnit.WORD: r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+",
    SplitUnit.LINE: r"[^\n]*\n|[^\n]+",
    SplitUnit.CHARACTER: r"(?s).",
}
FRAGMENTS = [
    "a",
    "é",
    "😀",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\x85",
    " ",
    "<",
    "<P",
    "S>",
    "M",
    ">",
    "$1",
    "\\",
    "%s",
]


def make_infilling_edge_cases() -> list[tuple]:
    rng = random.Random(0)
    random_texts = ["".join(rng.choices(FRAGMENTS, k=i % 14)) for i in range(1500)]
    return [
        *made_up.make_edge_case_rows(long_words=2000),
        *enumerate([*random_texts, "has <P> a mark", "<S>", "[$\\mid] too"]),
    ]


@pytest.mark.parametrize(
    ("unit", "percent", "sentinels"),
    [
        (SplitUnit.WORD, 50, Sentinels()),
        (SplitUnit.WORD, 100, Sentinels("[$pre]", "[$1suf]", "[$\\mid]")),
        (SplitUnit.LINE, 100, Sentinels()),
        (
            SplitUnit.CHARACTER,
            100,
            Sentinels("<|fim_prefix|>", "<|fim_suffix|>", "<|fim_middle|>"),
        ),
    ],
)
def test_edge_case_texts_match_brute_force_and_round_trip(
    spark, unit, percent, sentinels
):
    rows = make_infilling_edge_cases()
    pattern = REFERENCE_PATTERNS[unit]
    sentinel_tokens = astuple(sentinels)
    actual = fill_in_middle(
        made_up.documents(spark, rows), percent, unit=unit, sentinels=sentinels
    )
    actual = actual.withColumn(
        "restored", sentinels.restore(F.col("output"), F.col("form"))
    ).collect()
    expected = [
        (
            i,
            *brute_force.apply_infilling(i, text, pattern, percent, sentinel_tokens),
            text or "",
        )
        for i, text in rows
    ]
    assert made_up.to_sorted_tuples(actual) == made_up.to_sorted_tuples(expected)
    assert {row.form for row in actual} == {"plain", "psm", "spm"}
    assert any(row.middle_chars == 0 for row in actual)


def test_long_texts_avoid_stack_overflow_and_regex_backtracking(spark):
    rows = [(1, "ab " * 1_000_000), (2, "end" + " " * 1_000_000), (3, "x" * 1_000_000)]
    actual = fill_in_middle(made_up.documents(spark, rows), percent=100).collect()
    pattern = REFERENCE_PATTERNS[SplitUnit.WORD]
    sentinel_tokens = astuple(Sentinels())
    assert sorted(actual) == [
        (i, *brute_force.apply_infilling(i, text, pattern, 100, sentinel_tokens))
        for i, text in rows
    ]


@pytest.mark.parametrize(
    "marks",
    [("p", "p", "m"), ("", "s", "m"), ("|P|", "|S|", "|M|"), ("[[a", "[a", "m")],
)
def test_rejects_sentinels_that_could_overlap(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks)


def test_empty_table_and_invalid_percent(spark):
    assert fill_in_middle(made_up.documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="between 0 and 100"):
        fill_in_middle(made_up.documents(spark, []), percent=101)


def test_sample_corpus_matches_sql_without_python_udfs_or_shuffle(spark, sample_dir):
    actual = queries.infilling_examples(spark, sample_dir)
    assert_same_rows(actual, run_sql(queries.INFILLING_EXAMPLES_SQL, sample_dir))
    plan = physical_plan(actual)
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("regexp_extract_all") == 1
