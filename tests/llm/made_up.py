"""Small test corpora with edge-case rows. All text here, including the insults and credentials, is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = ("ka", "lo", "mi", "ne", "su", "té", "vo", "ri", "ßa", "du")
VOCABULARY = [
    "".join(parts) for count in (1, 2, 3) for parts in product(SYLLABLES, repeat=count)
]
BLOCKLIST_WORDS = ("grobnik", "snarfle", "wuzzock")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " Two  WORDS ",
    "ÉCOLE école İstanbul ΣΟΦΟΣ. é K",
    "no break space\x1cfile\x85line\x00nul",
    "😀 漢字かな交じり文 𝔘𝔫𝔦 👩‍👩‍👧",
    "it's <|endoftext|> 3.14, don't!!",
    "x" * 5000,
]

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "row_key",
    "document",
    "copies",
    "size",
    "score",
    "count",
    "salt",
    "bucket",
    "block",
    "rank",
    "start",
    "shard",
    "view",
    "length",
    "words",
    "n_tokens",
    "component_id",
    "selected",
    "url",
    "vector",
    "taken",
    "piece",
    "a.b",
)


def prose(seed: int, num_words: int) -> str:
    weights = [1 / rank for rank in range(1, len(VOCABULARY) + 1)]
    return " ".join(random.Random(seed).choices(VOCABULARY, weights, k=num_words))


def mutate_text(
    text: str, seed: int, num_changes: int, replacements: Iterable[str] = VOCABULARY
) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_changes):
        words[i] = rng.choice(list(replacements))
    return " ".join(words)


def make_low_quality_text(seed: int, num_words: int) -> str:
    words = prose(seed, num_words).split()
    return [
        " | ".join(words),
        "### ".join(words),
        " ".join([max(words, key=len)] * num_words),
    ][seed % 3]


def add_colliding_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*", *(F.lit("unrelated").alias(name) for name in COLLIDING_COLUMNS)
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a multi-partition DataFrame from the rows, with extra columns that operators must ignore."""
    rows = list(rows)
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    return add_colliding_columns(spark.createDataFrame(pa.table(columns)).coalesce(3))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def make_edge_case_rows(
    long_words: int = 60_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows with edge-case texts, a very long text, extreme and null ids, duplicates and an id with two texts."""
    rows = [(-100 - i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (-(2**63), prose(901, 30)),
        (2**63 - 1, prose(902, long_words)),
        (None, prose(903, 30)),
        (None, None),
    ]
    return (
        rows + [(-7, prose(904, 30))] * 3 + [(-8, prose(905, 30)), (-8, prose(906, 40))]
    )


def to_sorted_tuples(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
