"""Candidate generation for a Jaccard similarity join, using the posting lists of document prefixes.

Each posting list is keyed by its minimum document id, and lists with the same key form a *group*. Two similar
documents have their first common token in both prefixes, and that token assigns them to the same group:

- Short lists are self-joined using ids only. A pair is assigned to a group only if it has as many matches as the
  prefix filter requires.
- Long lists would produce too many pairs. Instead, documents whose first match may be on a long list are assigned
  to its group, where their matches are counted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.arrays import arrow_schema, to_batch, to_numpy
from shapegrid.llm.blocks import flatten_lists, find_run_starts, to_list_array
from shapegrid.llm.prefixes import compute_prefix_lengths
from shapegrid.llm.words import lookup_sorted

MAX_SHORT_LIST = 16
MAX_RECOUNTED_TOKENS = 200_000
TOKENS_PER_STEP = 100_000

TOKEN_COLUMNS = ("tokens", "weights", "frequencies", "first_holders")
PREFIXED_SCHEMA = (
    "doc_id bigint, n_shingles bigint, copies bigint, prefix int, on_long_lists bigint, in_suffix bigint,"
    " tokens array<bigint>, weights array<int>, short_lists array<bigint>, long_lists array<bigint>"
)


def sort_tokens_by_frequency(
    rows: np.ndarray,
    tokens: np.ndarray,
    weights: np.ndarray,
    frequencies: np.ndarray,
    min_doc_ids: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Sort the arrays by row, frequency and token, merging duplicate tokens in a row by summing their weights."""
    order = np.lexsort((tokens, frequencies, rows))
    run_starts = find_run_starts(rows[order], tokens[order])
    unique_idx = order[run_starts]
    weights = np.add.reduceat(weights[order].astype(np.int64), run_starts)
    return (
        rows[unique_idx],
        tokens[unique_idx],
        weights,
        frequencies[unique_idx],
        min_doc_ids[unique_idx],
    )


def with_prefixes(token_sets: DataFrame, percent: int) -> DataFrame:
    """Compute the prefix of each token set. The sets must be materialised and share enough tokens to have a match.

    ``short_lists`` holds the posting list key of each rare token in the prefix, and ``long_lists`` the keys of
    the frequent tokens that can be a first match. ``on_long_lists`` is the total weight of the frequent tokens
    in the prefix, and ``in_suffix`` the total weight of the suffix.
    """
    frequent_tokens_bc = token_sets.sparkSession.sparkContext.broadcast(
        _recount_frequent_tokens(token_sets)
    )
    schema = arrow_schema(PREFIXED_SCHEMA)

    def compute_prefixes(block: pa.RecordBatch) -> pa.RecordBatch:
        rows = np.repeat(
            np.arange(len(block)), to_numpy(block["tokens"].value_lengths())
        )
        tokens, weights, frequencies, min_doc_ids = (
            flatten_lists(block[name]).copy() for name in TOKEN_COLUMNS
        )
        frequent_tokens, *replacements = frequent_tokens_bc.value
        indices = lookup_sorted(frequent_tokens, tokens)
        for column, replacement in zip(
            (tokens, frequencies, min_doc_ids), replacements, strict=True
        ):
            column[indices >= 0] = replacement[indices[indices >= 0]]
        rows, tokens, weights, frequencies, min_doc_ids = sort_tokens_by_frequency(
            rows, tokens, weights, frequencies, min_doc_ids
        )

        doc_offsets = find_run_starts(rows)
        sizes = to_numpy(block["n_shingles"])
        prefix_lengths = compute_prefix_lengths(
            doc_offsets, sizes, weights, frequencies, percent
        )
        in_prefix = np.arange(len(rows)) < (doc_offsets + prefix_lengths)[rows]
        is_long = frequencies > MAX_SHORT_LIST
        remaining_weight = (
            np.cumsum(np.add.reduceat(weights, doc_offsets))[rows]
            - np.cumsum(weights)
            + weights
        )
        can_be_first_match = 100 * remaining_weight >= percent * sizes[rows]

        def sum_weights(mask: np.ndarray) -> np.ndarray:
            return np.add.reduceat(weights * mask, doc_offsets)

        def collect_list_keys(mask: np.ndarray) -> pa.Array:
            return to_list_array(
                min_doc_ids[mask], np.bincount(rows[mask], minlength=len(block))
            )

        doc_columns = (
            block["doc_id"],
            sizes,
            block["copies"],
            prefix_lengths,
            sum_weights(in_prefix & is_long),
            sum_weights(~in_prefix),
        )
        token_columns = to_list_array(tokens, np.bincount(rows)), to_list_array(
            weights, np.bincount(rows)
        )
        return to_batch(
            [
                *doc_columns,
                *token_columns,
                collect_list_keys(in_prefix & ~is_long),
                collect_list_keys(can_be_first_match & is_long),
            ],
            schema,
        )

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            chunk_ids = (
                np.cumsum(to_numpy(batch["tokens"].value_lengths())) // TOKENS_PER_STEP
            )
            for start, end in pairwise([*find_run_starts(chunk_ids), len(batch)]):
                yield compute_prefixes(batch.slice(start, end - start))

    return token_sets.mapInArrow(process_batches, PREFIXED_SCHEMA)


def with_candidate_groups(prefixes_df: DataFrame, percent: int) -> DataFrame:
    """Keep the materialised sets that have a candidate, adding the sorted ``groups`` that cover all their candidates."""
    doc_groups = _short_list_candidates(prefixes_df, percent).selectExpr(
        "explode(array(doc_id, other)) AS doc_id", "name"
    )
    short_list_groups = doc_groups.groupBy("doc_id").agg(
        F.collect_set("name").alias("names")
    )
    groups = F.sort_array(
        F.array_union("long_lists", F.coalesce("names", "long_lists"))
    )
    members = prefixes_df.join(
        short_list_groups.hint("merge"), "doc_id", "left"
    ).withColumn("groups", groups)
    return members.where(F.size("groups") > 0).drop(
        "names", "short_lists", "long_lists", "on_long_lists", "in_suffix"
    )


def _recount_frequent_tokens(token_sets: DataFrame) -> list[np.ndarray]:
    """Return the most frequent tokens, sorted, with each one's posting list hash, document count and minimum doc id.

    Frequent shingles arrive as separate tokens. Replacing them with the hash merges the shingles of a repeated
    passage into one token with one posting list.
    """
    postings = token_sets.select(
        "doc_id", F.inline(F.arrays_zip("tokens", "frequencies"))
    )
    token_stats = (
        postings.where(F.col("frequencies") > MAX_SHORT_LIST)
        .groupBy("tokens")
        .agg(
            F.bit_xor(F.xxhash64("doc_id")),
            F.count("*").alias("holders"),
            F.min("doc_id"),
        )
    )
    top_tokens = token_stats.orderBy(F.desc("holders"), "tokens").limit(
        MAX_RECOUNTED_TOKENS
    )
    return [
        to_numpy(column) for column in top_tokens.toArrow().sort_by("tokens").columns
    ]


def _short_list_candidates(prefixes_df: DataFrame, percent: int) -> DataFrame:
    """Return ``(doc_id, other, name)``: pairs with enough matches on short lists, and the key of a list they share.

    A token has at most ``MAX_SHORT_LIST`` rows on each side of the self-join, so there are no hot keys.
    """
    rare_tokens = F.inline(
        F.slice(
            F.arrays_zip("tokens", "weights", "short_lists"), 1, F.size("short_lists")
        )
    )
    postings = prefixes_df.select(
        "doc_id", "n_shingles", "on_long_lists", "in_suffix", rare_tokens
    )
    min_overlap = F.expr(
        f"({percent:d} * (a.n_shingles + b.n_shingles) + {99 + percent:d}) DIV {100 + percent:d}"
    )
    max_remaining_overlap = F.least("a.on_long_lists", "b.on_long_lists") + F.greatest(
        "a.in_suffix", "b.in_suffix"
    )
    return (
        postings.alias("a")
        .join(postings.hint("merge").alias("b"), "tokens")
        .where(
            (F.col("a.doc_id") < F.col("b.doc_id"))
            & (min_overlap <= F.least("a.n_shingles", "b.n_shingles"))
        )
        .groupBy("a.doc_id", F.col("b.doc_id").alias("other"))
        .agg(
            (F.sum("a.weights") >= F.min(min_overlap - max_remaining_overlap)).alias(
                "enough"
            ),
            F.min("a.short_lists").alias("name"),
        )
        .where("enough")
    )
