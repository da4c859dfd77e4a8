"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Count all shingles (``shingles``). Most sets overlap too little with the corpus to match and are pruned.
3. Sort each remaining set's shingles by ascending frequency and choose its prefix by cost (``prefixes``).
4. Assign each set to a few candidate groups using the posting lists of its prefix (``prefix_postings``).
5. Compare each group in bounded-size tiles (``links``), verifying the pairs with enough prefix matches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.arrays import arrow_schema, to_batch, to_numpy
from shapegrid.llm import links
from shapegrid.llm.blocks import flatten_lists, find_run_starts, to_list_array
from shapegrid.llm.corpus import select_texts
from shapegrid.llm.prefix_postings import (
    TOKEN_COLUMNS,
    sort_tokens_by_frequency,
    with_candidate_groups,
    with_prefixes,
)
from shapegrid.llm.shingles import ShingleCounter, document_bucket, profile_documents
from shapegrid.llm.words import lookup_sorted
from shapegrid.operators.joins import join_dimension
from shapegrid.runtime import materialize, materialize_as_table

SHINGLES_PER_BUCKET = 1_000_000
MAX_FOLDED_TEXTS = 100_000

SHARING_SCHEMA = (
    "doc_id bigint, n_shingles bigint, copies bigint,"
    " tokens array<bigint>, weights array<int>, frequencies array<bigint>, first_holders array<bigint>"
)


def jaccard_join(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    count_links: bool = True,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links, row_key)`` for each ``(doc_id, text)`` row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A document's shingle set is its distinct n-grams
    of ``shingle_words`` words, or a single shingle of all its words if it is shorter. Two documents are linked
    if their Jaccard similarity is greater than or equal to ``percent`` percent. ``component_id`` is the lowest
    id in the connected component, and ``n_links`` is the number of directly linked documents.
    Counting links compares all pairs in a cluster of near-duplicates. If ``count_links`` is false, ``n_links``
    is omitted and documents that are already connected are not compared again.

    Null, empty or blank texts have an empty set and no links; long texts are not truncated. Duplicate rows
    count as one document, and each gets its result. A row has no links if its id is null or maps to more than
    one shingle set, since a link could not identify it. Empty input gives an empty result; other columns
    are ignored.
    """
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError("percent must be from 1 to 100, and shingle_words at least 1")
    profiles = materialize_as_table(profile_documents(documents, shingle_words))
    valid_docs = materialize(_get_unambiguous_sets(profiles))
    distinct_sets = materialize(
        valid_docs.groupBy("digest", "n_shingles").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
    )
    buckets = (
        profiles.agg(F.sum("n_shingles")).first()[0] or 0
    ) // SHINGLES_PER_BUCKET + 1
    shared_tokens = ShingleCounter(shingle_words, buckets).shared_tokens(
        _deduplicate_frequent_texts(documents, valid_docs), profiles
    )
    candidates = materialize_as_table(
        _filter_by_min_overlap(distinct_sets, shared_tokens, buckets, percent)
    )
    members = materialize_as_table(
        with_candidate_groups(
            materialize_as_table(with_prefixes(candidates, percent)), percent
        )
    )
    components = (
        links.count_all_links(members, percent)
        if count_links
        else links.find_components(members, percent)
    )

    component_id = F.coalesce("component_id", "doc_id").alias("component_id")
    set_components = (
        distinct_sets.join(components, "doc_id", "left")
        .withColumn("component_id", component_id)
        .drop("doc_id", "n_shingles")
    )
    doc_components = join_dimension(
        valid_docs.select("doc_id", "digest"), set_components, "digest"
    )
    rows = profiles.select("row_key.doc_id", "n_shingles", "row_key").join(
        doc_components, "doc_id", "left"
    )
    n_links = (
        [(F.zeroifnull("n_links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links")]
        if count_links
        else []
    )
    return rows.select("doc_id", "n_shingles", component_id, *n_links, "row_key")


def _get_unambiguous_sets(profiles: DataFrame) -> DataFrame:
    """Return ``(doc_id, digest, n_shingles, text_hash)`` for non-null ids with exactly one set, if it is non-empty."""
    by_id = profiles.groupBy("row_key.doc_id").agg(
        F.min("digest").alias("digest"),
        F.max("digest").alias("other"),
        F.max("n_shingles").alias("n_shingles"),
        F.min("row_key.text_hash").alias("text_hash"),
    )
    is_valid = (
        F.col("doc_id").isNotNull()
        & (F.col("digest") == F.col("other"))
        & (F.col("n_shingles") > 0)
    )
    return by_id.where(is_valid).drop("other")


def _deduplicate_frequent_texts(
    documents: DataFrame, valid_docs: DataFrame
) -> DataFrame:
    """Return the rows to use for shingle counting, keeping only the lowest id for the most duplicated texts."""
    by_text = valid_docs.groupBy("text_hash").agg(
        F.min("doc_id").alias("kept"), F.count("*").alias("copies")
    )
    most_duplicated = (
        by_text.where(F.col("copies") > 1)
        .orderBy(F.desc("copies"), "kept")
        .limit(MAX_FOLDED_TEXTS)
    )
    is_duplicate = (F.xxhash64("text") == F.col("text_hash")) & (
        F.col("doc_id") != F.col("kept")
    )
    return select_texts(documents).join(
        F.broadcast(most_duplicated), is_duplicate, "left_anti"
    )


def _filter_by_min_overlap(
    distinct_sets: DataFrame, shared_tokens: DataFrame, buckets: int, percent: int
) -> DataFrame:
    """Keep the sets that share enough shingles with the corpus to reach the threshold, and attach their tokens."""
    schema = arrow_schema(SHARING_SCHEMA)

    def gather_tokens(set_table: pa.Table, token_table: pa.Table) -> pa.Table:
        set_table = set_table.sort_by("doc_id")
        rows = lookup_sorted(
            to_numpy(set_table["doc_id"]), flatten_lists(token_table["doc_ids"])
        )
        if not (rows >= 0).any():
            return schema.empty_table()
        matched_columns = (
            flatten_lists(token_table[name])[rows >= 0] for name in TOKEN_COLUMNS
        )
        rows, tokens, weights, frequencies, first_holders = sort_tokens_by_frequency(
            rows[rows >= 0], *matched_columns
        )

        run_starts = find_run_starts(rows)
        lengths = np.diff(run_starts, append=len(rows))
        doc_ids, sizes, copies = (
            to_numpy(set_table[name])[rows[run_starts]]
            for name in ("doc_id", "n_shingles", "copies")
        )
        list_columns = (
            to_list_array(column, lengths)
            for column in (tokens, weights, frequencies, first_holders)
        )
        has_min_overlap = 100 * np.add.reduceat(weights, run_starts) >= percent * sizes
        return pa.table(
            to_batch([doc_ids, sizes, copies, *list_columns], schema).filter(
                has_min_overlap
            )
        )

    bucketed_sets = distinct_sets.select(
        document_bucket(F.col("doc_id"), buckets).alias("bucket"),
        "doc_id",
        "n_shingles",
        "copies",
    )
    return (
        bucketed_sets.groupBy("bucket")
        .cogroup(shared_tokens.groupBy("bucket"))
        .applyInArrow(gather_tokens, SHARING_SCHEMA)
    )
