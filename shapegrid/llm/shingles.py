"""Compute per-document shingle sets and find the shingles shared between documents.

Every shingle in the corpus is counted. Shingles are shuffled as 64-bit hashes, packed into one row per
text block and bucket, and only those found in multiple documents are returned. Shingles that occur in
exactly the same documents are interchangeable, so they are merged into one weighted *token*.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.arrays import arrow_schema, to_batch, to_numpy
from shapegrid.functions.hashing import scramble
from shapegrid.llm.blocks import (
    Columns,
    flatten_lists,
    map_text_blocks,
    find_run_starts,
    to_list_array,
)
from shapegrid.llm.corpus import ROW_KEY_TYPE, select_texts_with_key, select_texts
from shapegrid.llm.words import (
    Words,
    between_spaces,
    deduplicate_per_text,
    lookup_sorted,
)

SHINGLE_BLOCK_BYTES = 1 << 21
MIN_BLOCK_REPEATS = 3
MIN_COMMON_COUNT = 100
MAX_COMMON_SHINGLES = 200_000

PROFILE_SCHEMA = f"row_key {ROW_KEY_TYPE}, n_shingles bigint, digest array<bigint>, repeated array<bigint>, repeats array<bigint>"
POSTINGS_SCHEMA = "bucket bigint, doc_ids array<bigint>, shingles array<bigint>"
SHARED_SCHEMA = (
    "bucket bigint, doc_ids array<bigint>, tokens array<bigint>, weights array<int>,"
    " frequencies array<bigint>, first_holders array<bigint>"
)

# The modulus and multiplier of the Lehmer generator "minstd".
_MODULUS, _MULTIPLIER = 2**31 - 1, 48271

Ids = TypeVar("Ids", Column, np.ndarray)


def document_bucket(doc_ids: Ids, buckets: int) -> Ids:
    """Hash document ids evenly into buckets, with identical results in Spark and NumPy."""
    return (doc_ids % _MODULUS + _MODULUS) * _MULTIPLIER % _MODULUS % buckets


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of each text, sorted by hash, and their row indices."""
    words = Words(pc.ascii_lower(texts), between_spaces)
    hashes = np.append(words.hashes, np.zeros(width, np.uint64))
    remaining = np.cumsum(words.counts)[words.rows] - np.arange(len(words.rows))
    starts = np.flatnonzero(
        (remaining >= width) | (remaining == words.counts[words.rows])
    )
    remaining = remaining[starts]
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        shingles += scramble(hashes[starts + offset], np.array([offset])) * (
            remaining > offset
        )
    return deduplicate_per_text(shingles.view(np.int64), words.rows[starts])


def profile_documents(documents: DataFrame, width: int) -> DataFrame:
    """Compute the size and a 128-bit digest of each row's shingle set.

    A shingle found in at least ``MIN_BLOCK_REPEATS`` texts of a block is listed in ``repeated`` for the first of them.
    """

    def profile_block(block: pa.RecordBatch) -> Columns:
        shingles, rows = compute_shingle_sets(block["text"], width)
        digests = np.zeros((2, len(block)), np.uint64)
        for seed, digest in enumerate(digests):
            np.add.at(digest, rows, scramble(shingles, np.array([seed])))
        run_starts = find_run_starts(shingles)
        counts = np.diff(run_starts, append=len(shingles))
        repeated_runs = np.flatnonzero(counts >= MIN_BLOCK_REPEATS)
        repeated_runs = repeated_runs[
            np.argsort(rows[run_starts[repeated_runs]], kind="stable")
        ]
        repeated_per_row = np.bincount(
            rows[run_starts[repeated_runs]], minlength=len(block)
        )
        return (
            block["row_key"],
            np.bincount(rows, minlength=len(block)),
            digests.view(np.int64).T,
            to_list_array(shingles[run_starts[repeated_runs]], repeated_per_row),
            to_list_array(counts[repeated_runs], repeated_per_row),
        )

    return map_text_blocks(
        select_texts_with_key(documents),
        profile_block,
        PROFILE_SCHEMA,
        SHINGLE_BLOCK_BYTES,
    )


@dataclass(frozen=True)
class ShingleCounter:
    """Counts the shingles of a corpus in ``buckets`` hash buckets of roughly equal size."""

    width: int
    buckets: int

    def shared_tokens(self, documents: DataFrame, profiles: DataFrame) -> DataFrame:
        """Return each document's shared tokens, packed by ``document_bucket``.

        Each token has a ``weight`` (number of shingles), a document ``frequency`` and the lowest
        ``doc_id`` that contains it. The most common shingles are hot keys that would skew their buckets,
        so they are identified and counted from the profiles, and bucketed by document instead.
        """
        width, buckets = self.width, self.buckets
        common_broadcast = documents.sparkSession.sparkContext.broadcast(
            _find_common_shingles(profiles)
        )
        shared_schema = arrow_schema(SHARED_SCHEMA)

        def build_postings(block: pa.RecordBatch) -> Columns:
            shingles, rows = compute_shingle_sets(block["text"], width)
            doc_ids = to_numpy(block["doc_id"])[rows]
            is_common = lookup_sorted(common_broadcast.value[0], shingles) >= 0
            bucket_ids = np.where(
                is_common, document_bucket(doc_ids, buckets), shingles % buckets
            )
            order = np.argsort(bucket_ids * len(block) + rows)
            return _pack_by_bucket(bucket_ids[order], doc_ids[order], shingles[order])

        def aggregate_bucket(postings: pa.Table) -> pa.Table:
            doc_ids, *token_columns = _tokens(
                flatten_lists(postings["doc_ids"]),
                flatten_lists(postings["shingles"]),
                *common_broadcast.value,
            )
            bucket_ids = document_bucket(doc_ids, buckets)
            order = np.argsort(bucket_ids, kind="stable")
            packed = _pack_by_bucket(
                *(column[order] for column in (bucket_ids, doc_ids, *token_columns))
            )
            return pa.table(to_batch(packed, shared_schema))

        texts_with_id = select_texts(documents).where(F.col("doc_id").isNotNull())
        postings = map_text_blocks(
            texts_with_id, build_postings, POSTINGS_SCHEMA, SHINGLE_BLOCK_BYTES
        )
        return postings.groupBy("bucket").applyInArrow(aggregate_bucket, SHARED_SCHEMA)


def _find_common_shingles(profiles: DataFrame) -> list[np.ndarray]:
    """Return up to ``MAX_COMMON_SHINGLES`` sorted shingles, with a frequency lower bound and a ``doc_id`` for each."""
    block_counts = profiles.select(
        "row_key.doc_id", F.inline(F.arrays_zip("repeated", "repeats"))
    )
    shingle_counts = block_counts.groupBy("repeated").agg(
        F.sum("repeats").alias("frequency"),
        F.coalesce(F.min("doc_id"), F.lit(0)).alias("holder"),
    )
    frequent = shingle_counts.where(F.col("frequency") >= MIN_COMMON_COUNT)
    top_shingles = frequent.orderBy(F.desc("frequency"), "repeated").limit(
        MAX_COMMON_SHINGLES
    )
    return [
        to_numpy(column)
        for column in top_shingles.toArrow().sort_by("repeated").columns
    ]


def _tokens(
    doc_ids: np.ndarray,
    shingles: np.ndarray,
    common_shingles: np.ndarray,
    common_frequencies: np.ndarray,
    common_doc_ids: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Aggregate a bucket's postings into ``(doc_id, token, weight, frequency, first_doc_id)``, sorted by document."""
    order = np.argsort(shingles)
    doc_ids = doc_ids[order]
    shingles = shingles[order]
    counts = np.diff(find_run_starts(shingles), append=len(shingles))
    shared_idx = np.flatnonzero(
        np.repeat(counts > 1, counts) | (lookup_sorted(common_shingles, shingles) >= 0)
    )
    shared_idx = shared_idx[np.lexsort((doc_ids[shared_idx], shingles[shared_idx]))]
    shared_idx = shared_idx[find_run_starts(shingles[shared_idx], doc_ids[shared_idx])]
    doc_ids = doc_ids[shared_idx]
    shingles = shingles[shared_idx]

    run_starts = find_run_starts(shingles)
    counts = np.diff(run_starts, append=len(shingles))
    tokens = np.add.reduceat(scramble(doc_ids, np.array([1])), run_starts).view(
        np.int64
    )
    frequencies = counts.copy()
    first_doc_ids = doc_ids[run_starts]
    common_idx = lookup_sorted(common_shingles, shingles[run_starts])
    for column, overrides in (
        (tokens, common_shingles),
        (frequencies, common_frequencies),
        (first_doc_ids, common_doc_ids),
    ):
        column[common_idx >= 0] = overrides[common_idx[common_idx >= 0]]

    run_ids = np.repeat(np.arange(len(run_starts)), counts)
    order = np.lexsort((tokens[run_ids], doc_ids))
    group_starts = find_run_starts(doc_ids[order], tokens[run_ids[order]])
    weights = np.diff(group_starts, append=len(order))
    unique_idx = order[group_starts]
    return (
        doc_ids[unique_idx],
        tokens[run_ids[unique_idx]],
        weights,
        frequencies[run_ids[unique_idx]],
        first_doc_ids[run_ids[unique_idx]],
    )


def _pack_by_bucket(bucket_ids: np.ndarray, *columns: np.ndarray) -> Columns:
    """Pack columns into one row of lists per bucket. The input must be sorted by bucket."""
    run_starts = find_run_starts(bucket_ids)
    lengths = np.diff(run_starts, append=len(bucket_ids))
    return bucket_ids[run_starts], *(
        to_list_array(column, lengths) for column in columns
    )
