"""Adaptive prefix filtering for Jaccard joins (Wang, Li and Feng, 2012).

With all sets sorted in one global order, rarest token first, two sets with overlap ``o`` share at least
``o - s`` elements in their prefixes, where ``s`` is the size of the longer suffix. The shortest valid
prefix guarantees one match. Each additional element raises the required match count by one, which costs
a posting list scan but leaves fewer candidates to verify. Each document uses the prefix length with the
lowest estimated total cost.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shapegrid.llm.blocks import find_run_starts
from shapegrid.llm.words import lookup_sorted

TOKENS_PER_MATMUL = 1024


def compute_prefix_lengths(
    doc_offsets: np.ndarray,
    sizes: np.ndarray,
    weights: np.ndarray,
    frequencies: np.ndarray,
    percent: int,
) -> np.ndarray:
    """Return each document's prefix length in tokens, or 0 if it shares too few tokens to reach the threshold.

    The tokens of all documents are concatenated, rarest first within each document, and ``doc_offsets`` marks
    where each document starts. Shingles unique to a document sort before its tokens and are left implicit.
    """
    lengths = np.diff(doc_offsets, append=len(weights))

    def cumsum_per_doc(values: np.ndarray) -> np.ndarray:
        sums = np.cumsum(values, dtype=np.int64)
        return sums - np.repeat(sums[doc_offsets] - values[doc_offsets], lengths)

    shared_weight = np.add.reduceat(weights, doc_offsets)
    min_overlap = -(-sizes * percent // 100)
    required_matches = cumsum_per_doc(weights) - np.repeat(
        shared_weight - min_overlap, lengths
    )
    n_postings = cumsum_per_doc(frequencies - 1)
    # Each candidate needs at least required_matches of the posting lists' total matches, which bounds the count.
    n_candidates = np.minimum(
        n_postings,
        cumsum_per_doc((frequencies - 1) * weights) / np.maximum(required_matches, 1),
    )
    costs = np.where(
        required_matches >= 1,
        n_postings + n_candidates * np.repeat(lengths, lengths),
        np.inf,
    )
    min_costs = np.minimum.reduceat(costs, doc_offsets)
    min_cost_idx = np.flatnonzero(costs == np.repeat(min_costs, lengths))
    return np.where(
        shared_weight >= min_overlap,
        min_cost_idx[np.searchsorted(min_cost_idx, doc_offsets)] - doc_offsets + 1,
        0,
    )


@dataclass(frozen=True)
class TokenEntries:
    """Sparse document-token weights in coordinate (COO) format."""

    rows: np.ndarray
    tokens: np.ndarray
    weights: np.ndarray

    def where(self, mask: np.ndarray) -> TokenEntries:
        return TokenEntries(self.rows[mask], self.tokens[mask], self.weights[mask])


class DocumentBlock:
    """A bounded batch of documents and their tokens, built from an Arrow array of group members."""

    def __init__(self, members: pa.StructArray):
        self.doc_ids, self.sizes, self.copies, prefix_lengths = (
            members.field(name).to_numpy()
            for name in ("doc_id", "n_shingles", "copies", "prefix")
        )
        lengths = members.field("tokens").value_lengths().to_numpy()
        rows = np.repeat(np.arange(len(members)), lengths)
        self.entries = TokenEntries(
            rows,
            *(
                members.field(name).flatten().to_numpy()
                for name in ("tokens", "weights")
            ),
        )
        in_prefix = (
            np.arange(len(rows)) - find_run_starts(rows)[rows] < prefix_lengths[rows]
        )
        self.prefixes = self.entries.where(in_prefix)
        self.suffix_sizes = np.bincount(rows, self.entries.weights * ~in_prefix)
        earlier_groups = members.field("earlier_groups")
        group_rows = np.repeat(
            np.arange(len(members)), earlier_groups.value_lengths().to_numpy()
        )
        self.earlier_groups = TokenEntries(
            group_rows, earlier_groups.flatten().to_numpy(), np.ones(len(group_rows))
        )


def find_similar_pairs(
    left: DocumentBlock, right: DocumentBlock, percent: int
) -> np.ndarray:
    """Return a boolean matrix of the pairs of distinct documents with Jaccard similarity of at least ``percent``.

    Pairs that were already compared in an earlier group are excluded.
    """
    min_overlap = -(-percent * (left.sizes[:, None] + right.sizes) // (100 + percent))
    min_prefix_overlap = min_overlap - np.maximum(
        left.suffix_sizes[:, None], right.suffix_sizes
    )
    candidates = (min_overlap <= np.minimum(left.sizes[:, None], right.sizes)) & (
        left.doc_ids[:, None] != right.doc_ids
    )

    def compute_candidate_overlaps(
        left_entries: TokenEntries, right_entries: TokenEntries
    ) -> np.ndarray:
        filtered = left_entries.where(
            candidates.any(axis=1)[left_entries.rows]
        ), right_entries.where(candidates.any(axis=0)[right_entries.rows])
        return _compute_overlaps(*filtered, candidates.shape)

    candidates &= (
        compute_candidate_overlaps(left.earlier_groups, right.earlier_groups) == 0
    )
    candidates &= (
        compute_candidate_overlaps(left.prefixes, right.prefixes) >= min_prefix_overlap
    )
    return candidates & (
        compute_candidate_overlaps(left.entries, right.entries) >= min_overlap
    )


def _compute_overlaps(
    left: TokenEntries, right: TokenEntries, shape: tuple[int, int]
) -> np.ndarray:
    """Compute the total weight of the tokens shared by each pair, using chunked matrix multiplication."""
    common_tokens = np.intersect1d(left.tokens, right.tokens)
    overlaps = np.zeros(shape)
    for start in range(0, len(common_tokens), TOKENS_PER_MATMUL):
        tokens = common_tokens[start : start + TOKENS_PER_MATMUL]
        overlaps += (
            _to_dense_matrix(left, tokens, shape[0])
            @ np.sign(_to_dense_matrix(right, tokens, shape[1])).T
        )
    return overlaps


def _to_dense_matrix(
    entries: TokenEntries, tokens: np.ndarray, n_docs: int
) -> np.ndarray:
    col_idx = lookup_sorted(tokens, entries.tokens)
    matrix = np.zeros((n_docs, len(tokens)))
    matrix[entries.rows[col_idx >= 0], col_idx[col_idx >= 0]] = entries.weights[
        col_idx >= 0
    ]
    return matrix
