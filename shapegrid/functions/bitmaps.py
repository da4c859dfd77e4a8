"""Vote counting with bit-sliced bitmaps, 64 pairs per word.

Each queried cell has a bitmap of the series in a block that fall in that cell. A query's bitmaps, one per grid, are
summed into *bit planes*: plane i holds bit i of every series' vote count. A few ANDs then select the series with a
given vote count, and a popcount counts them, so the pairs are never materialized.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np

from shapegrid.functions.hashing import scramble

WORD_BITS = 64
SERIES_PER_BITMAP = 4096
WORDS_PER_SLAB = 1 << 14

# Takes a slice of the queries and their bitmaps, one per grid. Returns a bitmap of the pairs to count.
PairFilter = Callable[[slice, Sequence[np.ndarray]], np.ndarray]


def hash_cells(signatures: np.ndarray, grid_dim: int) -> np.ndarray:
    """Return a 64-bit cell hash for each signature and grid."""
    coordinates = (signatures[:, dim::grid_dim] for dim in range(grid_dim))
    return reduce(scramble, coordinates, np.zeros(1, np.uint64))


def bit_sliced_sum(bitmaps: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Sum the bitmaps at each bit position and return the bit planes, least significant first.

    Each full adder reduces three bitmaps to a sum and a carry.
    """
    planes, addends = [], list(bitmaps)
    while addends:
        total, carries = addends.pop(), []
        while len(addends) > 1:
            first, second = addends.pop(), addends.pop()
            partial_sum = first ^ second
            carries.append(first & second | total & partial_sum)
            total = total ^ partial_sum
        if addends:
            carries.append(total & addends[0])
            total = total ^ addends[0]
        planes.append(total)
        addends = carries
    return planes


def bit_sliced_eq(planes: Sequence[np.ndarray], value: int) -> np.ndarray:
    """Return a bitmap of the positions whose count equals ``value``, which must fit in the planes."""
    return reduce(
        np.bitwise_and,
        (plane if value >> bit & 1 else ~plane for bit, plane in enumerate(planes)),
    )


def bit_sliced_ge(planes: Sequence[np.ndarray], value: int) -> np.ndarray:
    """Return a bitmap of the positions whose count is >= ``value``, which must be positive and fit in the planes."""
    lowest_set_bit = (value & -value).bit_length() - 1
    mask = planes[lowest_set_bit]
    for bit in range(lowest_set_bit + 1, len(planes)):
        mask = mask & planes[bit] if value >> bit & 1 else mask | planes[bit]
    return mask


def find_set_bits(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and bit position of every set bit in a matrix of words."""
    nonzero_words = np.flatnonzero(bitmaps != 0)
    bits = np.unpackbits(
        bitmaps.take(nonzero_words).astype("<u8").view(np.uint8), bitorder="little"
    )
    word, bit = np.divmod(np.flatnonzero(bits.view(bool)), WORD_BITS)
    return np.divmod(
        nonzero_words[word] * WORD_BITS + bit, bitmaps.shape[1] * WORD_BITS
    )


class QueryCellIndex:
    """Index over the ``hash_cells`` output of many queries, for matching against successive blocks of series."""

    def __init__(self, cells: np.ndarray):
        self._asked = [np.unique(keys, return_inverse=True) for keys in cells.T]

    def reaching(
        self, cells: np.ndarray, thresholds: Sequence[int]
    ) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Yield batches of query rows with, per threshold, a bitmap of the series with at least that many votes.

        Thresholds must not exceed the number of grids. Queries that meet no threshold may be omitted.
        """
        tables = []
        codes = []
        num_words = -(-len(cells) // WORD_BITS)
        for (query_keys, query_inverse), keys in zip(self._asked, cells.T, strict=True):
            block_keys, series_inverse = np.unique(keys, return_inverse=True)
            positions = np.searchsorted(query_keys, block_keys) % len(query_keys)
            is_queried = query_keys[positions] == block_keys
            table_rows = np.zeros(len(query_keys), np.int32)
            # Row 0 is an empty bitmap, reserved for cells that do not occur in this block.
            table_rows[positions[is_queried]] = np.flatnonzero(is_queried) + 1
            word, bit = np.divmod(np.arange(len(keys)), WORD_BITS)
            table = np.zeros((len(block_keys) + 1) * num_words, np.uint64)
            np.add.at(
                table,
                (series_inverse + 1) * num_words + word,
                np.uint64(1) << bit.astype(np.uint64),
            )
            tables.append(table.reshape(-1, num_words))
            codes.append(table_rows[query_inverse])
        candidate_rows = np.flatnonzero(
            np.count_nonzero(codes, axis=0) >= min(thresholds)
        )
        step = max(WORDS_PER_SLAB // num_words, 1)
        for start in range(0, len(candidate_rows), step):
            rows = candidate_rows[start : start + step]
            bitmaps = (
                table.take(code[rows], axis=0)
                for table, code in zip(tables, codes, strict=True)
            )
            planes = (
                bit_sliced_sum(list(bitmaps))
                if max(thresholds) > 1
                else [reduce(np.bitwise_or, bitmaps)]
            )
            yield rows, [bit_sliced_ge(planes, threshold) for threshold in thresholds]


class VoteCounter:
    """Per-query histogram ``counts[query, votes]`` of the series added so far, for votes of at least ``min_votes``.

    Each query and series has one row of ``hash_cells`` output. Only pairs with equal ``buckets`` are compared.
    """

    def __init__(
        self,
        cells: np.ndarray,
        buckets: np.ndarray,
        min_votes: int,
        admit: PairFilter | None = None,
    ):
        self._asked = [
            np.unique(keys, return_inverse=True) for keys in (buckets, *cells.T)
        ]
        self._min_votes, self._admit = min_votes, admit
        self.counts = np.zeros((len(cells), cells.shape[1] + 1), np.int64)

    def add(self, cells: np.ndarray, buckets: np.ndarray, copies: np.ndarray) -> None:
        """Add series to the histogram, weighting each by its number of ``copies``."""
        for start in range(0, len(cells), SERIES_PER_BITMAP):
            rows, bits, weights = _assign_weighted_bits(
                copies[start : start + SERIES_PER_BITMAP]
            )
            columns = zip(self._asked, (buckets, *cells.T), strict=True)
            tables = [
                _build_bitmaps(query_keys, keys[start + rows], bits, len(weights))
                for (query_keys, _), keys in columns
            ]
            step = max(WORDS_PER_SLAB // len(weights), 1)
            for query_start in range(0, len(self.counts), step):
                self._count_slab(
                    slice(query_start, query_start + step), tables, weights
                )

    def _count_slab(
        self, query_slice: slice, tables: Sequence[np.ndarray], weights: np.ndarray
    ) -> None:
        pair_mask, *bitmaps = (
            table[codes[query_slice]]
            for table, (_, codes) in zip(tables, self._asked, strict=True)
        )
        planes = bit_sliced_sum(bitmaps)
        pair_mask &= reduce(np.bitwise_or, planes[self._min_votes.bit_length() - 1 :])
        if self._admit:
            pair_mask &= self._admit(query_slice, bitmaps)
        # Most words contain no pair with enough votes, so only process the nonzero ones.
        nonzero_words = np.flatnonzero(pair_mask)
        query_rows, words = np.divmod(nonzero_words, len(weights))
        pair_mask, planes, weights = (
            pair_mask.take(nonzero_words),
            [plane.take(nonzero_words) for plane in planes],
            weights[words],
        )
        for votes in range(self._min_votes, self.counts.shape[1]):
            np.add.at(
                self.counts[query_slice, votes],
                query_rows,
                np.bitwise_count(pair_mask & bit_sliced_eq(planes, votes)) * weights,
            )


def _assign_weighted_bits(
    copies: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, the bit position assigned to each, and the weight of each word.

    A row is assigned one position per set bit in its copy count. All bits in a word have the same weight.
    """
    rows, bits, weights = [], [], []
    for power in range(int(copies.max()).bit_length()):
        rows.append(np.flatnonzero(copies >> power & 1))
        bits.append(len(weights) * WORD_BITS + np.arange(len(rows[-1])))
        weights += [1 << power] * -(-len(rows[-1]) // WORD_BITS)
    return np.concatenate(rows), np.concatenate(bits), np.array(weights)


def _build_bitmaps(
    query_keys: np.ndarray, keys: np.ndarray, bits: np.ndarray, num_words: int
) -> np.ndarray:
    """Build a bitmap of the matching rows for each of the sorted ``query_keys``."""
    positions = np.searchsorted(query_keys, keys) % len(query_keys)
    is_queried = query_keys[positions] == keys
    word, bit = np.divmod(bits[is_queried], WORD_BITS)
    table = np.zeros(len(query_keys) * num_words, np.uint64)
    np.add.at(
        table,
        positions[is_queried] * num_words + word,
        np.uint64(1) << bit.astype(np.uint64),
    )
    return table.reshape(len(query_keys), num_words)
