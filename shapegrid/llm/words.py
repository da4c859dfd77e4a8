"""Vectorized tokenization of a block of texts into word offsets and hashes, without a Python string per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from shapegrid.functions.hashing import scramble
from shapegrid.llm.blocks import find_run_starts

PIECE_CHARACTERS = 1 << 16

CharClassifier = Callable[[np.ndarray], np.ndarray]


def between_spaces(codes: np.ndarray) -> np.ndarray:
    """Classify code points so that words are delimited by ASCII whitespace."""
    return (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))


def alphanumeric(codes: np.ndarray) -> np.ndarray:
    """Classify code points so that words are runs of letters and digits in any script."""
    return np.strings.isalnum(codes.view("U1"))


def alphanumeric_or_symbols(codes: np.ndarray) -> np.ndarray:
    """Like ``alphanumeric``, but also treat runs of punctuation and symbols as words."""
    return np.where(alphanumeric(codes), 1, 2 * ~np.strings.isspace(codes.view("U1")))


class Words:
    """The tokenized words of a block of texts, in input order.

    ``classify`` maps each code point to a class. A word is a maximal run of one nonzero class, and
    line feeds must map to 0. ``rows`` holds the text index of each word, and ``counts`` the word count
    of each text. ``hashes`` holds a 64-bit hash of each word, and ``stems`` a hash of its first
    ``stem_characters`` characters, if requested. Per-character arrays are only built one chunk at a time.
    """

    def __init__(
        self, texts: pa.Array, classify: CharClassifier, stem_characters: int = 0
    ):
        strings = texts.to_pylist()
        chunked_arrays = zip(
            *_scan_words("\n".join([*strings, "\n"]), classify, stem_characters),
            strict=True,
        )
        self._starts, self._ends, self.hashes, self.stems = map(
            np.concatenate, chunked_arrays
        )
        self._text_starts = np.cumsum([0, *(len(string) + 1 for string in strings)])
        self.counts = np.diff(np.searchsorted(self._starts, self._text_starts))
        self.rows = np.repeat(np.arange(len(strings)), self.counts)

    def span(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of word ``first`` and the end of word ``last``, as code point offsets in their text."""
        text_offset = self._text_starts[self.rows[first]]
        return self._starts[first] - text_offset, self._ends[last] - text_offset


def _scan_words(
    text: str, classify: CharClassifier, stem_characters: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each chunk of text, yield its word start offsets and the ends, hashes and stems of words ending in it.

    A word's hash is the sum of its (character, position) hashes, so a word may span any number of chunks.
    """
    class_table = np.zeros(0, np.uint8)
    last_class = np.uint8(0)
    run_start = 0
    hash_carry = np.uint64(0)
    stem_carry = np.uint64(0)
    stems = np.zeros(0, np.uint64)
    for offset in range(0, len(text), PIECE_CHARACTERS):
        codes = np.frombuffer(
            text[offset : offset + PIECE_CHARACTERS].encode("utf-32-le"), np.uint32
        )
        if codes.max() >= len(class_table):
            class_table = classify(np.arange(codes.max() + 1, dtype=np.uint32)).astype(
                np.uint8
            )
        classes = class_table.take(codes)
        prev_classes = np.append(last_class, classes[:-1])
        edges = np.flatnonzero(classes != prev_classes)
        starts = edges[classes[edges] != 0]
        ends = edges[prev_classes[edges] != 0]
        run_starts = np.append(run_start, edges)
        positions = np.arange(1, len(codes) + 1) - np.repeat(
            run_starts, np.diff(edges, prepend=0, append=len(codes))
        )
        char_hashes = scramble(codes, positions) * (classes != 0)
        hashes, hash_carry = _segmented_sums(ends, char_hashes, hash_carry)
        if stem_characters:
            stems, stem_carry = _segmented_sums(
                ends, char_hashes * (positions <= stem_characters), stem_carry
            )
        last_class = classes[-1]
        run_start = run_starts[-1] - len(codes)
        yield offset + starts, offset + ends, hashes, stems


def _segmented_sums(
    ends: np.ndarray, values: np.ndarray, carry: np.uint64
) -> tuple[np.ndarray, np.uint64]:
    """Sum ``values`` between consecutive ``ends``, adding ``carry`` to the first. Return the sums and next carry."""
    prefix_sums = np.cumsum(np.append(carry, values))
    sums = np.diff(prefix_sums[ends], prepend=np.uint64(0), append=prefix_sums[-1])
    return sums[:-1], sums[-1]


def deduplicate_per_text(
    hashes: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (hash, row) pairs, sorted by hash. ``rows`` must be in ascending order."""
    order = np.argsort(hashes, kind="stable")
    hashes, rows = hashes[order], rows[order]
    run_starts = find_run_starts(hashes, rows)
    return hashes[run_starts], rows[run_starts]


def lookup_sorted(sorted_keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in ``sorted_keys``, or -1 if it is absent."""
    if not len(sorted_keys):
        return np.full(len(hashes), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, hashes), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == hashes, indices, -1)
