"""Tests that word tokenization is independent of chunk boundaries and uses limited memory on long texts."""

from __future__ import annotations

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shapegrid.functions.hashing import scramble
from shapegrid.llm import words
from shapegrid.llm.resampling import FeatureConfig
from shapegrid.llm.shingles import compute_shingle_sets
from shapegrid.llm.words import Words, alphanumeric, alphanumeric_or_symbols
from tests.llm import made_up


def reference_hash(word: str) -> int:
    return int(
        scramble(np.array(list(map(ord, word))), np.arange(1, len(word) + 1)).sum()
    )


@given(
    st.lists(st.text("abé漢1 \n!?😀", max_size=30), min_size=1, max_size=4),
    st.integers(1, 40),
)
def test_words_can_span_chunk_boundaries(texts, chunk_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(words, "PIECE_CHARACTERS", chunk_size)
        actual = Words(pa.array(texts), alphanumeric_or_symbols, stem_characters=2)
    matches = [
        (row, match)
        for row, text in enumerate(texts)
        for match in re.finditer(r"\w+|[^\w\s]+", text)
    ]
    expected = [
        (row, *match.span(), reference_hash(match[0]), reference_hash(match[0][:2]))
        for row, match in matches
    ]
    indices = np.arange(len(actual.rows))
    assert (
        list(
            zip(
                actual.rows,
                *actual.span(indices, indices),
                actual.hashes,
                actual.stems,
                strict=True,
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "kernel",
    [
        lambda texts: compute_shingle_sets(texts, 5),
        FeatureConfig().of,
        lambda texts: Words(texts, alphanumeric, 5),
    ],
)
@pytest.mark.parametrize(
    ("passage", "megabytes"),
    [(made_up.prose(1, 9000), 450), ("x", 60)],
    ids=["prose", "word"],
)
def test_peak_memory_is_within_limit_for_20mb_text(kernel, passage, megabytes):
    texts = pa.array([passage * (20_000_000 // len(passage.encode()))])
    tracemalloc.start()
    try:
        kernel(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < megabytes * 1_000_000
