"""Tests that token files round-trip the tokenizer's ids and support selective reads."""

from __future__ import annotations

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shapegrid.llm import queries
from shapegrid.llm.corpus import get_tokenizer_path
from shapegrid.llm.text_encoder import SEPARATE_LETTERS, TextEncoder
from shapegrid.llm.token_files import EncodingOptions, TokenFiles
from tests.brute_force import rows as stored_rows
from tests.llm import made_up
from tests.support import physical_plan, rows_scanned

WORD_TOKENIZER = queries.TRAINING_TOKENIZER
BYTE_TOKENIZER = "byte_bpe_50k.json"
FRAGMENTS = st.sampled_from(
    [*" \n.,'=sS7İΣ\u0301\u0338\u3000", "Word", "'ll", "<|endoftext|>"]
) | st.text(max_size=2)


def encode_texts(tokenizer_name: str, texts: list[str | None]) -> list[list[int]]:
    batch = Tokenizer.from_file(get_tokenizer_path(tokenizer_name)).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [[*encoding.ids, 2] for encoding in batch]


@pytest.fixture(scope="module")
def files(scattered, tmp_path_factory):
    documents = made_up.documents(
        scattered, [(i * 7 % 1000, made_up.prose(i, 40)) for i in range(1000)]
    )
    path = str(tmp_path_factory.mktemp("tokens") / "a [b]")
    options = EncodingOptions(row_group_bytes=8192, page_rows=10)
    return TokenFiles.write(
        documents, path, get_tokenizer_path(WORD_TOKENIZER), 2, options
    )


@pytest.fixture(scope="module")
def word_encoders():
    path = get_tokenizer_path(WORD_TOKENIZER)
    return TextEncoder(Path(path).read_text("utf-8")), Tokenizer.from_file(path)


@settings(max_examples=500)
@example(texts=["İ: \u0958. Word's."])
@given(
    texts=st.lists(
        st.lists(FRAGMENTS, max_size=12).map("".join), min_size=1, max_size=4
    )
)
def test_per_word_encoding_matches_tokenizer(word_encoders, texts):
    encoder, tokenizer = word_encoders
    ids, end_offsets = encoder(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, end_offsets[:-1])
    ] == expected


def test_encoding_matches_tokenizer_for_all_letter_pairs(word_encoders):
    encoder, tokenizer = word_encoders
    chunks = [
        SEPARATE_LETTERS[start : start + 16]
        for start in range(0, len(SEPARATE_LETTERS), 16)
    ]
    texts = [
        " ".join(letter + letter.join(chunk) for chunk in chunks)
        for letter in SEPARATE_LETTERS
    ]
    expected = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert np.array_equal(
        encoder(pa.array(texts))[0],
        np.concatenate([encoding.ids for encoding in expected]),
    )


@pytest.mark.parametrize(
    ("name", "encoding", "stored_as"),
    [
        (WORD_TOKENIZER, "dictionary", "RLE_DICTIONARY"),
        (BYTE_TOKENIZER, "delta", "DELTA_BINARY_PACKED"),
    ],
)
def test_edge_case_rows_round_trip(scattered, tmp_path, name, encoding, stored_as):
    doc_ids, texts = zip(*made_up.make_edge_case_rows(), strict=True)
    documents = made_up.documents(scattered, zip(doc_ids, texts, strict=True))
    token_files = TokenFiles.write(
        documents, str(tmp_path), get_tokenizer_path(name), 2, EncodingOptions(encoding)
    )
    actual = token_files.read().orderBy("start").collect()
    expected = made_up.to_sorted_tuples(
        zip(doc_ids, encode_texts(name, texts), strict=True)
    )
    assert (
        made_up.to_sorted_tuples((row.doc_id, row.token_ids) for row in actual)
        == expected
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(filter(None, doc_ids)),
    ]
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(len(row.token_ids) for row in actual)
    )
    largest_file = max(
        tmp_path.glob("tokens/*.parquet"), key=lambda file: file.stat().st_size
    )
    assert (
        stored_as
        in pq.ParquetFile(largest_file).metadata.row_group(0).column(4).encodings
    )


def test_files_are_sorted_with_small_row_groups_and_page_indexes(files):
    parts = [
        pq.ParquetFile(path)
        for path in sorted(Path(files.path, "tokens").glob("*.parquet"))
    ]
    assert len(parts) == files.shards().count() > 1
    assert [
        doc_id for part in parts for doc_id in part.read()["doc_id"].to_pylist()
    ] == list(range(1000))
    assert all(part.num_row_groups > 1 for part in parts)
    id_column, token_column = (parts[0].metadata.row_group(0).column(i) for i in (0, 4))
    assert (
        id_column.has_column_index
        and token_column.has_offset_index
        and "DELTA_BINARY_PACKED" in id_column.encodings
    )


def test_point_lookup_scans_one_page_and_length_query_prunes_token_column(files):
    with rows_scanned() as scanned:
        (row,) = files.read().where("doc_id = 7").checkpoint().collect()
    assert row.token_ids == encode_texts(WORD_TOKENIZER, [made_up.prose(1, 40)])[0]
    assert 0 < scanned("/tokens") <= 10
    assert "token_ids" not in physical_plan(
        files.read().select("doc_id", "start", "n_tokens")
    )


def test_read_range_spans_documents_and_files(files):
    def collect_tokens(df):
        return [
            token for row in df.orderBy("start").collect() for token in row.token_ids
        ]

    all_tokens = collect_tokens(files.read())
    boundary = files.shards().orderBy("shard").collect()[1].start
    assert (
        collect_tokens(files.read_range(boundary - 300, boundary + 5))
        == all_tokens[boundary - 300 : boundary + 5]
    )
    assert files.read_range(len(all_tokens), len(all_tokens) + 9).isEmpty()


def test_write_accepts_empty_table_and_rejects_existing_output(spark, tmp_path):
    args = (
        made_up.documents(spark, []),
        str(tmp_path),
        get_tokenizer_path(WORD_TOKENIZER),
        2,
    )
    assert queries.token_checksums(TokenFiles.write(*args)).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        TokenFiles.write(*args)


def test_sample_corpus_checksums_match_reference(spark, sample_dir):
    rows = sorted(stored_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])
    ids = encode_texts(WORD_TOKENIZER, [row["text"] for row in rows])
    expected = [
        (
            row["doc_id"],
            end - len(doc_tokens),
            len(doc_tokens),
            zlib.crc32(np.array(doc_tokens, "<u4")),
        )
        for row, doc_tokens, end in zip(
            rows, ids, accumulate(map(len, ids)), strict=True
        )
    ]
    assert sorted(queries.token_files(spark, sample_dir).collect()) == expected
