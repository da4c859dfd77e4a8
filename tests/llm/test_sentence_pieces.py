"""Test that token ids and decoded texts match the sentencepiece library's output on whole texts."""

from __future__ import annotations

import random
import struct
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shapegrid.llm import queries, sentence_pieces
from shapegrid.llm.corpus import get_tokenizer_path
from shapegrid.llm.sentence_pieces import Segmenter, SentencePieceTokenizer
from tests.brute_force import rows as stored_rows
from tests.llm import made_up
from tests.support import find_plan_nodes

FRAGMENTS = [
    "of",
    "the",
    "é",
    "😀",
    "漢",
    " ",
    " ",
    " " * 17,
    "▁",
    "\n",
    "\r",
    ";",
    "\x00",
    "<s>",
    "<0x41>",
    "�",
    "7",
]


def edge_case_rows() -> list[tuple]:
    rng = random.Random(0)
    return [
        *made_up.make_edge_case_rows(),
        *((i, "".join(rng.choices(FRAGMENTS, k=i % 16))) for i in range(3000)),
    ]


def serialize_extra_piece(piece: str) -> bytes:
    """Return protobuf bytes that add a piece with the highest score when appended to a model file."""
    fields = (
        b"\x0a"
        + bytes([len(piece.encode())])
        + piece.encode()
        + b"\x15"
        + struct.pack("<f", 1.0)
    )
    return b"\x0a" + bytes([len(fields)]) + fields


MODEL_VARIANTS = {
    "as it is": b"",
    "with a piece across two words": serialize_extra_piece("▁of▁the"),
    "without repeated spaces or a first marker": bytes.fromhex("1a04 1800 2001"),
}


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path(queries.SENTENCEPIECE_MODEL)


@pytest.mark.parametrize("change", MODEL_VARIANTS)
def test_edge_case_texts_match_reference_with_small_batches(
    scattered, model_path, tmp_path, monkeypatch, change
):
    monkeypatch.setattr(sentence_pieces, "PARCEL_BYTES", 20_000)
    (variant_path := tmp_path / "changed.model").write_bytes(
        Path(model_path).read_bytes() + MODEL_VARIANTS[change]
    )
    reference = SentencePieceProcessor(model_file=str(variant_path))
    tokenizer = SentencePieceTokenizer.load(scattered, str(variant_path))
    rows = edge_case_rows()
    encoded_df = tokenizer.encode(
        made_up.documents(scattered, rows), add_start=True, add_end=True
    )
    expected = [
        (doc_id, reference.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in rows
    ]
    actual = encoded_df.withColumn("decoded", tokenizer.decode(F.col("ids"))).collect()
    assert made_up.to_sorted_tuples(actual) == made_up.to_sorted_tuples(
        (i, ids, reference.decode(ids)) for i, ids in expected
    )
    assert any(32_000 in ids for _, ids in expected) == ("across" in change)


def test_segments_each_distinct_chunk_once(scattered, model_path, monkeypatch):
    chunk_counter = scattered.sparkContext.accumulator(0)
    original_segment = Segmenter.segment

    class CountingSegmenter(Segmenter):
        def segment(self, chunks):
            chunk_counter.add(sum(map(bool, chunks)))
            return original_segment(self, chunks)

    monkeypatch.setattr(sentence_pieces, "PARCEL_BYTES", 5000)
    model_bytes = Path(model_path).read_bytes()
    texts = [made_up.prose(seed % 40, 200) for seed in range(60)]
    tokenizer = SentencePieceTokenizer(lambda: CountingSegmenter(model_bytes), 1, 2)
    assert len(
        tokenizer.encode(made_up.documents(scattered, enumerate(texts))).collect()
    ) == len(texts)
    assert chunk_counter.value == len({word for text in texts for word in text.split()})


def test_encodes_empty_table_and_null_or_empty_texts(spark, model_path):
    tokenizer = SentencePieceTokenizer.load(spark, model_path)
    assert tokenizer.encode(made_up.documents(spark, [])).isEmpty()
    assert sorted(
        tokenizer.encode(made_up.documents(spark, [(1, None), (2, "")])).collect()
    ) == [(1, []), (2, [])]


def test_decodes_null_and_invalid_token_ids(spark, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    invalid_utf8_ids = [264, 3 + 0xE2, 3 + 0x96, 264]
    ids_df = made_up.table(
        spark,
        [(None,), ([],), (invalid_utf8_ids,), ([264, None, -5, 10**6],)],
        ids=pa.list_(pa.int32()),
    )
    decoded = ids_df.select(
        SentencePieceTokenizer.load(spark, model_path).decode(F.col("ids"))
    ).collect()
    assert [text for (text,) in decoded] == [
        None,
        "",
        reference.decode(invalid_utf8_ids),
        reference.decode([264, 0, 0, 0]),
    ]


def test_sample_corpus_matches_reference_with_single_scan(
    spark, sample_dir, model_path
):
    def compute_token_count_and_digests(text: str | None) -> tuple:
        ids = reference.encode(text or "", add_eos=True)
        return len(ids), *(
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), reference.decode(ids))
        )

    reference = SentencePieceProcessor(model_file=model_path)
    result_df = queries.piece_round_trip(spark, sample_dir)
    expected = [
        (row["doc_id"], *compute_token_count_and_digests(row["text"]))
        for row in stored_rows(sample_dir, "documents")
    ]
    assert sorted(result_df.collect()) == sorted(expected)
    assert len(list(find_plan_nodes(result_df, "FileSourceScanExec"))) == 1
    assert len(list(find_plan_nodes(result_df, "ShuffleExchangeExec"))) == 3
