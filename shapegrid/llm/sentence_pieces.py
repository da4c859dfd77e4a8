"""Distributed SentencePiece encoding that segments each distinct word once.

SentencePiece represents a space with the marker ``▁``. If no piece has a marker after another character,
no piece spans a word boundary. A text's token ids are then the concatenated ids of its *chunks* (words with their
leading markers), so encoding becomes a join against a chunk-to-ids lookup table:

1. Each *parcel* (a multi-megabyte batch of texts) is dictionary-encoded into distinct chunks and indices (*slots*).
2. The distinct chunks are hash-partitioned, and each is segmented once in its partition.
3. The token ids are joined back to the parcel and gathered by dictionary index.

Deduplicating chunks within each parcel prevents frequent words from causing skew. One row per word would be
several times the size of the texts, so chunks are shuffled in compressed batches (*bundles*) instead.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shapegrid.functions.arrays import arrow_schema, to_batch, to_numpy
from shapegrid.llm.blocks import (
    CACHED_BLOCK_BYTES,
    WordCache,
    cache_per_worker,
    iter_text_blocks,
    to_list_array,
    utf8_bytes,
)
from shapegrid.llm.corpus import select_texts_with_position

MARKER = "▁"
PARCEL_BYTES = 1 << 25
# More partitions than this would leave too few chunks per bundle to compress well.
MAX_PARTS = 2048
TEXTS_PER_SLICE = 256
# A golden-ratio stride spreads any number of parcels evenly across tasks.
GOLDEN_STEP = 0.618

# Appending this protobuf message to a model clears three normaliser fields: the character map, the
# dummy prefix and extra whitespace removal. The model then leaves already normalised text unchanged.
VERBATIM = bytes.fromhex("1a06 1200 1800 2000")

PARCEL_SCHEMA = "task int, parcel bigint, layout binary, chunks binary"
BUNDLE_SCHEMA = "task int, parcel bigint, part int, bundle binary"


class Segmenter:
    """Executor-side wrapper around a SentencePiece model."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        self._verbatim = SentencePieceProcessor(model_proto=model + VERBATIM)
        pieces = self.processor.id_to_piece(list(range(self.processor.vocab_size())))
        self._can_split = MARKER in pieces and not any(
            MARKER in piece.lstrip(MARKER) for piece in pieces
        )

    def chunks(self, texts: pa.Array) -> pa.ListArray:
        """Normalise each text and split it into chunks. If pieces can span words, each text is a single chunk."""
        normalized = pa.array(
            [self.processor.normalize(text) for text in texts.to_pylist()], pa.string()
        )
        data, text_offsets = utf8_bytes(normalized)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._can_split:
            first, second, third = MARKER.encode()
            marker_offsets = np.flatnonzero(
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_boundary[marker_offsets[np.diff(marker_offsets, prepend=-4) != 3]] = True
        chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        chunks = pa.StringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
        )
        return to_list_array(
            chunks, np.diff(np.searchsorted(chunk_offsets, text_offsets))
        )

    def segment(self, chunks: list[str]) -> list[list[int]]:
        return self._verbatim.encode(chunks, num_threads=1)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < self.processor.vocab_size()),
            ids,
            self.processor.unk_id(),
        )
        bounds = pairwise(
            [0, *np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())]
        )
        decoded = [
            self.processor.decode(ids[start:end].tolist()) for start, end in bounds
        ]
        return pa.array(decoded, pa.string(), mask=to_numpy(id_lists.is_null()))


@dataclass(frozen=True)
class SentencePieceTokenizer:
    """Tokenizer backed by a SentencePiece model that is broadcast to the executors."""

    segmenter: Callable[[], Segmenter]
    start_id: int
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> SentencePieceTokenizer:
        model = Path(model_path).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)
        return cls(
            cache_per_worker(spark, model, Segmenter),
            processor.bos_id(),
            processor.eos_id(),
        )

    def encode(
        self,
        documents: DataFrame,
        add_start: bool = False,
        add_end: bool = False,
        round_trip: bool = False,
    ) -> DataFrame:
        """Encode each ``(doc_id, text)`` row as ``(doc_id, ids)``, without subword sampling.

        BPE models produce exactly the same ids as the library. Unigram scores are summed per chunk, so
        segmentations that tie within rounding error may resolve differently. ``round_trip`` adds a ``decoded``
        text column, using less memory than calling ``decode`` on the result.

        Null texts are treated as empty and contain only the requested BOS and EOS ids. Long texts are not
        truncated. Rows with a null ``doc_id`` and duplicate rows each produce an output row. Empty input
        returns an empty DataFrame; extra columns are ignored.
        """
        if (add_start and self.start_id < 0) or (add_end and self.end_id < 0):
            raise ValueError("the model has no such start or end id")
        segmenter = self.segmenter
        num_tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_parts = min(num_tasks, MAX_PARTS)
        special_ids = ([self.start_id] * add_start, [self.end_id] * add_end)
        result_ddl = "doc_id bigint, ids array<int>" + ", decoded string" * round_trip
        parcel_schema, bundle_schema, result_schema = map(
            arrow_schema, (PARCEL_SCHEMA, BUNDLE_SCHEMA, result_ddl)
        )

        def build_parcels(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Parcels are few and large, so assign them to tasks by stride; hash partitioning would cause skew.
            for index, (parcel_id, blocks) in enumerate(_group_blocks_by_size(batches)):
                task_id = (
                    TaskContext.get().partitionId()
                    + int(index * GOLDEN_STEP * num_tasks)
                ) % num_tasks
                row = {
                    "task": task_id,
                    "parcel": parcel_id,
                    **_split_into_chunks(blocks, segmenter()),
                }
                yield pa.RecordBatch.from_pylist([row], parcel_schema)

        def build_lookup_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                chunks, slots = _partition_chunks(row["chunks"][0], num_parts)
                part_ids = np.flatnonzero([len(part_slots) for part_slots in slots])
                bundles = pa.array(
                    [
                        _serialize_columns(chunk=chunks.take(slots[part]))
                        for part in part_ids
                    ],
                    pa.binary(),
                )
                join_keys = (
                    pa.repeat(row[name][0], len(part_ids))
                    for name in ("task", "parcel")
                )
                yield to_batch([*join_keys, part_ids, bundles], bundle_schema)

        def segment_chunks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cache = WordCache(segmenter().segment, pa.list_(pa.int32()))
            for row in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                ids = cache(
                    _deserialize_table(row["bundle"][0])["chunk"].combine_chunks()
                )
                yield to_batch(
                    [
                        row["task"],
                        row["parcel"],
                        row["part"],
                        pa.array([_serialize_columns(ids=ids)]),
                    ],
                    bundle_schema,
                )

        def join_by_position(parcel: pa.Table, responses: pa.Table) -> pa.Table:
            bundles = (
                _deserialize_table(bundle)["ids"].combine_chunks()
                for bundle in responses.sort_by("part")["bundle"]
            )
            lookup = pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *bundles])
            lookup = lookup.take(
                np.argsort(
                    np.concatenate(_partition_chunks(parcel["chunks"][0], num_parts)[1])
                )
            )
            result_batches = []
            for layout in _deserialize_table(parcel["layout"][0]).to_batches(
                TEXTS_PER_SLICE
            ):
                ids = _gather_token_ids(lookup, layout["slots"], *special_ids)
                decoded = [segmenter().decode(ids)] if round_trip else []
                result_batches.append(
                    to_batch([layout["doc_id"], ids, *decoded], result_schema)
                )
            return pa.Table.from_batches(result_batches, result_schema)

        # Both sides of the join reuse the same parcel shuffle, so the texts are split only once.
        parcels = (
            select_texts_with_position(documents)
            .mapInArrow(build_parcels, PARCEL_SCHEMA)
            .repartitionById(num_tasks, "task")
        )
        requests = parcels.mapInArrow(
            build_lookup_requests, BUNDLE_SCHEMA
        ).repartitionById(num_parts, "part")
        responses = requests.mapInArrow(segment_chunks, BUNDLE_SCHEMA).repartitionById(
            num_tasks, "task"
        )
        cogrouped = parcels.groupBy("task", "parcel").cogroup(
            responses.groupBy("task", "parcel")
        )
        return cogrouped.applyInArrow(join_by_position, result_ddl)

    def decode(self, ids: Column) -> Column:
        """Decode a column of token id arrays to text, matching the library's output.

        A null array returns null. Null and out-of-vocabulary ids are decoded as the unknown piece.
        """
        segmenter = self.segmenter

        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), TEXTS_PER_SLICE):
                    yield segmenter().decode(batch.slice(start, TEXTS_PER_SLICE))

        return F.arrow_udf(decode_ids, "string")(ids)


def _group_blocks_by_size(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group consecutive blocks into parcels of about ``PARCEL_BYTES``, keyed by their first row's position."""
    parcel_id, current_bytes = 0, PARCEL_BYTES

    def assign_parcel_id(block: pa.RecordBatch) -> int:
        nonlocal parcel_id, current_bytes
        if current_bytes >= PARCEL_BYTES:
            parcel_id, current_bytes = block["place"][0].as_py(), 0
        current_bytes += block.nbytes
        return parcel_id

    return groupby(
        iter_text_blocks(batches, min(CACHED_BLOCK_BYTES, PARCEL_BYTES)),
        assign_parcel_id,
    )


def _split_into_chunks(
    blocks: Iterable[pa.RecordBatch], segmenter: Segmenter
) -> dict[str, bytes]:
    """Dictionary-encode a parcel into its distinct ``chunks`` and a ``layout`` of each text's indices."""
    doc_ids, chunk_counts, encoded_blocks = [], [], []
    for block in blocks:
        chunks = segmenter.chunks(block["text"])
        doc_ids += block["doc_id"].to_pylist()
        chunk_counts.append(chunks.value_lengths().to_numpy())
        encoded_blocks.append(chunks.flatten().dictionary_encode())
    unified = pa.concat_arrays(encoded_blocks)
    codes = unified.indices.to_numpy()
    # Give frequent chunks the lowest indices, whose zero high bytes compress well.
    order = np.argsort(-np.bincount(codes), kind="stable")
    slots = to_list_array(
        np.argsort(order).astype(np.int32)[codes], np.concatenate(chunk_counts)
    )
    return {
        "layout": _serialize_columns(doc_id=pa.array(doc_ids, pa.int64()), slots=slots),
        "chunks": _serialize_columns(chunk=unified.dictionary.take(order)),
    }


def _partition_chunks(
    serialized_chunks: pa.BinaryScalar, parts: int
) -> tuple[pa.Array, list[np.ndarray]]:
    """Hash-partition a parcel's chunks, returning the chunks and the indices in each partition."""
    chunks = _deserialize_table(serialized_chunks)["chunk"].combine_chunks()
    part_ids = (
        np.fromiter(
            map(zlib.crc32, to_numpy(chunks.cast(pa.binary()))), np.uint32, len(chunks)
        )
        % parts
    )
    end_offsets = np.cumsum(np.bincount(part_ids, minlength=parts))
    return chunks, np.split(
        np.argsort(part_ids.astype(np.uint16), kind="stable"), end_offsets[:-1]
    )


def _gather_token_ids(
    lookup: pa.ListArray,
    slots: pa.ListArray,
    prefix_ids: list[int],
    suffix_ids: list[int],
) -> pa.ListArray:
    """Look up and concatenate the token ids for each list of slots, adding the prefix and suffix ids."""
    gathered = lookup.take(slots.flatten())
    ids = gathered.values.to_numpy()
    offsets = gathered.offsets.to_numpy()[
        np.append(0, np.cumsum(slots.value_lengths()))
    ]
    prefix = np.array(prefix_ids, np.int32)
    suffix = np.array(suffix_ids, np.int32)
    return pa.array(
        [
            np.concatenate([prefix, ids[start:end], suffix])
            for start, end in pairwise(offsets)
        ]
    )


def _serialize_columns(**columns: pa.Array) -> bytes:
    sink = pa.BufferOutputStream()
    encodings = {f"{name}.list.element": "BYTE_STREAM_SPLIT" for name in columns}
    write_options = {
        "use_dictionary": False,
        "write_statistics": False,
        "store_schema": False,
    }
    pq.write_table(
        pa.table(columns),
        sink,
        compression="zstd",
        column_encoding=encodings,
        **write_options,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_table(payload: pa.BinaryScalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(payload.as_buffer())).read(use_threads=False)
