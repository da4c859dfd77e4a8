"""Store token ids as Parquet list columns, laid out for selective reads.

::

    tokens/part-....parquet   doc_id, shard, offset, n_tokens, token_ids; one doc_id range per file
    shards/part-....parquet   shard, start, n_tokens, n_documents, first_doc_id, last_doc_id

Rows are sorted by ``doc_id`` and written in row groups and pages of a configured size. Statistics and
page indexes let readers fetch a few documents without decoding the rest, and lengths can be read without
scanning ``token_ids``. ``shards`` is written last, so a directory without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shapegrid.functions.arrays import arrow_schema, to_batch
from shapegrid.llm.blocks import (
    CACHED_BLOCK_BYTES,
    cache_per_worker,
    iter_text_blocks,
    to_list_array,
)
from shapegrid.llm.corpus import select_texts
from shapegrid.llm.ordering import with_preceding_sum
from shapegrid.llm.text_encoder import TextEncoder
from shapegrid.operators.joins import broadcast_if_small
from shapegrid.sources.files import escape_glob

TOKENS_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, token_ids array<int>"
)


@dataclass(frozen=True)
class EncodingOptions:
    """Parquet encoding settings. ``dictionary`` works best for token ids; ``delta`` suits nearly sorted ids."""

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 128

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"encoding must be dictionary or delta, not {self.encoding}"
            )

    def options(self) -> dict[str, str]:
        """Return Parquet writer options. The v2 writer delta-encodes integers when dictionary encoding is off."""
        return {
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#token_ids.list.element": str(
                self.encoding == "dictionary"
            ).lower(),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": str(self.page_rows),
        }


@dataclass(frozen=True)
class TokenFiles:
    """Reads and writes a directory of token files."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        path: str,
        tokenizer_path: str,
        end_id: int,
        layout: EncodingOptions = EncodingOptions(),
    ) -> TokenFiles:
        """Tokenize each ``(doc_id, text)`` row, append ``end_id``, and write the result to a new directory.

        Null and empty texts produce only ``end_id``, and long texts are not split across rows. Null ids sort first.
        Rows with duplicate ids are all written, in a deterministic order. Empty input produces files with
        no rows; extra columns are ignored. Texts are shuffled once; token ids are never shuffled.
        """
        spark = documents.sparkSession
        get_encoder = cache_per_worker(
            spark, Path(tokenizer_path).read_text(encoding="utf-8"), TextEncoder
        )
        schema = arrow_schema(TOKENS_SCHEMA)

        def encode_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokens_written = 0
            for block in iter_text_blocks(batches, CACHED_BLOCK_BYTES):
                ids, end_offsets = get_encoder()(block["text"])
                lengths = np.diff(end_offsets, prepend=0).astype(np.int64) + 1
                offsets = tokens_written + np.cumsum(lengths) - lengths
                token_ids = to_list_array(np.insert(ids, end_offsets, end_id), lengths)
                yield to_batch(
                    [block["doc_id"], block["shard"], offsets, lengths, token_ids],
                    schema,
                )
                tokens_written += int(lengths.sum())

        sort_keys = ("doc_id", F.xxhash64("text"))
        sorted_texts = (
            select_texts(documents)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        tokens = sorted_texts.withColumn("shard", F.spark_partition_id()).mapInArrow(
            encode_shard, TOKENS_SCHEMA
        )
        files = cls(spark, path.rstrip("/"))
        tokens.write.options(**layout.options()).parquet(f"{files.path}/tokens")
        files._describe_shards().write.parquet(f"{files.path}/shards")
        return files

    def shards(self) -> DataFrame:
        """Return shard metadata: one row per file, with its document and token ranges."""
        return self.spark.read.parquet(escape_glob(f"{self.path}/shards"))

    def read(self) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, token_ids)``, where ``start`` is the document's global token offset.

        Filters on ``doc_id`` are pushed down to the page index, and ``token_ids`` is decoded only if selected.
        """
        return self._with_starts(self._tokens())

    def read_range(self, start: int, end: int) -> DataFrame:
        """Return the tokens at global offsets ``[start, end)`` as document slices, with the same schema as ``read``."""
        overlapping_shards = self.shards().where(_overlaps_range(start, end))
        first_shard, last_shard = overlapping_shards.agg(
            F.min("shard"), F.max("shard")
        ).first()
        tokens = self._with_starts(
            self._tokens().where(F.col("shard").between(first_shard, last_shard))
        )
        slice_start = F.greatest("start", F.lit(start))
        slice_end = F.least(F.col("start") + F.col("n_tokens"), F.lit(end))
        token_slice = F.slice(
            "token_ids",
            (slice_start - F.col("start") + 1).cast("int"),
            (slice_end - slice_start).cast("int"),
        )
        return tokens.where(slice_start < slice_end).select(
            "doc_id",
            slice_start.alias("start"),
            (slice_end - slice_start).alias("n_tokens"),
            token_slice.alias("token_ids"),
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(TOKENS_SCHEMA).parquet(
            escape_glob(f"{self.path}/tokens")
        )

    def _with_starts(self, tokens: DataFrame) -> DataFrame:
        joined = tokens.join(
            broadcast_if_small(self.shards().select("shard", "start")), "shard"
        )
        return joined.select(
            "doc_id",
            (F.col("start") + F.col("offset")).alias("start"),
            "n_tokens",
            "token_ids",
        )

    def _describe_shards(self) -> DataFrame:
        shard_stats = (
            self._tokens()
            .groupBy("shard")
            .agg(
                F.sum("n_tokens").alias("n_tokens"),
                F.count("*").alias("n_documents"),
                F.min("doc_id").alias("first_doc_id"),
                F.max("doc_id").alias("last_doc_id"),
            )
        )
        return with_preceding_sum(
            shard_stats, [], ["shard"], F.col("n_tokens"), "start"
        )


def _overlaps_range(start: int, end: int) -> Column:
    return (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
