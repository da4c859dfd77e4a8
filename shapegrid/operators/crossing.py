"""Block nested-loop join of a large query batch with a collection, without replicating rows in a shuffle.

Tiles work well when each row is compared with few others. When a query must be compared with a fraction of the whole
collection, their shuffle size grows with the product of the two tables. Here each side is written once, in blocks,
and a cross join pairs their partitions. Each task buffers one bounded query partition and streams one series
partition block by block. Reads scale with the product of the partition counts; writes scale only with the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.arrays import arrow_schema, to_arrow, to_batch, to_numpy
from shapegrid.functions.blocks import Block, Embedding
from shapegrid.functions.shapes import znormalize
from shapegrid.runtime import materialize

QUERIES_PER_TASK = 65_536
PACKED_ROWS = 4096
SERIES_PARTS_PER_CORE = 2
SERIES_PER_SORT = 131_072
MAX_SPOOLED_BYTES = 1 << 26

# Takes a block's points and returns derived columns to store with the block.
DeriveColumns = Callable[[np.ndarray], dict[str, np.ndarray]]
# Takes a task's queries and its series blocks, and returns the output columns in any number of chunks.
CrossJoinKernel = Callable[[Block, Iterator[Block]], Iterable[Sequence[np.ndarray]]]


def pack_queries(
    queries: DataFrame,
    derive: DeriveColumns | None = None,
    cluster_by: Column | None = None,
) -> DataFrame:
    """Pack queries into partitions of up to about ``QUERIES_PER_TASK`` rows, colocating equal ``cluster_by`` values."""
    num_partitions = queries.count() // QUERIES_PER_TASK + 1
    if cluster_by is None or num_partitions == 1:
        return _pack_partitions(queries.repartition(num_partitions, "query_id"), derive)
    return _pack_partitions(
        queries.withColumn("near", cluster_by)
        .repartitionByRange(num_partitions, "near", "query_id")
        .drop("near"),
        derive,
    )


def pack_series(series: DataFrame, derive: DeriveColumns | None = None) -> DataFrame:
    """Pack series into a few partitions per core, without a shuffle."""
    return _pack_partitions(
        series.coalesce(
            SERIES_PARTS_PER_CORE * series.sparkSession.sparkContext.defaultParallelism
        ),
        derive,
    )


def pack_buckets(
    series: DataFrame, count: int, derive: DeriveColumns | None = None
) -> DataFrame:
    """Pack up to ``count`` series into one balanced partition per core, with a single ``bucket`` per block."""
    cores = series.sparkSession.sparkContext.defaultParallelism
    partitioned = series.repartitionByRange(
        cores * (count // (cores * SERIES_PER_SORT) + 1), "bucket", "series_id"
    )
    return pack_runs(partitioned.sortWithinPartitions("bucket"), derive)


def pack_runs(series: DataFrame, derive: DeriveColumns | None = None) -> DataFrame:
    """Like ``pack_buckets``, but without a shuffle, for series already clustered into long runs by ``bucket``."""
    return _pack_partitions(
        series.coalesce(series.sparkSession.sparkContext.defaultParallelism),
        derive,
        "bucket",
    )


def cross(
    queries: DataFrame,
    series: DataFrame,
    kernel: CrossJoinKernel,
    schema: str,
    embed: Embedding = znormalize,
) -> DataFrame:
    """Run ``kernel`` on every combination of a packed query partition and a packed series partition."""
    output_schema = arrow_schema(schema)

    def compare_partitions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["asked"], batch["stored"], strict=True)
        )
        query_tables = []
        for query_blob, series_blob in rows:
            if series_blob.is_valid:
                query_block = Block.of(pa.concat_tables(query_tables), embed)
                query_tables.clear()
                series_blocks = (
                    Block.of(_deserialize_block(blob), embed)
                    for _, blob in chain([(query_blob, series_blob)], rows)
                )
                yield from (
                    to_batch(columns, output_schema)
                    for columns in kernel(query_block, series_blocks)
                    if columns
                )
            else:
                query_tables.append(_deserialize_block(query_blob))

    # Blocks join only the other partition's leading null sentinel, so a task receives each block once, queries first.
    join_condition = F.col("asked").isNull() != F.col("stored").isNull()
    joined = series.toDF("stored").join(
        queries.toDF("asked").hint("shuffle_replicate_nl"), join_condition
    )
    return joined.mapInArrow(compare_partitions, schema)


def _pack_partitions(
    rows: DataFrame, derive: DeriveColumns | None, split_column: str | None = None
) -> DataFrame:
    """Encode each non-empty partition as a null sentinel followed by its rows in serialised blocks."""
    max_rows = PACKED_ROWS
    schema = arrow_schema("block binary")

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        keys = to_numpy(batch[split_column]) if split_column else np.zeros(len(batch))
        for start, end in pairwise(
            [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(batch)]
        ):
            for offset in range(start, end, max_rows):
                yield batch.slice(offset, min(max_rows, end - offset))

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Consume all input before yielding: a worker's socket can stall when it is full in both directions.
        with SpooledTemporaryFile(MAX_SPOOLED_BYTES) as spool:
            sizes = [
                spool.write(_serialize_block(block, derive))
                for batch in batches
                for block in split_batch(batch)
            ]
            spool.seek(0)
            for blob in chain([None], map(spool.read, sizes)) if sizes else ():
                yield pa.record_batch([[blob]], schema=schema)

    return materialize(rows.mapInArrow(pack_partition, "block binary"))


def _serialize_block(block: pa.RecordBatch, derive: DeriveColumns | None) -> bytes:
    for name, values in derive(to_numpy(block["points"])).items() if derive else ():
        block = block.append_column(name, to_arrow(values))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, block.schema) as writer:
        writer.write_batch(block)
    return sink.getvalue().to_pybytes()


def _deserialize_block(blob: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(blob.as_buffer()).read_all()
