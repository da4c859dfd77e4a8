"""Read ``.warc`` and ``.warc.gz`` files (ISO 28500) into a DataFrame of records.

Spark's text reader decompresses the files and splits them on the record delimiter, so no file is held in memory.
The delimiter can also occur inside a payload, so chunks are reassembled using each record's ``Content-Length``.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shapegrid.functions.arrays import arrow_schema

BLANK_LINE, VERSION = b"\r\n\r\n", b"WARC/1."
CONTENT_LENGTH_PATTERN = re.compile(
    rb"\ncontent-length:[ \t]*(\d{1,18})", re.IGNORECASE
)
MAX_JOINED_BYTES = 1 << 28
BATCH_BYTES = 1 << 23

RECORD_SCHEMA = "file string, record_no bigint, warc_header string, http_header string, payload binary, damaged boolean"


def read_warc(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Return one ``(file, record_no, warc_header, http_header, payload, damaged)`` row per WARC record.

    A record without an HTTP response has a null ``http_header`` and its whole content block as ``payload``.
    A record that does not match its ``Content-Length`` is marked ``damaged``: both headers are null, ``payload``
    holds its raw bytes, and parsing resumes at the next record. The same applies to a record larger than
    ``MAX_JOINED_BYTES`` that contains nested records. An empty file yields no rows, and a corrupt gzip stream
    fails the job. One shuffle is needed to restore the record order within each file.
    """
    schema = arrow_schema(RECORD_SCHEMA)

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file, file_rows in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("file")
        ):
            chunks = (
                VERSION + row["piece"] if i else row["piece"]
                for i, row in enumerate(file_rows)
            )
            for record_no, (header, block) in enumerate(_parse_records(chunks)):
                rows.append(
                    {"file": file, "record_no": record_no, **_columns(header, block)}
                )
                if (
                    buffered_bytes := buffered_bytes + len(header or b"") + len(block)
                ) >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    chunks_df = spark.read.text(paths, lineSep=(BLANK_LINE + VERSION).decode()).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").cast("binary").alias("piece"),
    )
    sorted_df = chunks_df.repartition("file").sortWithinPartitions(
        "file", "split", "place"
    )
    return sorted_df.mapInArrow(parse_partition, RECORD_SCHEMA)


def _parse_records(chunks: Iterator[bytes]) -> Iterator[tuple[bytes | None, bytes]]:
    """Yield ``(header, block)`` for each record in one file, or ``(None, raw bytes)`` for a damaged record."""
    lookahead: deque[bytes] = deque()

    def read_chunk() -> bytes | None:
        return lookahead.popleft() if lookahead else next(chunks, None)

    while (chunk := read_chunk()) is not None:
        header, _, block_prefix = chunk.partition(BLANK_LINE)
        if not header.startswith(VERSION) or not (
            length_match := CONTENT_LENGTH_PATTERN.search(header)
        ):
            yield None, chunk
            continue
        content_length = int(length_match[1])
        bytes_read = len(block_prefix)
        extra_chunks = []
        while (
            bytes_read < content_length <= MAX_JOINED_BYTES
            and (next_chunk := read_chunk()) is not None
        ):
            extra_chunks.append(next_chunk)
            bytes_read += len(BLANK_LINE) + len(next_chunk)
        block = BLANK_LINE.join([block_prefix, *extra_chunks])
        if bytes_read >= content_length and not block[content_length:].strip(b"\r\n"):
            yield header, block[:content_length]
        else:
            lookahead.extendleft(reversed(extra_chunks))
            yield None, chunk


def _columns(header: bytes | None, block: bytes) -> dict:
    if header is None:
        return {"payload": block, "damaged": True}
    columns = {
        "warc_header": header.decode(errors="replace"),
        "payload": block,
        "damaged": False,
    }
    if block.startswith(b"HTTP/"):
        http_header, _, payload = block.partition(BLANK_LINE)
        columns.update(http_header=http_header.decode("latin-1"), payload=payload)
    return columns
