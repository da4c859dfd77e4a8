"""Tests that WARC files are read back byte for byte. All records, including the corrupt ones, are synthetic."""

from __future__ import annotations

import gzip

from shapegrid.llm.revisits import resolve_revisits
from shapegrid.llm.warc_files import read_warc
from tests.llm.test_revisits import response, revisit


def stored(warc_header, http_header, payload, length_error=0) -> bytes:
    block = f"{http_header}\r\n\r\n".encode() + (payload or b"")
    return (
        f"{warc_header}\r\nContent-Length: {len(block) + length_error}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def test_reads_plain_and_gzipped_files_with_corrupt_and_nested_records(spark, tmp_path):
    nested_archive = (
        bytes(range(256)) + b"\r\n\r\n" + stored(*response("nested", "a", 5))
    )
    records = [
        stored(*response("too short", "a", 3), length_error=40),
        stored(*response("full", "a", 2, 'ETag: "1"', body=nested_archive)),
        stored(*response("too long", "a", 4), length_error=-2),
        stored(*revisit("again", "a", 9, 'ETag: "1"')),
        stored(*response("cut off", "a", 6))[:-9],
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records[:4])))
    (tmp_path / "empty.warc").write_bytes(b"")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 400)

    warc_df = read_warc(session, str(tmp_path))
    rows = sorted(warc_df.collect())
    assert [row.damaged for row in rows] == [True, False, True, False] * 2 + [True]
    assert [row.payload for row in rows if not row.damaged] == [nested_archive, b""] * 2
    resolved = (
        resolve_revisits(warc_df)
        .select("record_id", "outcome", "response_id", "payload")
        .collect()
    )
    assert resolved == [("again", "validated", "full", nested_archive)] * 2
