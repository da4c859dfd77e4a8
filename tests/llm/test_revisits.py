"""Test that each WARC revisit resolves to the response an HTTP cache would serve. All records are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

from shapegrid.llm.revisits import resolve_revisits
from shapegrid.llm.warc import canonicalize_url
from tests.llm import made_up

NOT_MODIFIED_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/server-not-modified"
)
IDENTICAL_PAYLOAD_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
)


def warc_header(record_type, record_id, path, seconds, *extra_fields):
    date = (
        f"2024-01-01T00:{seconds // 60:02}:{seconds % 60:02}Z"
        if seconds >= 0
        else "someday"
    )
    fields = [
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"warc-date: {date}",
        *extra_fields,
    ]
    return "\r\n".join(
        [
            "WARC/1.0",
            *fields,
            *([f"WARC-Target-URI: <http://example.org/{path}>"] if path else []),
        ]
    )


def response(record_id, path, seconds, *http_fields, status=200, warc=(), body=None):
    http_header = "\r\n".join([f"HTTP/1.1 {status} Whatever", *http_fields])
    return (
        warc_header("response", record_id, path, seconds, *warc),
        http_header,
        body or record_id.encode(),
    )


def revisit(record_id, path, seconds, *http_fields, profile=NOT_MODIFIED_HEADER):
    http_header = (
        "\r\n".join(["HTTP/1.1 304 Not Modified", *http_fields])
        if http_fields
        else None
    )
    return warc_header("revisit", record_id, path, seconds, profile), http_header, None


def collect_resolved_revisits(spark, records):
    records_df = made_up.table(
        spark,
        records,
        warc_header=pa.string(),
        http_header=pa.string(),
        payload=pa.binary(),
    )
    return resolve_revisits(records_df).collect()


def test_cache_validators_header_merging_and_edge_case_records(spark):
    cached_headers = (
        'ETag: "1"',
        "Last-Modified: Monday",
        "Content-Length: 5",
        "Set-Cookie: a",
        "set-cookie: b",
        "Server: x",
    )
    revisit_headers = (
        "SET-COOKIE: c",
        "Content-Length: 0",
        "Connection: close, X-Hop",
        "X-Hop: 1",
        "Vary: a,\r\n\tb",
        'etag: "1"',
    )
    large_payload = bytes(range(256)) * 20_000
    records = [
        response("old", "a", 1, 'ETag: "0"'),
        *[response("full", "a", 2, *cached_headers)] * 2,
        response("error", "a", 3, status=500),
        response("cut", "a", 4, warc=["WARC-Truncated: length"]),
        response("weak", "b", 1, 'ETag: W/"1"', body=large_payload),
        *(response(record_id, "c", 1) for record_id in ("tie-1", "tie-2")),
        response("undated", "d", -1),
        response("homeless", None, 1),
        (*response("hollow", "e", 1)[:2], None),
        (None, None, None),
        ("", "", b""),
        *[revisit("strong", "a#top", 9, *revisit_headers)] * 2,
        revisit("weakened", "a", 9, 'ETag: W/"1"'),
        revisit("dated", "a", 9, "Last-Modified: Monday"),
        revisit("older", "a", 9, 'ETag: "0"', "Last-Modified: Monday"),
        revisit("simultaneous", "a", 2),
        revisit("early", "a", 0),
        revisit("other profile", "a", 9, profile=IDENTICAL_PAYLOAD_HEADER),
        revisit("both weak", "b", 9, 'ETag: W/"1"'),
        revisit("too strong", "b", 9, 'ETag: "1"'),
        revisit("unconfirmed", "b", 9, "Last-Modified: Monday"),
        *(revisit(f"page {path}", path, 9) for path in ("c", "d", "e", None)),
        revisit("timeless", "a", -1),
    ]
    actual = collect_resolved_revisits(spark, records)
    assert sorted(
        (row.record_id, row.outcome, row.response_id, row.payload) for row in actual
    ) == [
        ("both weak", "validated", "weak", large_payload),
        ("dated", "validated", "full", b"full"),
        ("early", "no_response", None, None),
        ("older", "mismatch", "full", None),
        ("page None", "no_response", None, None),
        ("page c", "assumed", "tie-2", b"tie-2"),
        ("page d", "no_response", None, None),
        ("page e", "assumed", "hollow", None),
        ("simultaneous", "assumed", "old", b"old"),
        *[("strong", "validated", "full", b"full")] * 2,
        ("timeless", "no_response", None, None),
        ("too strong", "mismatch", "weak", None),
        ("unconfirmed", "mismatch", "weak", None),
        ("weakened", "validated", "full", b"full"),
    ]
    headers_by_id = {
        row.record_id: row.headers and [": ".join(field) for field in row.headers]
        for row in actual
    }
    retained_headers = ["Last-Modified: Monday", "Content-Length: 5", "Server: x"]
    updated_headers = ["SET-COOKIE: c", "Vary: a, b"]
    assert (
        headers_by_id["strong"] == [*retained_headers, *updated_headers, 'etag: "1"']
        and headers_by_id["older"] is None
    )


def test_skewed_url_matches_brute_force(scattered, tight_limits):
    rng = random.Random(1)
    paths = ["hot"] * 9 + list("abcdefgh")
    captures = [(f"r{i:03}", rng.choice(paths), rng.randrange(300)) for i in range(600)]
    responses, revisits = captures[:12], captures[12:]
    actual = collect_resolved_revisits(
        scattered,
        [
            *(response(*capture) for capture in responses),
            *(revisit(*capture) for capture in revisits),
        ],
    )

    def get_latest_payload_before(path, seconds):
        candidates = [
            (ts, record_id.encode())
            for record_id, response_path, ts in responses
            if response_path == path and ts < seconds
        ]
        return max(candidates, default=(0, None))[1]

    expected = [
        (record_id, get_latest_payload_before(path, seconds))
        for record_id, path, seconds in revisits
    ]
    assert sorted((row.record_id, row.payload) for row in actual) == expected


def test_empty_crawl_returns_no_rows(spark):
    assert collect_resolved_revisits(spark, []) == []


def test_canonicalizes_urls(spark):
    expected_urls = {
        "HTTP://User@Example.ORG.:80?b=2&utm_source=x&a=1#top": "http://example.org/?a=1&b=2",
        " <https://example.org:443/Path/?fbclid=1> ": "https://example.org/Path/",
        "https://example.org:80/a": "https://example.org:80/a",
        "http://example.org:8080/a@b?": "http://example.org:8080/a@b",
        "example.org/a": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_urls], "url string")
    assert (
        dict(urls_df.select("url", canonicalize_url(F.col("url"))).collect())
        == expected_urls
    )


def test_normalizes_percent_encoding_and_dot_segments(spark):
    expected_paths = {
        "/%7Ea%2db": "/~a-b",
        "/a%2fb%c3%a9": "/a%2Fb%C3%A9",
        "/%257E": "/%257E",
        "/100%": "/100%25",
        "/%%32F": "/%252F",
        "/?%62=%26&a=%7e&utm%5Fsource=x": "/?a=~&b=%26",
        "/a/b/c/./../../g": "/a/g",
        "/a/b/..": "/a/",
        "/a/.": "/a/",
        "/../../a": "/a",
        "/a//../b": "/a/b",
        "/a/%2E%2e/b": "/b",
        "/.a/..b/.../?x=/../": "/.a/..b/.../?x=/../",
    }
    for code in range(256):
        is_unreserved = code < 128 and (chr(code).isalnum() or chr(code) in "-._~")
        expected_paths[f"/x%{code:02x}"] = (
            f"/x{chr(code)}" if is_unreserved else f"/x%{code:02X}"
        )
    base_url = "http://example.org"
    paths_df = spark.createDataFrame(
        [(path,) for path in expected_paths], "path string"
    )
    result_df = paths_df.select(
        "path", canonicalize_url(F.concat(F.lit(base_url), "path")).alias("url")
    )
    assert dict(result_df.collect()) == {
        path: base_url + normalized for path, normalized in expected_paths.items()
    }
    assert result_df.where(canonicalize_url(F.col("url")) != F.col("url")).isEmpty()
