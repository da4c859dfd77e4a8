"""Resolve a crawl's "not modified" WARC revisit records to their original responses.

A crawler stores no body for an HTTP 304. The page is reconstructed from the latest earlier full response for the
same URL, provided their validators match, with its headers updated from the revisit (RFC 9111, sections 3.2
and 4.3.4). The as-of join uses only headers and splits frequently crawled URLs across partitions to avoid skew.
Bodies are shuffled only once, in the final step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapegrid.llm.expressions import bound
from shapegrid.llm.ordering import with_preceding_value
from shapegrid.llm.warc import (
    canonicalize_url,
    parse_header_fields,
    get_header_value,
    parse_http_status,
)
from shapegrid.operators.joins import salt_join_inputs
from shapegrid.runtime import materialize

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"

# Headers that a 304 must not update: hop-by-hop and proxy headers, and those that describe the stored payload.
PROTECTED_FIELDS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in ``(warc_header, http_header, payload)`` records.

    Each row has the revisit's ``record_id``, canonical ``url`` and ``fetched_at``; the ``response_id`` and
    ``response_at`` of the latest earlier response with status 200 that is not truncated or segmented;
    and an ``outcome``:

    - ``validated``: the ETags match or, if the revisit has no ETag, the Last-Modified dates match.
    - ``assumed``: the revisit has no validator.
    - ``mismatch``: the response's validator is missing or different. There is no fallback to older responses.
    - ``no_response``: no such response exists, or the revisit's URL or date cannot be parsed.

    The first two outcomes include the merged ``headers`` and the response's ``payload``, which may be any size or
    null. The response must be strictly earlier than the revisit; ties between responses go to the highest id.
    Duplicate responses are deduplicated, while each duplicate revisit gets its own row. Records with null headers
    or of other types are skipped. Empty input gives an empty result; extra columns are ignored.
    """
    captures = materialize(_parse_captures(records))
    response = F.struct("record_key", "record_id", "fetched_at", "http_header")
    order_by = ["fetched_at", "is_response", "record_id", "record_key"]
    joined = with_preceding_value(
        captures, ["url"], order_by, F.when(F.col("is_response"), response), "response"
    )
    revisits = materialize(_match_revisits(joined.where(~F.col("is_response"))))

    ok_responses = records.where(parse_http_status(F.col("http_header")) == 200)
    bodies = ok_responses.select(
        _record_key().alias("body_key"),
        F.col("payload").cast("binary").alias("payload"),
    )
    salted_revisits, bodies = salt_join_inputs(revisits, bodies, "body_key")
    deduplicated_bodies = bodies.groupBy("body_key", "salt").agg(
        F.max("payload").alias("payload")
    )
    return salted_revisits.join(deduplicated_bodies, ["body_key", "salt"], "left").drop(
        "body_key", "salt"
    )


def validators_match(stored_headers: Column, revisit_headers: Column) -> Column:
    """Return whether a 304's validator matches the stored headers, or null if it has no validator.

    A strong ETag matches only an identical strong ETag. A weak ETag matches its weak or strong form.
    """
    etag = get_header_value(revisit_headers, "ETag")
    stored_etag = get_header_value(stored_headers, "ETag")
    last_modified = get_header_value(revisit_headers, "Last-Modified")
    etag_matches = etag.eqNullSafe(stored_etag) | etag.eqNullSafe(
        F.concat(F.lit("W/"), stored_etag)
    )
    date_matches = last_modified.eqNullSafe(
        get_header_value(stored_headers, "Last-Modified")
    )
    return F.when(etag.isNotNull(), etag_matches).when(
        last_modified.isNotNull(), date_matches
    )


def merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Return the stored headers that a 304 does not replace, followed by the 304's unprotected headers."""

    def lower_name(field: Column) -> Column:
        return F.lower(field["name"])

    def drop_protected(protected_names: Column) -> Column:
        return F.filter(
            revisit_headers,
            lambda field: ~F.array_contains(protected_names, lower_name(field)),
        )

    def apply_updates(updates: Column) -> Column:
        unchanged = F.filter(
            stored_headers,
            lambda field: ~F.exists(
                updates, lambda update: lower_name(update) == lower_name(field)
            ),
        )
        return F.concat(unchanged, updates)

    connection = F.array_join(
        F.filter(revisit_headers, lambda field: lower_name(field) == "connection")[
            "value"
        ],
        ",",
    )
    hop_by_hop = F.split(F.lower(connection), r"\s*,\s*")
    return bound(
        bound(F.concat(F.lit(list(PROTECTED_FIELDS)), hop_by_hop), drop_protected),
        apply_updates,
    )


def _record_key() -> Column:
    return F.unhex(F.md5(F.concat_ws("\n\n", "warc_header", "http_header")))


def _parse_captures(records: DataFrame) -> DataFrame:
    """Parse the headers of not-modified revisits and of full responses that have a URL and a date."""

    def parse_capture(fields: Column) -> Column:
        warc_type = F.lower(get_header_value(fields, "WARC-Type"))
        partial_marker = F.coalesce(
            get_header_value(fields, "WARC-Truncated"),
            get_header_value(fields, "WARC-Segment-Number"),
        )
        is_response = (
            (warc_type == "response")
            & (parse_http_status(F.col("http_header")) == 200)
            & partial_marker.isNull()
        )
        is_revisit = (warc_type == "revisit") & get_header_value(
            fields, "WARC-Profile"
        ).contains(NOT_MODIFIED_PROFILE)
        capture = F.struct(
            get_header_value(fields, "WARC-Record-ID").alias("record_id"),
            canonicalize_url(get_header_value(fields, "WARC-Target-URI")).alias("url"),
            get_header_value(fields, "WARC-Date")
            .try_cast("timestamp")
            .alias("fetched_at"),
            (warc_type == "response").alias("is_response"),
            _record_key().alias("record_key"),
        )
        return F.when(is_response | is_revisit, F.array(capture))

    captures = records.select(
        F.inline(bound(parse_header_fields(F.col("warc_header")), parse_capture)),
        "http_header",
    )
    return captures.where(
        ~F.col("is_response")
        | (F.col("url").isNotNull() & F.col("fetched_at").isNotNull())
    )


def _match_revisits(revisits: DataFrame) -> DataFrame:
    """Build all output columns except the payload, plus ``body_key``, the join key used to look it up."""

    def resolve(stored_headers: Column, revisit_headers: Column) -> Column:
        def build_resolution(is_match: Column) -> Column:
            is_resolved = F.col("response").isNotNull() & F.coalesce(
                is_match, F.lit(True)
            )
            outcome = F.when(F.col("response").isNull(), "no_response").when(
                is_match.isNull(), "assumed"
            )
            return F.struct(
                outcome.when(is_match, "validated")
                .otherwise("mismatch")
                .alias("outcome"),
                F.when(
                    is_resolved, merge_headers(stored_headers, revisit_headers)
                ).alias("headers"),
                F.when(is_resolved, F.col("response.record_key"))
                .otherwise(_placeholder_body_key())
                .alias("body_key"),
            )

        return F.array(
            bound(validators_match(stored_headers, revisit_headers), build_resolution)
        )

    resolution = bound(
        parse_header_fields(F.col("response.http_header")),
        lambda stored: bound(
            parse_header_fields(F.col("http_header")),
            lambda revisit: resolve(stored, revisit),
        ),
    )
    return revisits.select(
        "record_id",
        "url",
        "fetched_at",
        F.col("response.record_id").alias("response_id"),
        F.col("response.fetched_at").alias("response_at"),
        F.inline(resolution),
    )


def _placeholder_body_key() -> Column:
    """Return a join key too short to match any body. This avoids null-key skew from unresolved revisits."""
    return F.substring("record_key", 1, 8)
