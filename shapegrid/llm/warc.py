"""Column expressions for parsing the headers of WARC records (ISO 28500) and the HTTP messages they contain."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shapegrid.llm.expressions import bound

# Scheme, user, host and port, path, and query of an absolute URL (RFC 3986); WARC 1.0 may wrap it in angle brackets.
URL_PATTERN = r"^\s*<?([A-Za-z][A-Za-z0-9+.-]*)://([^/?#@]*@)?([^/?#>\s]+)([^?#>]*?)(?:\?([^#>]*?))?(?:#.*)?>?\s*$"
DEFAULT_PORT_PATTERN = r"^(http://.*?)\.?(?::80)?$|^(https://.*?)\.?(?::443)?$"

# Hex codes of the unreserved characters, which never need percent-encoding: letters, digits, "-", ".", "_" and "~".
UNRESERVED_CODE_PATTERN = r"^(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)$"

# Query parameters used only for tracking.
TRACKING_PARAMETER_PATTERN = r"^(utm_[a-z]+|gclid|fbclid)(=|$)"


def parse_header_fields(block: Column) -> Column:
    """Parse a header block into ordered ``(name, value)`` structs, joining folded lines. Null gives an empty array."""
    unfolded = F.regexp_replace(F.coalesce(block, F.lit("")), r"\r?\n[ \t]+", " ")
    lines = F.regexp_extract_all(unfolded, F.lit(r"\n([^\s:]+:[^\r\n]*)"), 1)

    def parse_field(line: Column) -> Column:
        colon_pos = F.instr(line, ":")
        value = F.btrim(F.substr(line, colon_pos + 1), F.lit(" \t"))
        return F.struct(F.left(line, colon_pos - 1).alias("name"), value.alias("value"))

    return F.transform(lines, parse_field)


def get_header_value(fields: Column, name: str) -> Column:
    """Return the first value of the header ``name`` (case-insensitive), or null if it is absent."""
    return F.get(
        F.filter(fields, lambda field: F.lower(field["name"]) == name.lower()), 0
    )["value"]


def parse_http_status(block: Column) -> Column:
    return F.regexp_extract(block, r"^HTTP/\S+ +(\d{3})\b", 1).try_cast("int")


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is not an absolute URL.

    Scheme and host are lowercased. User info, default port, fragment and tracking parameters are dropped, an
    empty path becomes ``/``, and the remaining parameters are sorted. Percent-encoding and the segments ``.``
    and ``..`` are normalized as in RFC 3986, section 6.2.2.
    """

    def canonicalize(text: Column) -> Column:
        scheme, host, path, query = (
            F.regexp_extract(text, URL_PATTERN, group) for group in (1, 3, 4, 5)
        )
        origin = F.regexp_replace(
            F.lower(F.concat(scheme, F.lit("://"), host)), DEFAULT_PORT_PATTERN, "$1$2"
        )
        params = F.split(bound(query, _normalize_percent_encoding), "&")
        filtered_params = F.filter(
            params,
            lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
        )
        query_string = F.nullif(
            F.array_join(F.sort_array(filtered_params), "&"), F.lit("")
        )
        normalized_path = bound(
            bound(path, _normalize_percent_encoding), _remove_dot_segments
        )
        base_url = F.concat(origin, F.regexp_replace(normalized_path, "^$", "/"))
        return F.when(text.rlike(URL_PATTERN), F.concat_ws("?", base_url, query_string))

    return bound(url, canonicalize)


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode unreserved characters, uppercase the remaining escapes, and encode bare percent signs."""

    def normalize_escape(token: Column, index: Column) -> Column:
        code = F.upper(F.left(token, F.lit(2)))
        prefix = F.when(
            code.rlike(UNRESERVED_CODE_PATTERN), F.unhex(code).cast("string")
        ).otherwise(F.concat(F.lit("%"), code))
        return F.when(index == 0, token).otherwise(
            F.concat(prefix, F.substr(token, F.lit(3)))
        )

    tokens = F.split(F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25"), "%")
    return F.when(
        text.contains("%"), F.array_join(F.transform(tokens, normalize_escape), "")
    ).otherwise(text)


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, "/[^/]*+$", "")
        return (
            F.when(segment == "/..", parent)
            .when(segment == "/.", acc)
            .otherwise(F.concat(acc, segment))
        )

    segments = F.regexp_extract_all(
        F.regexp_replace(path, r"/\.\.?$", "$0/"), F.lit("/[^/]*"), 0
    )
    return F.when(
        path.contains("/."), F.aggregate(segments, F.lit(""), resolve_segment)
    ).otherwise(path)
