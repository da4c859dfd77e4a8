"""Scan for secrets with a trigram inverted index, using only built-in Spark functions.

Each posting is a bitmap marking which documents in a block of 64 consecutive ids contain a trigram. Each rule's
Boolean query (see ``trigram_queries``) is evaluated on those bitmaps, and its regex then runs only
on the candidate documents. A rule with no required trigrams runs on every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapegrid.llm.corpus import select_texts
from shapegrid.llm.expressions import bound, positions, prefix_sums
from shapegrid.llm.trigram_queries import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    trigrams_of,
)
from shapegrid.operators.joins import broadcast_if_small
from shapegrid.runtime import materialize

# Split text into 4,096-character chunks plus a two-character overlap to bound the size of each trigram array.
CHUNK_PATTERN = r"(?s)(?=(.{3,4098})).{1,4096}"
TRIGRAM_PATTERN = r"(?s)(?=(...))."

SPANS_TYPE = "array<struct<start: int, rule: int, end: int>>"


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule. ``pattern`` is a Java regex that must not match the empty string.

    Matches are leftmost and non-overlapping. A match is then dropped if its capture ``group`` has fewer
    than ``min_length`` characters. The reported span always covers the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Credential assignments, cloud access key ids and long hexadecimal strings.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    SecretRule("assign", ASSIGNMENT_PATTERN, group=2, min_length=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus documented key and token formats with a known prefix.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s:/@]{3,}+@"),
)


def build_trigram_index(documents: DataFrame) -> DataFrame:
    """Build a ``(trigram, block, members)`` inverted index over the lowercased texts of ``(doc_id, text)``.

    Bit i of ``members`` represents id ``64 * block + i``, and null ids share the bit for id 0. Even a trigram
    that occurs in every document is therefore split into many small rows. When persisted sorted by ``trigram``,
    the index can find candidates for new rules without rescanning the texts.
    """
    chunks = F.regexp_extract_all(F.lower("text"), F.lit(CHUNK_PATTERN), 1)
    chunked = select_texts(documents).select(
        _doc_block_id().alias("block"),
        _doc_bitmask().alias("bit"),
        F.explode(chunks).alias("piece"),
    )
    trigrams = chunked.select(
        "block",
        "bit",
        F.explode(F.regexp_extract_all("piece", F.lit(TRIGRAM_PATTERN), 1)).alias(
            "trigram"
        ),
    )
    return trigrams.groupBy("trigram", "block").agg(F.bit_or("bit").alias("members"))


def find_candidate_blocks(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return ``(block, candidates)`` with one bitmap per query, for blocks with at least one candidate document."""
    trigrams = sorted(set().union(*map(trigrams_of, queries)))
    postings = index.where(F.col("trigram").isin(trigrams)).groupBy("block")
    blocks = postings.agg(
        F.map_from_entries(F.collect_list(F.struct("trigram", "members"))).alias(
            "postings"
        )
    )
    candidates = F.array(*map(_evaluate_query, queries)).cast("array<bigint>")
    return blocks.select("block", candidates.alias("candidates")).where(
        F.exists("candidates", lambda bitmap: bitmap != 0)
    )


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return ``(doc_id, secrets)`` for every row of ``(doc_id, text)``.

    ``secrets`` is an array of ``(kind, start, end)`` with code point offsets, end exclusive, sorted by start and then
    by rule order. Spans from different rules may overlap. ``index`` is a precomputed ``build_trigram_index`` result
    for these documents; if omitted, only the postings that the rules need are built.

    Null or empty texts have no secrets, and long texts are not truncated. Rows with null or duplicate ids, including
    exact duplicates, are each scanned independently. Empty input gives an empty result; extra columns are
    ignored.
    """
    if not rules:
        raise ValueError("there must be at least one rule")
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    indexable_queries = [query for query in queries if query != MATCH_ALL]
    texts = select_texts(documents)
    if indexable_queries:
        blocks = materialize(
            find_candidate_blocks(
                build_trigram_index(documents) if index is None else index,
                indexable_queries,
            )
        )
        texts = texts.withColumn("block", _doc_block_id()).join(
            broadcast_if_small(blocks), "block", "left"
        )

    def find_spans(rule_index: int, query: Query) -> Column:
        matches = _matches(rules[rule_index], rule_index)
        if query == MATCH_ALL:
            return matches
        is_candidate = (
            F.col("candidates")[indexable_queries.index(query)].bitwiseAND(
                _doc_bitmask()
            )
            != 0
        )
        return F.when(is_candidate, matches).otherwise(F.array().cast(SPANS_TYPE))

    kinds = F.array(*(F.lit(rule.kind) for rule in rules))
    secrets = F.transform(
        F.sort_array(
            F.concat(
                *(
                    find_spans(rule_index, query)
                    for rule_index, query in enumerate(queries)
                )
            )
        ),
        lambda span: F.struct(
            kinds[span.rule].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    return texts.select("doc_id", secrets.alias("secrets"))


def _doc_block_id() -> Column:
    return F.shiftright(F.coalesce("doc_id", F.lit(0)), 6)


def _doc_bitmask() -> Column:
    return F.expr("shiftleft(1L, int(coalesce(doc_id, 0) & 63))")


def _evaluate_query(query: Query) -> Column:
    if isinstance(query, str):
        return F.coalesce(F.try_element_at("postings", F.lit(query)), F.lit(0))
    identity = F.lit(-1) if isinstance(query, AllOf) else F.lit(0)
    bitmaps = map(
        _evaluate_query, sorted(query.parts, key=lambda part: sorted(trigrams_of(part)))
    )
    return reduce(
        lambda acc, x: (
            acc.bitwiseAND(x) if isinstance(query, AllOf) else acc.bitwiseOR(x)
        ),
        bitmaps,
        identity,
    )


def _matches(rule: SecretRule, rule_index: int) -> Column:
    """Return a rule's match spans in ``text``.

    Spark has no built-in for match spans, so end offsets are computed as prefix sums of gap and match lengths.
    """
    pattern = F.lit(rule.pattern)

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda string: F.length(string))

    def build_spans(match_lengths: Column) -> Column:
        gap_lengths = get_lengths(F.split("text", pattern))
        end_deltas = bound(
            gap_lengths,
            lambda gaps: F.transform(
                positions(F.size(match_lengths)), lambda i: gaps[i] + match_lengths[i]
            ),
        )
        spans = F.zip_with(
            match_lengths,
            prefix_sums(end_deltas),
            lambda length, end: F.struct(
                (end - length).alias("start"),
                F.lit(rule_index).alias("rule"),
                end.alias("end"),
            ),
        )
        group_lengths = (
            get_lengths(F.regexp_extract_all("text", pattern, rule.group))
            if rule.group
            else match_lengths
        )
        valid_spans = bound(
            group_lengths,
            lambda lengths: F.filter(spans, lambda _, i: lengths[i] >= rule.min_length),
        )
        return F.when(F.size(match_lengths) > 0, valid_spans).otherwise(
            F.array().cast(SPANS_TYPE)
        )

    return bound(get_lengths(F.regexp_extract_all("text", pattern, 0)), build_spans)
