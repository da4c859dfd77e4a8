"""Extract the trigrams that every match of a regular expression must contain (Cox, 2012).

A query is a trigram, an ``AllOf`` or an ``AnyOf``. It may produce false positives, but never false
negatives. Trigrams are lowercase printable ASCII, so they are valid whether or not the expression
is case-sensitive. Unsupported syntax adds no constraint.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as ops
from re import _parser as parser

MAX_EXACT_STRINGS = 32
MAX_CLASS_SIZE = 8

# Nested and intersected character classes, and Unicode case folding, have different semantics in Java and Python.
_JAVA_ONLY_SYNTAX = re.compile(
    r"(?<!\\)(\\\\)*\[\^?\]?(\\.|[^\]\\])*(\[|&&)|\(\?[a-zA-Z]*[uU]"
)


@dataclass(frozen=True)
class AllOf:
    parts: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset[Query]


Query = str | AllOf | AnyOf
ExactStrings = set[str]

MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build the query a text must satisfy to match ``pattern``, or ``MATCH_ALL`` if no trigram is required."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            return _to_query(_analyze_sequence(parser.parse(pattern)))
    except (re.error, FutureWarning):
        return MATCH_ALL


def trigrams_of(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.parts))
    )


def all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(
        part
        for query in queries
        for part in (query.parts if isinstance(query, AllOf) else [query])
    )
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def any_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    return (
        MATCH_ALL
        if MATCH_ALL in parts
        else next(iter(parts)) if len(parts) == 1 else AnyOf(parts)
    )


def _to_query(known: ExactStrings | Query) -> Query:
    """Convert a subexpression's set of exact matches to a trigram query. Queries are returned unchanged."""
    if not isinstance(known, set):
        return known
    return any_of(
        all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> ExactStrings | Query:
    subqueries: list[Query] = []
    exact_strings = {""}
    for result in (_analyze_node(*node) for node in nodes):
        if not isinstance(result, set):
            subqueries += [_to_query(exact_strings), result]
            exact_strings = {""}
        elif len(exact_strings) * len(result) > MAX_EXACT_STRINGS:
            subqueries.append(_to_query(exact_strings))
            exact_strings = result
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in result
            }
    return (
        all_of([*subqueries, _to_query(exact_strings)]) if subqueries else exact_strings
    )


def _analyze_node(op, argument) -> ExactStrings | Query:
    if op is ops.LITERAL:
        return _characters([(op, argument)])
    if op is ops.IN:
        return _characters(argument)
    if op in (ops.AT, ops.ASSERT, ops.ASSERT_NOT):
        return {""}
    if op is ops.SUBPATTERN:
        return _analyze_sequence(argument[-1])
    if op is ops.BRANCH:
        branches = [_analyze_sequence(branch) for branch in argument[1]]
        if all(isinstance(branch, set) for branch in branches):
            return set().union(*branches)
        return any_of(map(_to_query, branches))
    if op in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT):
        return _analyze_repeat(*argument)
    return MATCH_ALL


def _analyze_repeat(
    min_count: int, max_count: int, body: Iterable[tuple]
) -> ExactStrings | Query:
    if min_count == 0:
        body_result = _analyze_sequence(body)
        return (
            {"", *body_result}
            if max_count == 1 and isinstance(body_result, set)
            else MATCH_ALL
        )
    # Unroll at most three repetitions, since more would add no new trigrams.
    result = _analyze_sequence(list(body) * min(min_count, 3))
    return result if min_count == max_count <= 3 else _to_query(result)


def _characters(items: Iterable[tuple]) -> ExactStrings | Query:
    codes: set[int] = set()
    for op, argument in items:
        if op is ops.LITERAL:
            codes.add(argument)
        elif op is ops.RANGE and argument[1] - argument[0] < MAX_CLASS_SIZE:
            codes.update(range(argument[0], argument[1] + 1))
        else:
            return MATCH_ALL
    is_usable = len(codes) <= MAX_CLASS_SIZE and all(
        0x20 <= code < 0x7F for code in codes
    )
    return {chr(code).lower() for code in codes} if is_usable else MATCH_ALL
