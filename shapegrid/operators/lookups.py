"""Key lookups on stored tables using predicate pushdown.

A join scans its whole input, whereas literal filters are pushed down to the Parquet reader, which skips the
row groups and pages that cannot match. Both return the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapegrid.operators.joins import broadcast_if_small

MAX_LOOKUP_KEYS = 20_000
MAX_PAGE_KEYS = 512
# Spark pushes an IN list of up to this size down to Parquet as equality predicates, which can use page indexes.
KEYS_PER_LIST = 10


def can_skip_pages(count: int) -> bool:
    """Return whether ``count`` keys are few enough for page-level skipping to be worthwhile."""
    return count <= min(MAX_PAGE_KEYS, MAX_LOOKUP_KEYS)


def collect_keys_if_small(
    rows: DataFrame, key: str, max_rows: int | None = None
) -> list[int] | None:
    """Collect the sorted distinct non-null values of an integer column, or return None if there are too many rows."""
    max_rows = MAX_LOOKUP_KEYS if max_rows is None else max_rows
    keys = rows.select(key).limit(max_rows + 1).toArrow()[key]
    return (
        sorted(keys.drop_null().unique().to_pylist()) if len(keys) <= max_rows else None
    )


def build_in_filter(key: str, values: Sequence[int]) -> Column:
    """Build the equivalent of ``isin`` for integers, avoiding one JVM call per value."""
    return F.expr(_build_in_clause(key, values))


def build_pushdown_filter(key: str, values: Sequence[int]) -> Column:
    """Build a predicate that tests whether a column is in a sorted list of integers.

    A small list becomes a binary search tree of short IN lists, which enables page skipping on a table sorted
    by the key. A large one stays a single IN list, which skips row groups by dictionary or Bloom filter.
    """

    def build_tree(subset: Sequence[int]) -> str:
        if len(subset) <= KEYS_PER_LIST:
            return _build_in_clause(key, subset)
        lower = subset[: len(subset) // 2]
        upper = subset[len(subset) // 2 :]
        return f"({key} < {upper[0]:d}L AND {build_tree(lower)} OR {key} >= {upper[0]:d}L AND {build_tree(upper)})"

    return (
        F.expr(build_tree(values))
        if can_skip_pages(len(values))
        else build_in_filter(key, values)
    )


def filter_by_keys(table: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Return the rows of a table whose integer key occurs in the materialised ``lookup_keys``."""
    if (values := collect_keys_if_small(lookup_keys, key)) is not None:
        return table.where(build_pushdown_filter(key, values))
    return table.join(broadcast_if_small(lookup_keys.select(key)), key, "left_semi")


def _build_in_clause(key: str, values: Sequence[int]) -> str:
    return (
        f"{key} IN ({', '.join(f'{value:d}L' for value in values)})"
        if values
        else "false"
    )
