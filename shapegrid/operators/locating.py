"""Fetch the points of a few series from a large collection by file pruning, regardless of its sort order.

Each series is indexed with a ``file_key`` that identifies its source file. A search turns its candidates' keys
into a file metadata filter, which Spark applies to the file listing, so no other file is opened.
The key is only a hint: if a series is missing from its file, or has no key, the remaining files are scanned.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.points import content_key
from shapegrid.operators.lookups import (
    collect_keys_if_small,
    build_in_filter,
    filter_by_keys,
)
from shapegrid.runtime import materialize_with_counts

log = logging.getLogger(__name__)

MAX_FILE_FILTER_KEYS = 100_000


class FetchResult(NamedTuple):
    """Fetched series with their ``points``, the total row count, and the number missing from the collection."""

    series: DataFrame
    total: int
    lacking: int


def fetch_points(collection: DataFrame, requested: DataFrame) -> FetchResult:
    """Deduplicate the materialised ``requested`` rows and look up their ``points`` by id and content key.

    The content key identifies the exact row that was indexed; the points are null if no row matches. Only rows
    with a requested id are hashed, and in a file sorted by id only the parts containing those ids are read.
    """
    file_keys = (
        _collect_file_keys(requested)
        if "file_key" in collection.columns and "file_key" in requested.columns
        else None
    )
    pruned = (
        collection.where(build_in_filter("file_key", file_keys))
        if file_keys
        else collection
    )
    series, total, num_missing = _join_points(pruned, requested)
    if file_keys and num_missing:
        unmatched = series.where(F.col("points").isNull()).drop("points")
        retried, num_retried, num_missing = _join_points(
            collection.where(~build_in_filter("file_key", file_keys)), unmatched
        )
        series = series.where(F.col("points").isNotNull()).unionByName(retried)
        if num_missing < num_retried:
            log.warning(
                "%d candidates have moved to other files; relocate-series records where",
                num_retried - num_missing,
            )
    return FetchResult(series.drop("content_key", "file_key"), total, num_missing)


def refresh_file_keys(members: DataFrame, collection: DataFrame) -> DataFrame:
    """Set each member's ``file_key`` to its current file in the collection, or to null if it is missing."""
    grouped = collection.groupBy("series_id", content_key().alias("content_key"))
    locations = grouped.agg(F.min("file_key").alias("file_key"))
    return (
        members.drop("file_key")
        .join(locations, ["series_id", "content_key"], "left")
        .select(*members.columns)
    )


def _collect_file_keys(requested: DataFrame) -> list[int] | None:
    """Collect the distinct file keys, or return None if there are too many for file pruning to be worthwhile."""
    file_keys = collect_keys_if_small(requested, "file_key", MAX_FILE_FILTER_KEYS)
    return (
        collect_keys_if_small(
            requested.select("file_key").distinct(), "file_key", MAX_FILE_FILTER_KEYS
        )
        if file_keys is None
        else file_keys
    )


def _join_points(collection: DataFrame, requested: DataFrame) -> FetchResult:
    rows = filter_by_keys(
        collection.select("series_id", "points"), requested, "series_id"
    )
    keyed_points = rows.select(
        F.struct("series_id", content_key().alias("content_key")).alias("key"), "points"
    )
    keyed_requests = requested.select(
        F.struct("series_id", "content_key").alias("key"), F.struct("*").alias("row")
    )
    grouped = keyed_requests.unionByName(
        keyed_points, allowMissingColumns=True
    ).groupBy("key")
    merged = grouped.agg(
        F.collect_set("row").alias("rows"),
        F.first("points", ignorenulls=True).alias("points"),
    )
    return FetchResult(
        *materialize_with_counts(
            merged.select(F.inline("rows"), "points"), F.col("points").isNull()
        )
    )
