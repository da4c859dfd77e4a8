"""Validation and deduplication of series by id.

Rows that share an id are deduplicated if they are identical and flagged as a conflict otherwise. An id is
*usable* if it has no conflict and its points are valid: the expected length, all finite and not constant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.points import (
    SERIES_LENGTH,
    content_key,
    hash_points,
    points_status,
)
from shapegrid.operators.joins import is_broadcastable
from shapegrid.runtime import materialize


def validate_rows(df: DataFrame, length: int = SERIES_LENGTH) -> DataFrame:
    """Add a validation ``status`` and a content ``fingerprint`` (excluding ``file_key``) to each row, without a shuffle."""
    content_cols = [name for name in df.columns if name != "file_key"]
    hash_inputs = [hash_points() if name == "points" else name for name in content_cols]
    fingerprint = F.xxhash64(*hash_inputs, *map(F.isnull, content_cols))
    return df.withColumns({"fingerprint": fingerprint, "status": points_status(length)})


def digest(df: DataFrame) -> str:
    """Return a checksum of a series table that is independent of row order."""
    count, hash_sum = (
        validate_rows(df)
        .agg(F.count("*"), F.sum(F.col("fingerprint").cast("decimal(38)")))
        .first()
    )
    return f"{count}-{int(hash_sum or 0) % 2**64:016x}"


def deduplicate_and_flag_conflicts(validated_df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate validated rows by id, recording each id's row count in ``copies``.

    The status is set to ``conflict`` if an id's rows differ. Duplicates are partially aggregated
    before the shuffle, so skewed ids are not a problem.
    """
    value_cols = [
        name
        for name in validated_df.columns
        if name not in (*keys, "fingerprint", "status")
    ]
    has_conflict = F.min("fingerprint") != F.max("fingerprint")
    return validated_df.groupBy(*keys).agg(
        *(F.first(name).alias(name) for name in value_cols),
        F.when(has_conflict, "conflict").otherwise(F.first("status")).alias("status"),
        F.count("*").alias("copies"),
    )


def screen(
    df: DataFrame, key: str = "series_id", length: int = SERIES_LENGTH
) -> DataFrame:
    """Validate and deduplicate rows, returning one row per id with its ``status`` and ``copies``."""
    return deduplicate_and_flag_conflicts(validate_rows(df, length), key)


def is_rejected() -> Column:
    return F.col("status") != "ok"


def filter_valid(screened_df: DataFrame) -> DataFrame:
    return _filter_by_status(screened_df, F.col("status") == "ok")


def drop_conflicts(screened_df: DataFrame) -> DataFrame:
    return _filter_by_status(screened_df, F.col("status") != "conflict")


def usable(
    df: DataFrame, key: str = "series_id", length: int = SERIES_LENGTH
) -> DataFrame:
    """Return one row per id that has valid points and no conflicting rows."""
    return filter_valid(screen(df, key, length))


def filter_usable_in_place(
    df: DataFrame, key: str = "series_id", length: int = SERIES_LENGTH
) -> DataFrame:
    """Return the same rows as ``usable``, avoiding a full shuffle of a stored table where possible.

    A scan of the id column finds the duplicate ids. If they can be broadcast, only their rows are shuffled.
    """
    duplicate_ids = materialize(
        df.groupBy(key)
        .count()
        .where(F.col("count") > 1)
        .select(F.col(key).alias("repeated"))
    )
    if not is_broadcastable(duplicate_ids.count()):
        return usable(df, key, length)
    unique_df, dup_df = (
        df.join(F.broadcast(duplicate_ids), F.expr(f"{key} <=> repeated"), how)
        for how in ("anti", "semi")
    )
    return unique_df.where(points_status(length) == "ok").unionByName(
        usable(dup_df, key, length)
    )


def deduplicate_by_id(df: DataFrame, key: str = "series_id") -> DataFrame:
    """Return one row per id, dropping ids with conflicting rows but keeping those with invalid points."""
    return drop_conflicts(screen(df, key))


def deduplicate_by_content(series: DataFrame, key: str) -> DataFrame:
    """Deduplicate usable series by points, returning each group's ``content_key``, lowest id and number of ``copies``."""
    first_values = (F.first(name).alias(name) for name in series.columns if name != key)
    by_content = series.groupBy(content_key().alias("content_key"))
    return by_content.agg(
        F.min(key).alias(key), F.count("*").alias("copies"), *first_values
    )


def get_rejected_rows(
    df: DataFrame, screened_df: DataFrame, *keys: str, count: int | None = None
) -> DataFrame:
    """Return the input rows whose ids failed validation, with the rejection ``reason``.

    ``screened_df`` should be materialised. ``count`` is the number of rejected ids, if already known.
    """
    reasons = screened_df.where(is_rejected()).select(
        F.struct(*keys).alias("id"), F.col("status").alias("reason")
    )
    if is_broadcastable(reasons.count() if count is None else count):
        reasons = F.broadcast(reasons)
    rejected_df = df.join(reasons, F.struct(*keys) == F.col("id")).drop(
        "id", "file_key"
    )
    # Cast to double so that float and double inputs can share one quarantine table.
    return rejected_df.withColumn("points", F.col("points").cast("array<double>"))


def _filter_by_status(screened_df: DataFrame, condition: Column) -> DataFrame:
    return screened_df.where(condition).drop("status", "copies")
