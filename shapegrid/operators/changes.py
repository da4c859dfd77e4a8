"""Change log processing: a ``put`` upserts an id's rows and a ``delete`` removes them.

Conflicts are resolved by the latest ``changed_at`` (nulls sort earliest), then by the highest ``change_id``.
The result is therefore independent of log order and unaffected by duplicate changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapegrid.operators.joins import semi_join_history

CHANGE_VERSION_COLUMNS = ["series_id", "changed_at", "change_id"]


def is_valid_op() -> Column:
    return F.coalesce(F.col("op").isin("put", "delete"), F.lit(False))


def ignored_changes(changes: DataFrame) -> DataFrame:
    return (
        changes.where(~is_valid_op())
        .dropDuplicates(["change_id"])
        .withColumn("reason", F.lit("unknown_op"))
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each series id."""
    latest = F.max_by(
        F.struct("changed_at", "change_id", "op", "points"),
        F.struct("changed_at", "change_id"),
    )
    latest_changes = (
        changes.where(is_valid_op()).groupBy("series_id").agg(latest.alias("latest"))
    )
    return latest_changes.select("series_id", "latest.*")


def filter_newer_changes(latest_changes: DataFrame, applied: DataFrame) -> DataFrame:
    """Filter materialised ``latest_changes`` to those newer than every change already ``applied`` to their id."""
    version = F.struct("changed_at", "change_id")
    applied_versions = (
        semi_join_history(applied, latest_changes, "series_id")
        .groupBy("series_id")
        .agg(F.max(version).alias("applied"))
    )
    is_newer = F.col("applied").isNull() | (version > F.col("applied"))
    return (
        latest_changes.join(applied_versions, "series_id", "left")
        .where(is_newer)
        .drop("applied")
    )


def get_upserted_series(latest_changes: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the series from ``put`` changes, with a null ``dataset`` and ``changed_at`` as ``recorded_at``."""
    metadata_columns = F.lit(None).cast("string").alias("dataset"), F.col(
        "changed_at"
    ).alias("recorded_at")
    return latest_changes.where(F.col("op") == "put").select(
        "series_id", *metadata_columns, "points", *extra_columns
    )


def apply_changes(series: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the change log's upserts and deletes to a collection with one row per id."""
    latest_changes = get_latest_changes(changes)
    return series.join(latest_changes, "series_id", "left_anti").unionByName(
        get_upserted_series(latest_changes)
    )
