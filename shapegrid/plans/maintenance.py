"""Index maintenance jobs. Readers see the previous version of the index until a job commits."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shapegrid.index import ZONING_BY_TABLE, GridIndex
from shapegrid.operators import cells, changes, locating, validation
from shapegrid.operators.buckets import ROWS_PER_BUCKET
from shapegrid.operators.sketching import to_postings
from shapegrid.plans.collection import get_pending_changes
from shapegrid.runtime import materialize_with_counts
from shapegrid.sources.manifest import read_collection
from shapegrid.sources.store import Store, TableWrite, publish
from shapegrid.sources.tables import CHANGES, SERIES

DEFAULT_RETENTION_HOURS = 21 * 24
RUN_GROWTH_FACTOR = 4


def cluster_index(
    spark: SparkSession, index_path: str, *, whole: bool = False
) -> GridIndex:
    """Rewrite the postings sorted by grid, cell and id, and the bands by their own key, so lookups open fewer files.

    Compaction is size-tiered: rows added since the last clustering become one sorted run, and an earlier run is
    merged into it unless it is several times larger. This keeps the cost proportional to the appended data and the
    number of runs small. Set ``whole`` to merge all runs.
    """
    return clustered(GridIndex.open(spark, index_path), whole)


def clustered(index: GridIndex, whole: bool = False) -> GridIndex:
    if index.is_clustered and (not whole or len(index.store.folders("postings")) == 1):
        return index
    after_version = 0 if whole else _last_retained_run_version(index)
    options, writes = (
        ({"after": after_version}, [])
        if after_version
        else ({"replace": True}, index.store.compaction(*ZONING_BY_TABLE))
    )
    # After a single load, the members and bands tables are already sorted.
    for table in ["postings"] if index.version == index.built_in else ZONING_BY_TABLE:
        df = index.stored(table, after_version)
        writes.append(index.zoned_write(table, df, df.count(), ordered=True, **options))
    return index.commit(*writes, clustered=True, clustered_in=index.version + 1)


def _last_retained_run_version(index: GridIndex) -> int:
    """Return the version of the latest sorted run that does not need merging, or 0 if there is none."""
    if not (clustered_version := index.store.properties["clustered_in"]):
        return 0
    size_by_version = dict(
        index.postings("version")
        .where("grid_id = 0")
        .groupBy("version")
        .count()
        .collect()
    )
    retained_versions = sorted(
        version for version in size_by_version if version <= clustered_version
    )
    merged_size = sum(
        size for version, size in size_by_version.items() if version > clustered_version
    )
    while (
        retained_versions
        and size_by_version[retained_versions[-1]] < RUN_GROWTH_FACTOR * merged_size
    ):
        merged_size += size_by_version[retained_versions.pop()]
    return max(retained_versions, default=0)


def bucket_index(
    spark: SparkSession, index_path: str, *, rows_per_bucket: int = ROWS_PER_BUCKET
) -> GridIndex:
    """Bucket an index so that query batches with too many keys to broadcast do not shuffle it.

    Writes hash-bucketed copies of the members, postings and bands, which remain valid across appends. An update,
    expiry or rewrite of the rows they cover invalidates them, and searches ignore them until this job is rerun.
    """
    return GridIndex.open(spark, index_path).bucketed(rows_per_bucket)


def relocate_series(
    spark: SparkSession, index_path: str, series_path: str
) -> GridIndex:
    """Refresh each series' file location after the collection has been moved or rewritten.

    Searches are still correct without this, but must scan every file to find the series that moved.
    """
    index = GridIndex.open(spark, index_path)
    collection = read_collection(spark, series_path)
    members, count = materialize_with_counts(
        locating.refresh_file_keys(index.stored("members"), collection)
    )
    return index.commit(
        index.zoned_write("members", members, count, replace=True),
        clustered=index.is_clustered,
    )


def get_postings_with_sort_position(index: GridIndex) -> DataFrame:
    """Return the postings of a clustered index with ``sort_pos``, their 1-based stored position within the grid.

    The position is the row index plus the row count of the preceding files, so no task has to process a whole grid.
    """
    if not index.is_clustered or len(index.store.folders("postings")) > 1:
        raise ValueError(
            f"{index.store.path} has changed since it was last clustered as a whole"
        )
    metadata_cols = F.col("_metadata.file_path").alias("file"), F.col(
        "_metadata.row_index"
    ).alias("row")
    postings = index.postings(*metadata_cols)
    preceding_files = (
        Window.partitionBy("grid_id")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        postings.groupBy("grid_id", "file")
        .agg(
            F.count("*").alias("rows"),
            F.min(F.struct(*index.grid.dims, "series_id")).alias("first"),
        )
        .select(
            "file",
            F.coalesce(F.sum("rows").over(preceding_files), F.lit(0)).alias("offset"),
        )
    )
    sort_pos = F.col("offset") + F.col("row") + 1
    return postings.join(offsets, "file").select(
        "series_id", *index.grid.cell_columns, sort_pos.alias("sort_pos")
    )


def update_index(spark: SparkSession, index_path: str, changes_path: str) -> GridIndex:
    """Apply a change log of upserts and deletes to an index. Only the changed series are sketched and written."""
    return apply_changes(
        GridIndex.open(spark, index_path), CHANGES.read(spark, changes_path)
    )


def apply_changes(index: GridIndex, log: DataFrame) -> GridIndex:
    """Apply a change log idempotently, skipping changes that are already applied or older than an applied change."""
    pending, history_writes = get_pending_changes(index.store, log)
    if not history_writes:
        return index
    upserts = changes.get_upserted_series(pending)
    screened_df, count = materialize_with_counts(
        index.encoder.screen(upserts, "series_id")
    )
    return index.commit(
        *index.member_writes(
            validation.filter_valid(screened_df),
            count,
            supersedes=pending.select("series_id"),
        ),
        TableWrite(
            "quarantine",
            validation.get_rejected_rows(upserts, screened_df, "series_id"),
        ),
        *history_writes,
        removes_series=True,
    )


def expire_index(
    spark: SparkSession, index_path: str, *, hours: int = DEFAULT_RETENTION_HOURS
) -> GridIndex:
    """Drop series recorded more than ``hours`` before the latest one, and list them in the ``expired`` table.

    Series with a null ``recorded_at`` are retained.
    """
    if hours < 0:
        raise ValueError(f"the retention must not be negative, but is {hours} hours")
    index = GridIndex.open(spark, index_path)
    members = index.members()
    recorded_micros = F.unix_micros("recorded_at")
    latest_micros, count = members.agg(F.max(recorded_micros), F.count("*")).first()
    retention_micros = timedelta(hours=hours) // timedelta(microseconds=1)
    is_expired = F.coalesce(
        F.lit(latest_micros) - recorded_micros > retention_micros, F.lit(False)
    )
    expired_df = members.where(is_expired).select("series_id", "recorded_at")
    if expired_df.isEmpty():
        return index
    member_writes = index.member_writes(members.where(~is_expired), count, replace=True)
    return index.commit(
        *member_writes, TableWrite("expired", expired_df), removes_series=True
    )


def audit_index(
    spark: SparkSession, index_path: str, series_path: str, report_path: str
) -> Store:
    """Report the series whose postings do not match the current collection, without modifying the index."""
    mismatches = find_index_inconsistencies(
        GridIndex.open(spark, index_path), SERIES.read(spark, series_path)
    )
    return publish(spark, report_path, {"faults": mismatches})


def find_index_inconsistencies(index: GridIndex, series: DataFrame) -> DataFrame:
    expected = to_postings(index.encoder.members(series), index.grid, "series_id")
    return cells.find_posting_mismatches(index.postings(), expected, index.grid)


def compact_output(spark: SparkSession, output_path: str) -> Store:
    """Compact each table in an output folder into a single part, dropping superseded rows."""
    store = Store.open(spark, output_path)
    return store.commit(*writes) if (writes := store.compaction()) else store
