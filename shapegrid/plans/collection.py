"""Jobs that create or update a collection of series.

Each writes an output folder with a ``series`` table, which other jobs accept as their input path,
and a ``quarantine`` table of rejected rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shapegrid.functions.points import SERIES_LENGTH
from shapegrid.operators import changes, sensors, validation
from shapegrid.operators.joins import anti_join_history
from shapegrid.operators.sketching import DEFAULT_SEED
from shapegrid.runtime import materialize, materialize_all
from shapegrid.sources import random_walks, text
from shapegrid.sources.store import Store, TableWrite, publish
from shapegrid.sources.tables import CHANGES, QUERIES, READINGS, SERIES


def generate_walks(
    spark: SparkSession,
    output_path: str,
    count: int,
    *,
    folders: int = 5,
    length: int = SERIES_LENGTH,
    seed: int = DEFAULT_SEED,
) -> str:
    """Write random walks into dataset folders, with a manifest that lists them."""
    return random_walks.write_walks(
        _ids(spark, count, "series_id"), output_path, folders, length, seed
    )


def generate_queries(
    spark: SparkSession,
    output_path: str,
    count: int,
    *,
    length: int = SERIES_LENGTH,
    seed: int = DEFAULT_SEED + 1,
) -> Store:
    """Write a batch of random-walk queries."""
    queries = random_walks.generate_random_walks(
        _ids(spark, count, "query_id"), length, seed
    )
    return publish(spark, output_path, {"queries": queries})


def ingest_text(spark: SparkSession, text_path: str, output_path: str) -> Store:
    """Parse text files of ``(ID,[V,V,...])`` lines into a typed table."""
    return store_parsed(
        materialize(text.parse_lines(text.read_lines(spark, text_path))), output_path
    )


def store_parsed(parsed_df: DataFrame, output_path: str) -> Store:
    """Write well-formed lines as series, and quarantine malformed lines with their source file and raw text."""
    tables = {
        "series": parsed_df.where(F.col("status") == "ok").selectExpr(
            "series_id", "file_name AS dataset", "points"
        ),
        "quarantine": parsed_df.where(F.col("status") == "malformed").drop(
            "series_id", "points"
        ),
    }
    return publish(parsed_df.sparkSession, output_path, tables)


def validate_inputs(
    spark: SparkSession,
    series_path: str,
    query_path: str,
    output_path: str,
    *,
    length: int = SERIES_LENGTH,
) -> Store:
    """Validate a collection and a query batch, writing each id's status to the ``report`` table."""
    series = SERIES.read(spark, series_path, strict=True)
    queries = QUERIES.read(spark, query_path, strict=True)
    screened_series, screened_queries = materialize_all(
        validation.screen(series, "series_id", length),
        validation.screen(queries, "query_id", length),
    )

    def build_report(screened_df: DataFrame, side: str) -> DataFrame:
        return screened_df.select(
            F.lit(side).alias("side"),
            F.col(f"{side}_id").alias("item_id"),
            "status",
            "copies",
        )

    tables = {
        "series": validation.filter_valid(screened_series),
        "queries": validation.filter_valid(screened_queries),
        "quarantine": validation.get_rejected_rows(
            series, screened_series, "series_id"
        ),
        "query_quarantine": validation.get_rejected_rows(
            queries, screened_queries, "query_id"
        ),
        "report": build_report(screened_series, "series").unionByName(
            build_report(screened_queries, "query")
        ),
    }
    return publish(spark, output_path, tables)


def cut_readings(
    spark: SparkSession,
    readings_path: str,
    output_path: str,
    *,
    length: int = SERIES_LENGTH,
) -> Store:
    """Split sensor readings into tumbling windows of per-minute values.

    A window's ``series_id`` is a hash of its sensor id and start time, so the output can be indexed directly.
    """
    readings = READINGS.read(spark, readings_path)
    windows = sensors.build_segments(
        sensors.aggregate_by_minute(readings), length, length
    )
    start_time = sensors.from_epoch_minute("start")
    series = windows.withColumns(
        {"series_id": F.xxhash64("sensor_id", "start"), "recorded_at": start_time}
    )
    rejected_df = readings.withColumn("reason", sensors.reading_status()).where(
        F.col("reason") != "ok"
    )
    return publish(
        spark, output_path, {"series": series.drop("start"), "quarantine": rejected_df}
    )


def store_collection(
    spark: SparkSession, series_path: str, collection_path: str
) -> Store:
    """Store a collection deduplicated and sorted by id, to support merges and data skipping during searches.

    Ids with conflicting rows are quarantined.
    """
    raw_df = SERIES.read(spark, series_path)
    screened_df = materialize(validation.screen(raw_df))
    has_conflict = F.col("status") == "conflict"
    series = screened_df.where(~has_conflict).select(
        *raw_df.columns, F.lit(None).cast("bigint").alias("change_id")
    )
    rejected_df = validation.get_rejected_rows(
        raw_df, screened_df.where(has_conflict), "series_id"
    )
    writes = TableWrite("series", series, sort_by=["series_id"]).laid_out(), TableWrite(
        "quarantine", rejected_df
    )
    return Store.open(spark, collection_path).emptied().commit(*writes)


def merge_changes(
    spark: SparkSession, collection_path: str, changes_path: str
) -> Store:
    """Merge a change log of upserts and deletes into a stored collection, writing only the changed rows."""
    store = Store.open(spark, collection_path)
    points = F.col("points").cast(store.read("series").schema["points"].dataType)
    pending, history_writes = get_pending_changes(
        store, CHANGES.read(spark, changes_path)
    )
    if not history_writes:
        return store
    upserts = changes.get_upserted_series(pending, "change_id").withColumn(
        "points", points
    )
    series_write = TableWrite(
        "series", upserts, supersedes=pending.select("series_id"), sort_by=["series_id"]
    )
    return store.commit(series_write, *history_writes)


def get_pending_changes(
    store: Store, change_log: DataFrame
) -> tuple[DataFrame, list[TableWrite]]:
    """Return the latest changes not yet applied to the store, and the writes that add them to its change history.

    The history distinguishes late or replayed changes from new ones. The list of writes is empty if
    the change log contains nothing new.
    """
    latest, ignored = materialize_all(
        changes.get_latest_changes(change_log), changes.ignored_changes(change_log)
    )
    if "applied_changes" in store:
        latest, ignored = materialize_all(
            changes.filter_newer_changes(latest, store.read("applied_changes")),
            anti_join_history(ignored, store.read("ignored_changes"), "change_id"),
        )
        if latest.isEmpty() and ignored.isEmpty():
            return latest, []
    return latest, [
        TableWrite("applied_changes", latest.select(*changes.CHANGE_VERSION_COLUMNS)),
        TableWrite("ignored_changes", ignored),
    ]


def _ids(spark: SparkSession, count: int, id_col: str) -> DataFrame:
    return spark.range(
        count, numPartitions=count // random_walks.WALKS_PER_FILE + 1
    ).toDF(id_col)
