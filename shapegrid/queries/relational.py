"""Queries that build and search an index whose postings are stored in a relational database.

Configure the connection with the session's ``spark.shapegrid.jdbc.url``, ``.driver``, ``.user`` and
``.password`` settings. ``.grid_urls`` specifies one database per grid, as a URL template with a ``{grid}``
placeholder for the grid number or as a text file of URLs. Local sessions default to in-memory databases.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shapegrid.functions.grid import Grid
from shapegrid.functions.text import parse_result
from shapegrid.plans.relational import (
    append_to_database,
    full_database_cycle,
    load_database,
    search_database,
    sweep_database,
)
from shapegrid.queries import sql
from shapegrid.queries.inputs import Inputs
from shapegrid.sources.manifest import export_datasets
from shapegrid.sources.relational import TABLE_COLUMNS, GridTable
from shapegrid.sources.store import Store
from shapegrid.sources.tables import ARRIVALS, MANIFEST_LINES, QUERIES, SERIES, VECTORS

SETTINGS_PREFIX = "spark.shapegrid.jdbc."

POSTINGS_JDBC_SQL = f"SELECT grid_id AS id_gr, dim_1, dim_2, series_id AS id_ts FROM {sql.postings(sql.SERIES)}"


def postings_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the collection's postings into a JDBC grid table and read them back."""
    grid_table = _new_grid_table(spark)
    _load_grid_table(Inputs(spark, data_dir), grid_table, create_index=False)
    return grid_table.read(spark, Grid()).withColumnsRenamed(TABLE_COLUMNS)


JDBC_INDEX_SEARCH_SQL = (
    f"SELECT * FROM {sql.ranked(sql.candidates(sql.QUERIES, sql.SERIES))}"
)


def jdbc_index_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most similar series for each query, using the postings in a JDBC grid table."""
    data = Inputs(spark, data_dir)
    grid_table = _new_grid_table(spark)
    paths = (
        _load_grid_table(data, grid_table, create_index=True).path,
        data.path(SERIES),
        data.path(QUERIES),
        data.scratch("result"),
    )
    return search_database(
        spark, *paths, user=grid_table.user, password=grid_table.password
    ).read("matches")


JDBC_THRESHOLD_SWEEP_SQL = sql.sweep_thresholds(sql.SERIES_AFTER_APPEND)


def jdbc_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new series to a JDBC grid table, then count the candidate pairs at each threshold."""
    data = Inputs(spark, data_dir)
    grid_table = _new_grid_table(spark)
    index_path = _load_grid_table(data, grid_table, create_index=True).path
    credentials = {"user": grid_table.user, "password": grid_table.password}
    append_to_database(spark, data.path(ARRIVALS), index_path, **credentials)
    return sweep_database(spark, index_path, data.path(QUERIES), **credentials)


JDBC_FULL_CYCLE_SQL = f"SELECT * FROM {sql.ranked(sql.candidates(sql.QUERIES, sql.MANIFEST_SERIES, cutoff=4))}"


def jdbc_full_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the manifest's datasets at threshold 0.3 with one database per grid, and parse the text output."""
    data = Inputs(spark, data_dir)
    grid_table = _new_grid_table(spark, "grid_urls", "shapegrid_{grid}")
    manifest_path, _ = export_datasets(
        data.series, data.load(MANIFEST_LINES), data.scratch("datasets")
    )
    output_paths = {
        "index_path": data.scratch("index"),
        "result_path": data.scratch("result"),
    }
    options = {
        "threshold": 0.3,
        "vectors_path": data.path(VECTORS),
        **output_paths,
        **vars(grid_table),
    }
    lines_df = full_database_cycle(
        spark, manifest_path, data.path(QUERIES), **options
    ).read("lines")
    results_df = lines_df.select(*parse_result(F.col("value")))
    matches_df = results_df.selectExpr(
        "query_id", "distances", "posexplode(series_ids) AS (at, series_id)"
    )
    return matches_df.selectExpr(
        "query_id", "series_id", "distances[at] AS distance", "at + 1 AS rank"
    )


def _load_grid_table(data: Inputs, grid_table: GridTable, create_index: bool) -> Store:
    paths = (data.path(SERIES), data.scratch("index"))
    vectors_path = data.path(VECTORS)
    return load_database(
        data.spark,
        *paths,
        vectors_path=vectors_path,
        create_index=create_index,
        **vars(grid_table),
    )


def _new_grid_table(
    spark: SparkSession, url_setting: str = "url", embedded_db_name: str = "shapegrid"
) -> GridTable:
    url, *connection_args = (
        spark.conf.get(SETTINGS_PREFIX + name, None)
        for name in (url_setting, "driver", "user", "password")
    )
    return GridTable(
        url or in_memory_url(spark, embedded_db_name, url_setting),
        f"postings_{uuid.uuid4().hex}",
        *connection_args,
    )


def in_memory_url(
    spark: SparkSession, db_name: str = "shapegrid", url_setting: str = "url"
) -> str:
    """Return the JDBC URL of an embedded Derby database. Requires local mode, where tasks run in the driver JVM."""
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SETTINGS_PREFIX}{url_setting} to a database that all executors can reach"
        )
    spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
    return f"jdbc:derby:memory:{db_name};create=true"
