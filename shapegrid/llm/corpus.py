"""Helpers for loading a corpus and for filtering or replicating its rows by key."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shapegrid.operators.joins import broadcast_if_small
from shapegrid.runtime import materialize
from shapegrid.sources.files import escape_glob

ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir.rstrip('/')}/{table}.parquet"))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def sanitized_text() -> Column:
    """Return the ``text`` column, with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def row_key() -> Column:
    """Return a composite key that tolerates null or duplicate ids. Only rows with equal id and text share it."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(sanitized_text()).alias("text_hash"),
    )


def select_texts(documents: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``(doc_id, text)`` and any extra columns."""
    return documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        sanitized_text().alias("text"),
        *extra_columns,
    )


def select_texts_with_key(
    documents: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Select ``(row_key, text)`` and any extra columns."""
    return documents.select(
        row_key().alias("row_key"), sanitized_text().alias("text"), *extra_columns
    )


def select_texts_with_position(documents: DataFrame) -> DataFrame:
    """Select ``(doc_id, text, place)``, where ``place`` is a unique row id that is stable across task retries."""
    return (
        select_texts(documents)
        .sortWithinPartitions("doc_id", "text")
        .withColumn("place", F.monotonically_increasing_id())
    )


def keep_rows_by_key(documents: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is in ``selected``, with all their columns."""
    return (
        _pack_with_row_key(documents)
        .join(selected.select("row_key"), "row_key", "left_semi")
        .select("document.*")
    )


def drop_rows_by_key(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the documents whose ``row_key`` is in ``rejected``. A small key set is broadcast to avoid shuffling text."""
    keys = broadcast_if_small(materialize(rejected.select("row_key")))
    return (
        _pack_with_row_key(documents)
        .join(keys, "row_key", "left_anti")
        .select("document.*")
    )


def replicate_rows(documents: DataFrame, counts: DataFrame) -> DataFrame:
    """Repeat each distinct document by its total ``copies`` in ``counts``, a table of ``(row_key, copies)``.

    Rows that share a key but differ in other columns are deduplicated to the one with the lowest hash.
    """
    copies_per_key = (
        counts.groupBy("row_key")
        .agg(F.sum("copies").alias("copies"))
        .where(F.col("copies") > 0)
    )
    packed = _pack_with_row_key(documents)
    row_hash = F.xxhash64(F.to_json(F.col("document").dropFields("text")))
    deduplicated = packed.groupBy("row_key").agg(
        F.min_by("document", row_hash).alias("document")
    )
    replicated = deduplicated.join(copies_per_key, "row_key").select(
        "document", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return replicated.select("document.*")


def _pack_with_row_key(documents: DataFrame) -> DataFrame:
    """Add ``row_key`` and pack the caller's columns into one struct to avoid column name collisions.

    The key is cast to the type it has when read from a table. A join would otherwise cast it and add a shuffle.
    """
    return documents.select(
        row_key().cast(ROW_KEY_TYPE).alias("row_key"), F.struct("*").alias("document")
    )
