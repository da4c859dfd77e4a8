"""A versioned output directory with atomic multi-table commits.

Spark writes each commit to new subdirectories, called parts. A small JSON version file, published last,
lists the parts that make up the new version::

    _versions/3.json
    postings/version=1/attempt=9f2c.../grid_id=0/part-....parquet
    postings/version=3/attempt=41d0.../grid_id=0/part-....parquet

An interrupted run publishes nothing, and readers see a snapshot of the version they opened. Nothing
is overwritten or deleted. A store supports one writer at a time; a concurrent writer fails on commit.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shapegrid.runtime import run_concurrently
from shapegrid.sources.files import WRITE_OPTIONS, HadoopFileSystem, escape_glob

PARTS_PER_FOLD = 8

# A Parquet page is the smallest unit read by a lookup in a sorted table.
ROWS_PER_PAGE = 256
SERIES_PER_PAGE = 128

# Lets lookups of many ids skip row groups in a series collection; the Bloom filter adds about 1% to its size.
ID_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#series_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.fpp#series_id": "0.000001",
}


@dataclass(frozen=True)
class TableWrite:
    """A pending write to one table of a store.

    Rows are appended by default. ``replace`` overwrites the whole table, while ``after`` replaces only the
    parts written after that version. ``supersedes`` holds key columns: earlier rows with those keys are
    filtered out on read. ``sort_by`` sorts each file and uses small pages to enable data skipping.
    """

    table: str
    rows: DataFrame
    replace: bool = False
    supersedes: DataFrame | None = None
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    format: str = "parquet"
    after: int | None = None

    def laid_out(self) -> TableWrite:
        """Return a copy repartitioned for evenly sized files, using range partitioning if ``sort_by`` is set."""
        if self.sort_by:
            return replace(
                self,
                rows=self.rows.repartitionByRange(*self.partition_by, *self.sort_by),
            )
        return replace(self, rows=self.rows.hint("rebalance", *self.partition_by))


@dataclass(frozen=True)
class Store:
    """A snapshot of a versioned output directory. Version 0 means that nothing has been committed yet."""

    spark: SparkSession
    path: str
    version: int = 0
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, path: str, version: int | None = None) -> Store:
        """Open the given version, by default the latest."""
        path = path.rstrip("/")
        fs = HadoopFileSystem(spark, path)
        version = _find_latest_version(fs, path) if version is None else version
        if version == 0:
            return cls(spark, path)
        return cls(
            spark,
            path,
            version,
            **json.loads(fs.read_text(_version_file_path(path, version))),
        )

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def folders(self, table: str) -> list[str]:
        """Return the directories that hold a table's files in this version."""
        if table not in self:
            raise FileNotFoundError(f"{self.path} holds no table named {table}")
        return [f"{self.path}/{table}/{part}" for part in self.tables[table]["parts"]]

    def read(self, table: str, *extra_columns: str | Column) -> DataFrame:
        """Read a table's current rows. ``extra_columns`` can select each row's commit ``version`` or file metadata."""
        part_dirs = self.folders(table)
        entry = self.tables[table]
        schema = StructType.fromJson(entry["schema"])
        reader = self.spark.read.schema(_with_partition_columns(schema)).option(
            "basePath", f"{self.path}/{table}"
        )
        df = reader.load(
            [escape_glob(part_dir) for part_dir in part_dirs], entry["format"]
        )
        if _superseded_name(table) in self:
            tombstones = self.read(_superseded_name(table), "version")
            key_conditions = [
                df[name].eqNullSafe(tombstones[name])
                for name in tombstones.columns
                if name != "version"
            ]
            df = df.join(
                tombstones,
                [*key_conditions, df["version"] < tombstones["version"]],
                "left_anti",
            )
        return df.select(*schema.names, *extra_columns)

    def commit(self, *writes: TableWrite, **properties: Any) -> Store:
        """Write the data files, then atomically publish them and the updated properties as the next version."""
        version = self.version + 1
        part = f"version={version}/attempt={uuid.uuid4().hex}"
        upserts = [
            write
            for write in writes
            if write.supersedes is not None and write.table in self
        ]
        writes += tuple(
            TableWrite(
                _superseded_name(write.table), write.supersedes, after=write.after
            )
            for write in upserts
        )
        run_concurrently(
            self.spark, *(partial(self._save, write, part) for write in writes)
        )

        tables = dict(self.tables)
        for write in writes:
            if write.replace:
                tables.pop(write.table, None)
                tables.pop(_superseded_name(write.table), None)
            parts = tables.get(write.table, {}).get("parts", [])
            tables[write.table] = {
                "format": write.format,
                "schema": write.rows.schema.jsonValue(),
                "partition_by": list(write.partition_by),
                "sort_by": list(write.sort_by),
                "parts": [
                    *(
                        p
                        for p in parts
                        if write.after is None or _parse_part_version(p) <= write.after
                    ),
                    part,
                ],
            }
        metadata = {"tables": tables, "properties": {**self.properties, **properties}}
        HadoopFileSystem(self.spark, self.path).publish_text(
            _version_file_path(self.path, version), json.dumps(metadata)
        )
        return replace(self, version=version, **metadata)

    def emptied(self) -> Store:
        """Return a copy with no tables or properties, so that the next commit replaces all content."""
        return replace(self, tables={}, properties={})

    def without(self, table: str) -> Store:
        """Return a copy without the given table, so that the next commit drops it."""
        return replace(
            self,
            tables={
                name: entry for name, entry in self.tables.items() if name != table
            },
        )

    def compaction(self, *excluded_tables: str) -> list[TableWrite]:
        """Return writes that compact each multi-part table into a single part, dropping superseded rows."""
        return [
            self._rewrite(name, self.read(name), replace=True)
            for name, entry in self._data_tables().items()
            if len(entry["parts"]) > 1 and name not in excluded_tables
        ]

    def fold_recent(self) -> Store:
        """Compact each table's most recent parts into one and commit the result, if compaction is due.

        Compaction is tiered: every 8th version merges the parts since the previous multiple of 8, every 64th those
        since the previous multiple of 64, and so on. This keeps both the part count and the rewrites per row
        logarithmic. A table's first part, which may hold an entire collection, is never rewritten.
        """
        span = 1
        while (self.version + 1) % (span * PARTS_PER_FOLD) == 0:
            span *= PARTS_PER_FOLD
        writes = []
        for name, entry in self._data_tables().items():
            first_version, *later_versions = map(_parse_part_version, entry["parts"])
            cutoff = max(first_version, self.version + 1 - span)
            if sum(version > cutoff for version in later_versions) > 1:
                tombstones = (
                    self._read_after(_superseded_name(name), cutoff).distinct()
                    if _superseded_name(name) in self
                    else None
                )
                writes.append(
                    self._rewrite(
                        name,
                        self._read_after(name, cutoff),
                        supersedes=tombstones,
                        after=cutoff,
                    )
                )
        return self.commit(*writes) if writes else self

    def set_aside_unlisted(self, table: str) -> None:
        """Archive to ``_earlier`` any parts of a table from previous runs that this version does not reference.

        Tools that ignore the version files then see only the current rows in the table's directory.
        """
        fs = HadoopFileSystem(self.spark, self.path)
        active_parts = self.tables.get(table, {}).get("parts", [])
        for part_dir in fs.glob(
            f"{escape_glob(self.path)}/{table}/version=*/attempt=*"
        ):
            part = "/".join(part_dir.split("/")[-2:])
            if part not in active_parts and _parse_part_version(part) <= self.version:
                fs.move(part_dir, f"{self.path}/_earlier/{table}/{part}")

    def _data_tables(self) -> dict[str, dict[str, Any]]:
        return {
            name: entry
            for name, entry in self.tables.items()
            if not name.endswith(_superseded_name(""))
        }

    def _read_after(self, table: str, version: int) -> DataFrame:
        return (
            self.read(table, "version")
            .where(F.col("version") > version)
            .drop("version")
        )

    def _rewrite(self, table: str, df: DataFrame, **write_kwargs: Any) -> TableWrite:
        entry = self.tables[table]
        layout = {
            name: entry[name]
            for name in ("partition_by", "sort_by", "format")
            if name in entry
        }
        return TableWrite(table, df, **layout, **write_kwargs).laid_out()

    def _save(self, write: TableWrite, part: str) -> None:
        df, options = write.rows, dict(WRITE_OPTIONS)
        if write.sort_by:
            df, has_points = (
                df.sortWithinPartitions(*write.partition_by, *write.sort_by),
                "points" in df.columns,
            )
            options["parquet.page.row.count.limit"] = (
                SERIES_PER_PAGE if has_points else ROWS_PER_PAGE
            )
            options.update(
                ID_BLOOM_FILTER_OPTIONS
                if has_points and "series_id" in write.sort_by
                else {}
            )
        part_dir = f"{self.path}/{write.table}/{part}"
        df.write.save(
            part_dir, write.format, partitionBy=list(write.partition_by), **options
        )


def publish(
    spark: SparkSession, path: str, tables: dict[str, DataFrame], **properties: Any
) -> Store:
    """Commit a new version of the store that contains only the given tables and properties."""
    writes = [TableWrite(name, df) for name, df in tables.items()]
    return Store.open(spark, path).emptied().commit(*writes, **properties)


def _superseded_name(table: str) -> str:
    return f"{table}.superseded"


def _parse_part_version(part: str) -> int:
    return int(part.removeprefix("version=").partition("/")[0])


def _with_partition_columns(schema: StructType) -> StructType:
    return (
        StructType(list(schema.fields))
        .add("version", "integer")
        .add("attempt", "string")
    )


def _version_file_path(path: str, version: int) -> str:
    return f"{path}/_versions/{version}.json"


def _find_latest_version(fs: HadoopFileSystem, path: str) -> int:
    """Find the latest version by binary search. Versions are contiguous, so no directory listing is needed."""

    def is_missing(version: int) -> bool:
        return not fs.exists(_version_file_path(path, version))

    if fs.is_file(path):
        return 0
    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )
