"""The persisted grid index.

An index is a versioned directory (see ``shapegrid.sources.store``) with these tables:

``vectors``     the projection vectors
``members``     one row per series: its signature, a hash of its points and the file that contains them
``postings``    one row per series and grid, partitioned by grid, for cell lookups
``bands``       one row per series and band of grids, for candidate lookups
``quarantine``  the rejected input rows, with the rejection reason

The points themselves stay in the collection. Members, postings and bands are partitioned into zones (see
``shapegrid.operators.zones``) by id, cell and bucket, and every file is sorted, starting with the first write.

An index may also keep hash-bucketed copies of those three tables (see ``shapegrid.operators.buckets``), under
``bucketed``. A batch with too many keys to broadcast then joins against the copies without shuffling them.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shapegrid.functions.grid import DEFAULT_THRESHOLD, Grid
from shapegrid.operators.bands import Banding, VoteRule
from shapegrid.operators.buckets import (
    ROWS_PER_BUCKET,
    BucketedTable,
    choose_bucket_count,
)
from shapegrid.operators.cells import build_cell_keys
from shapegrid.operators.grid_search import GridSearch
from shapegrid.operators.joins import (
    is_broadcastable,
    anti_join_history,
    semi_join_history,
)
from shapegrid.operators.sketching import Encoder, to_postings
from shapegrid.operators.validation import filter_valid, is_rejected, get_rejected_rows
from shapegrid.operators.zones import BY_BUCKET, BY_CELL, BY_ID, ROWS_PER_ZONE, id_key
from shapegrid.runtime import materialize_with_counts, run_concurrently
from shapegrid.sources.files import HadoopFileSystem
from shapegrid.sources.store import Store, TableWrite

log = logging.getLogger(__name__)

MEMBER_COLUMNS = [
    "series_id",
    "dataset",
    "recorded_at",
    "content_key",
    "signature",
    "file_key",
    "added_in",
]
ZONING_BY_TABLE = {"members": BY_ID, "postings": BY_CELL, "bands": BY_BUCKET}


@dataclass(frozen=True)
class GridIndex:
    """An immutable snapshot of an index. Each change returns the next version and leaves this one readable."""

    store: Store
    encoder: Encoder

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return "members" in Store.open(spark, path)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        version: int | None = None,
        **expected: float | None,
    ) -> GridIndex:
        """Open an existing index with its saved vectors, raising if it does not match the ``expected`` parameters."""
        store = Store.open(spark, path, version)
        if "members" not in store:
            raise FileNotFoundError(f"{path} holds no complete index")
        if "rows_per_zone" not in store.properties:
            raise ValueError(f"{path} was built by an earlier release; build it again")
        return cls(store, load_encoder(store, **expected))

    @classmethod
    def new(
        cls,
        spark: SparkSession,
        path: str,
        encoder: Encoder,
        threshold: float = DEFAULT_THRESHOLD,
        rows_per_zone: int = ROWS_PER_ZONE,
    ) -> GridIndex:
        """Create an empty index. Its first commit replaces any existing contents of ``path``."""
        if rows_per_zone < 1:
            raise ValueError(f"a zone must hold at least one row, not {rows_per_zone}")
        properties = {
            "threshold": threshold,
            "rows_per_zone": rows_per_zone,
            "clustered_in": 0,
        }
        return cls(
            replace(Store.open(spark, path).emptied(), properties=properties), encoder
        )

    @property
    def grid(self) -> Grid:
        return self.encoder.grid

    @property
    def version(self) -> int:
        return self.store.version

    @property
    def built_in(self) -> int:
        """The version that saved the current vectors."""
        return self.store.properties["built_in"]

    @property
    def is_clustered(self) -> bool:
        return self.store.properties["clustered"]

    @property
    def threshold(self) -> float:
        """The default search threshold. Searches with a lower one look up cells instead of bands."""
        return self.store.properties["threshold"]

    @property
    def banding(self) -> Banding:
        return Banding(
            self.grid, min(self.grid.min_votes(self.threshold), self.grid.count)
        )

    def stored(self, table: str, after_version: int = 0) -> DataFrame:
        """Read the members, postings or bands with their zones, from the parts written after ``after_version``."""
        return (
            self.store.read(table, "version")
            .where(F.col("version") > after_version)
            .drop("version")
        )

    def members(self) -> DataFrame:
        """Return the indexed series; ``added_in`` is the version in which each was added."""
        return self.store.read("members").drop("zone", "id_key")

    def postings(self, *extra_columns: str | Column) -> DataFrame:
        """Return ``(series_id, grid_id, dim_1, ...)`` plus any ``extra_columns``, which go to ``Store.read``."""
        return self.store.read("postings", *extra_columns).drop("zone", "cell_key")

    def search(self, collection: DataFrame, added_after: int = 0) -> GridSearch:
        """Build a search over the series added after a version (default: all), with points from ``collection``."""
        is_new = F.col("added_in") > added_after
        members = self.stored("members", added_after).where(is_new)

        def find_candidates(queries: DataFrame, rule: VoteRule) -> DataFrame:
            ids, count = materialize_with_counts(
                self._ids_near(queries, rule, added_after).select(id_key())
            )
            return self.matching("members", ids, count, added_after).where(is_new)

        return GridSearch(
            members.select(*MEMBER_COLUMNS), collection, self.grid, find_candidates
        )

    def matching(
        self, table: str, keys: DataFrame, count: int, after_version: int = 0
    ) -> DataFrame:
        """Return the ``stored`` rows that match ``keys``, a materialised DataFrame of at most ``count`` rows.

        For postings and bands, only the key and id columns are returned. Small key sets are broadcast to their
        zones. Large ones join against the bucketed copy, if it is up to date, so that only the rows appended since
        are shuffled. Key sets larger than the copy would overload its buckets, so they use a regular join.
        """
        zoning = ZONING_BY_TABLE[table]
        columns = _lookup_columns(table)

        def lookup_in_zones(version: int) -> DataFrame:
            return zoning.matching(self.stored(table, version), keys, count).select(
                *columns
            )

        if (
            after_version
            or is_broadcastable(count)
            or not (metadata := self._bucketed_copy(table))
        ):
            return lookup_in_zones(after_version)
        keys, count = materialize_with_counts(keys.select(zoning.key).distinct())
        if is_broadcastable(count) or count > metadata["rows"]:
            return lookup_in_zones(after_version)
        return (
            self._bucketed_table(table, metadata)
            .matching(keys)
            .select(*columns)
            .union(lookup_in_zones(metadata["version"]))
        )

    def bucketed(self, rows_per_bucket: int = ROWS_PER_BUCKET) -> GridIndex:
        """Commit hash-bucketed copies of the members, postings and bands, reusing those that are up to date."""
        spark = self.store.spark
        existing = self.store.properties.get("bucketed", {})

        def write_copy(table: str) -> dict[str, Any]:
            rows = self.stored(table).select(*_lookup_columns(table))
            count = rows.count()
            last_part = self.store.tables[table]["parts"][-1]
            layout = {
                "rows": count,
                "buckets": choose_bucket_count(spark, count, rows_per_bucket),
                "last_part": last_part,
            }
            if layout.items() <= existing.get(table, {}).items():
                return existing[table]
            metadata = {
                **layout,
                "version": self.version,
                "folder": f"bucketed/{table}-{uuid.uuid4().hex}",
            }
            self._bucketed_table(table, metadata).write(rows)
            return metadata

        copies = dict(
            zip(
                ZONING_BY_TABLE,
                run_concurrently(
                    spark, *(partial(write_copy, table) for table in ZONING_BY_TABLE)
                ),
                strict=True,
            )
        )
        return (
            self
            if copies == existing
            else self.commit(bucketed=copies, clustered=self.is_clustered)
        )

    def only_grew_since(self, version: int) -> bool:
        """Return whether the index has been append-only since ``version``."""
        return self.store.properties["last_removal"] <= version <= self.version

    def unknown(self, members: DataFrame, count: int) -> tuple[DataFrame, int]:
        """Return the members whose id is not indexed yet, and an upper bound on their count.

        ``members`` must be materialised and have at most ``count`` rows. Only the zones of their ids are read,
        so the cost scales with the batch size rather than the index size.
        """
        if "members" not in self.store:
            return members, count
        indexed = BY_ID.near(self.stored("members"), members.select(id_key()), count)
        return materialize_with_counts(anti_join_history(members, indexed, "series_id"))

    def append(self, rows: DataFrame) -> GridIndex:
        """Add the valid series in ``rows`` and quarantine the rest.

        An id that is already indexed keeps its postings, so appends are idempotent.
        """
        validated, count, rejected_count = materialize_with_counts(
            self.encoder.screen(rows, "series_id"), is_rejected()
        )
        new_members, count = self.unknown(filter_valid(validated), count)
        rejected = get_rejected_rows(rows, validated, "series_id", count=rejected_count)
        if "quarantine" in self.store:
            if rejected_count:
                already_quarantined = semi_join_history(
                    self.store.read("quarantine"), validated, "series_id"
                )
                rejected, rejected_count = materialize_with_counts(
                    rejected.subtract(already_quarantined)
                )
            if not count and not rejected_count:
                return self
        return self.add(new_members, count, TableWrite("quarantine", rejected))

    def add(self, members: DataFrame, count: int, *writes: TableWrite) -> GridIndex:
        """Commit at most ``count`` members that are not indexed yet, together with any additional ``writes``."""
        return self.commit(*self.member_writes(members, count), *writes)

    def member_writes(
        self, members: DataFrame, count: int, **mode: Any
    ) -> list[TableWrite]:
        """Build the writes for at most ``count`` members, their postings and bands. ``mode`` goes to ``TableWrite``."""
        defaults = {
            "added_in": F.lit(self.version + 1),
            "file_key": F.lit(None).cast("bigint"),
        }
        members = members.withColumns(
            {
                name: value
                for name, value in defaults.items()
                if name not in members.columns
            }
        )
        postings = to_postings(members, self.grid, "series_id").select(
            "*", self.grid.cell_key()
        )
        bands = (
            VoteRule.of(self.banding)
            .series_buckets(members)
            .select("bucket", "series_id")
        )
        return [
            self.zoned_write(
                "members", members.select(*MEMBER_COLUMNS, id_key()), count, **mode
            ),
            self.zoned_write("postings", postings, count * self.grid.count, **mode),
            self.zoned_write("bands", bands, count * len(self.banding.bands), **mode),
        ]

    def zoned_write(
        self,
        table: str,
        rows: DataFrame,
        count: int,
        ordered: bool = False,
        **mode: Any,
    ) -> TableWrite:
        """Build the write for at most ``count`` members, postings or bands, with one sorted file per zone.

        An oversized zone is split into several files, which are sorted across files only if ``ordered`` is set.
        """
        zoning = ZONING_BY_TABLE[table]
        rows_per_zone = self.store.properties["rows_per_zone"]
        rows = rows.withColumn("zone", zoning.zone(count, rows_per_zone))
        partition_cols, sort_cols = (
            (["grid_id", "zone"], self.grid.dims)
            if table == "postings"
            else (["zone"], [zoning.key])
        )
        if ordered:
            sort_cols = list(dict.fromkeys([*sort_cols, "series_id"]))
            return TableWrite(
                table, rows, partition_by=partition_cols, sort_by=sort_cols, **mode
            ).laid_out()
        rows = (
            rows.coalesce(1)
            if count <= rows_per_zone
            else rows.hint("rebalance", *partition_cols)
        )
        return TableWrite(
            table, rows, partition_by=partition_cols, sort_by=sort_cols, **mode
        )

    def commit(
        self, *writes: TableWrite, removes_series: bool = False, **properties: Any
    ) -> GridIndex:
        """Commit the next version. The first commit also saves the vectors and parameters."""
        properties.setdefault("clustered", False)
        if "vectors" not in self.store:
            writes += (TableWrite("vectors", self.encoder.to_table(self.store.spark)),)
            properties.update(
                grid=asdict(self.grid),
                built_in=self.version + 1,
                last_removal=self.version + 1,
            )
        if removes_series:
            properties.update(last_removal=self.version + 1)
        return replace(self, store=self.store.commit(*writes, **properties))

    def _ids_near(
        self, queries: DataFrame, rule: VoteRule, added_after: int
    ) -> DataFrame:
        """Return the candidate ids: those that match enough of the query batch's bands or, as a fallback, cells."""
        signatures = queries.select("signature")
        index_rule = VoteRule.of(self.banding, rule.queries)
        min_hits = min(
            (banding.min_votes for banding in rule.bandings),
            default=self.grid.count + 1,
        )
        if min_hits >= self.banding.min_votes and not rule.reach:
            hits = self.matching(
                "bands",
                index_rule.series_buckets(signatures),
                index_rule.max_probes,
                added_after,
            )
            # Each vote above the banding's own minimum guarantees one more fully matching band.
            min_hits -= self.banding.min_votes - 1
        else:
            keys, count = build_cell_keys(
                to_postings(signatures, self.grid), self.grid, rule.reach
            )
            hits = self.matching("postings", keys, count, added_after)
        return (
            hits.groupBy("series_id")
            .count()
            .where(F.col("count") >= min_hits)
            .select("series_id")
        )

    def _bucketed_copy(self, table: str) -> dict[str, Any] | None:
        """Return the metadata of a table's bucketed copy, or None if it is missing or stale after a non-append change."""
        if not (metadata := self.store.properties.get("bucketed", {}).get(table)):
            return None
        if metadata["last_part"] in self.store.tables[table][
            "parts"
        ] and self.only_grew_since(metadata["version"]):
            return metadata
        log.warning(
            "the bucketed %s of %s are out of date; run bucket-index again",
            table,
            self.store.path,
        )
        return None

    def _bucketed_table(self, table: str, metadata: dict[str, Any]) -> BucketedTable:
        # The catalog would resolve a relative path against its warehouse directory.
        root = HadoopFileSystem(self.store.spark, self.store.path).absolute(
            self.store.path
        )
        schema = self.stored(table).select(*_lookup_columns(table)).schema
        return BucketedTable(
            f"{root}/{metadata['folder']}",
            schema,
            ZONING_BY_TABLE[table].key,
            metadata["buckets"],
        )


def _lookup_columns(table: str) -> list[str]:
    return [
        ZONING_BY_TABLE[table].key,
        *(MEMBER_COLUMNS if table == "members" else ["series_id"]),
    ]


def load_encoder(store: Store, **expected: float | None) -> Encoder:
    """Load the vectors and grid saved in a store. ``expected`` parameters that are not None must match them."""
    vectors = store.read("vectors")
    grid_params = store.properties["grid"]
    for name, value in expected.items():
        if value is not None and value != grid_params[name]:
            raise ValueError(
                f"{store.path} was built with {name}={grid_params[name]}, not {value}"
            )
    return replace(
        Encoder.from_table(
            vectors, grid_params["sketch_size"], grid_params["grid_dim"]
        ),
        grid=Grid(**grid_params),
    )
