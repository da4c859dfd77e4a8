"""Key-prefix partitioning, so that a join reads only the partitions it needs.

A *zone* is a partition value: a 1 bit followed by the leading bits of a key. Larger writes use longer prefixes to
keep partition sizes roughly equal, and the leading 1 marks the prefix length. A lookup broadcasts the zones of
its keys, and Spark's dynamic partition pruning applies them to the scan. There are fewer than 2^17 zones, so this
works for any number of keys, and on append-only tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapegrid.operators.joins import is_broadcastable
from shapegrid.operators.lookups import (
    can_skip_pages,
    collect_keys_if_small,
    build_pushdown_filter,
)

ZONE_BITS = 16
ROWS_PER_ZONE = 1 << 17


@dataclass(frozen=True)
class Zoning:
    """Partitioning scheme for a ``key`` column whose values are distributed over the full 64-bit integer range."""

    key: str

    def zone(self, row_count: int, rows_per_zone: int) -> Column:
        """Return the zone partition column for a write of ``row_count`` rows."""
        prefix_bits = min(
            (max(row_count - 1, 0) // rows_per_zone).bit_length(), ZONE_BITS
        )
        return F.shiftright(self._longest_zone(), ZONE_BITS - prefix_bits)

    def near(self, df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
        """Prune ``df`` to the zones of the materialised ``keys``, returning a superset of the matching rows.

        ``key_count`` is an upper bound on the number of keys. Small key sets are also pushed down to skip pages.
        """
        if can_skip_pages(key_count):
            df = df.where(
                build_pushdown_filter(self.key, collect_keys_if_small(keys, self.key))
            )
        longest = (keys.coalesce(1) if is_broadcastable(key_count) else keys).select(
            self._longest_zone().alias("longest")
        )
        prefixes = longest.distinct().selectExpr(
            "longest", f"explode(sequence(0, {ZONE_BITS})) AS cut"
        )
        # The filter is always true, but dynamic partition pruning requires a filter on this side of the join.
        zones = (
            prefixes.selectExpr("shiftright(longest, cut) AS zone")
            .where("zone > 0")
            .distinct()
        )
        return df.join(F.broadcast(zones), "zone", "left_semi").drop("zone")

    def matching(self, df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
        """Like ``near``, but return only exact matches. ``df`` is shuffled only if the keys are too many to broadcast."""
        pruned = self.near(df, keys, key_count)
        key_df = keys.select(self.key)
        if can_skip_pages(key_count):
            return pruned
        return pruned.join(
            (
                F.broadcast(key_df)
                if is_broadcastable(key_count)
                else key_df.hint("merge")
            ),
            self.key,
            "left_semi",
        )

    def _longest_zone(self) -> Column:
        return F.expr(
            f"int(shiftright({self.key}, {64 - ZONE_BITS})) + {3 << ZONE_BITS - 1}"
        )


def id_key() -> Column:
    """Hash ``series_id`` into ``id_key``. Ids may be skewed, but their hashes are uniform and collision-free."""
    return F.xxhash64("series_id").alias("id_key")


BY_ID = Zoning("id_key")
BY_CELL = Zoning("cell_key")
BY_BUCKET = Zoning("bucket")
