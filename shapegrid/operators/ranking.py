"""Top-k selection within groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shapegrid.functions.arrays import to_numpy
from shapegrid.operators.joins import MAX_SALTS, is_broadcastable
from shapegrid.runtime import materialize, materialize_with_counts

DEFAULT_K = 10
# Largest rank for which Spark pushes a window's limit down before the shuffle.
MAX_LIMIT_PUSHDOWN = 1000


def top_k_per_group(
    df: DataFrame,
    k: int,
    partition_by: list[str | Column],
    order_by: list[str | Column],
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so a large group is not sent to a single task in full.
    """
    rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def top_matches(pairs: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return the top ``k`` pairs for each query, ordered by ``distance`` and then ``series_id``."""
    return top_k_per_group(pairs, k, ["query_id"], ["distance", "series_id"])


def rankable_copies(series: DataFrame, k: int, *sameness: str | Column) -> DataFrame:
    """Keep the ``k`` lowest ids in each group of exact duplicates, as identified by the ``sameness`` keys.

    Duplicates tie in every ranking and ties go to the lower id, so no other duplicate can reach a top ``k``.
    For a very large ``k`` the groups are salted, which keeps more duplicates but spreads each group across tasks.
    """
    salt = (
        []
        if k <= MAX_LIMIT_PUSHDOWN
        else [F.pmod(F.xxhash64("series_id"), F.lit(MAX_SALTS))]
    )
    return top_k_per_group(series, k, [*sameness, *salt], ["series_id"]).drop("rank")


def split_excess_duplicates(
    series: DataFrame, k: int, sameness: Column
) -> tuple[DataFrame, DataFrame]:
    """Split materialised series into their ``rankable_copies`` and the excess duplicates.

    If there are few enough excess ids to broadcast, only the keys are shuffled.
    """
    rankable = rankable_copies(
        series.select("series_id", sameness.alias("sameness")), k, "sameness"
    )
    excess_ids = series.select("series_id", F.lit(True).alias("spare")).join(
        rankable, "series_id", "left_anti"
    )
    excess_ids, excess_count = materialize_with_counts(excess_ids)
    if is_broadcastable(excess_count):
        flagged_df = series.join(F.broadcast(excess_ids), "series_id", "left")
    else:
        flagged_df = materialize(series.join(excess_ids, "series_id", "left"))
    return flagged_df.where(F.isnull("spare")).drop("spare"), flagged_df.where(
        "spare"
    ).drop("spare")


def rankable_over_time(series: DataFrame, k: int, *sameness: str) -> DataFrame:
    """Prune duplicates like ``rankable_copies``, for as-of queries that only see series up to a given ``time``.

    A duplicate is dropped once ``k`` duplicates with lower ids are at least as old. Each sorted batch is pruned
    independently, which avoids a shuffle and reduces ten thousand duplicates to a few dozen.
    """

    def prune_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = np.column_stack(
                [
                    to_numpy(key)
                    for key in pa.table(batch.select(sameness)).flatten().columns
                ]
            )
            group_ids = np.append(0, (keys[1:] != keys[:-1]).any(axis=1).cumsum())
            # Offset each group's ids below those of all earlier groups so that the running minimum resets per group.
            ids = np.unique(to_numpy(batch["series_id"]), return_inverse=True)[
                1
            ] - group_ids * len(batch)
            kth_lowest = np.minimum.accumulate(ids)
            for _ in range(min(k, np.bincount(group_ids).max()) - 1):
                kth_lowest = np.minimum.accumulate(
                    np.maximum(ids, np.append(len(batch), kth_lowest[:-1]))
                )
            yield batch.filter(ids <= kth_lowest)

    return series.sortWithinPartitions(*sameness, "time", "series_id").mapInArrow(
        prune_batches, series.schema.toNullable()
    )


def find_rank_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the matches whose rank differs between two results. A rank is null where the match is absent."""
    before = old_df.withColumnRenamed("rank", "old_rank")
    after = new_df.withColumnRenamed("rank", "new_rank")
    return before.join(after, ["query_id", "series_id", "distance"], "full").where(
        "NOT old_rank <=> new_rank"
    )


def collect_list_ordered(order_by: str, value: Column) -> Column:
    """Aggregate a group of bounded size, such as a query's top matches, into an ordered array."""
    return F.sort_array(F.collect_list(F.struct(order_by, value.alias("value"))))[
        "value"
    ]
