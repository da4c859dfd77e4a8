"""Running aggregates over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shapegrid.runtime import materialize


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value`` over preceding rows with the same keys. A value of 1 gives a zero-based row number."""
    zero = F.lit(0).cast("bigint")
    total = F.coalesce("in_slice", zero) + F.coalesce("carried", zero)
    return _aggregate_preceding(df, keys, order_by, value, F.sum).select(
        *df.columns, total.alias(output_col)
    )


def with_preceding_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the last non-null ``value`` among preceding rows with the same keys."""
    sortable_value = F.when(
        value.isNotNull(),
        F.struct(F.struct(*order_by).alias("place"), value.alias("value")),
    )
    aggregated_df = _aggregate_preceding(df, keys, order_by, sortable_value, F.max)
    return aggregated_df.select(
        *df.columns, F.coalesce("in_slice", "carried")["value"].alias(output_col)
    )


def _aggregate_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Add partial aggregates of preceding rows: ``in_slice`` for the same partition, ``carried`` for earlier ones.

    Range partitioning splits the sorted rows evenly, spreading large groups across partitions. Only one
    group can continue from the previous partition, so the broadcast has at most one row per partition.
    The input is scanned twice, once to sample the range boundaries. ``agg_func`` must be order-independent.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    partitioned_df = partitioned_df.withColumn("piece", F.struct("slice", *keys))
    preceding_frame = (Window.unboundedPreceding, -1)

    partition_totals = partitioned_df.groupBy("piece").agg(
        agg_func(value).alias("total")
    )
    group_key = F.col("piece").withField("slice", F.lit(0))
    cross_partition_window = (
        Window.partitionBy(group_key)
        .orderBy("piece.slice")
        .rowsBetween(*preceding_frame)
    )
    carry_df = partition_totals.select(
        "piece", agg_func(F.col("total")).over(cross_partition_window).alias("carried")
    )

    local_window = (
        Window.partitionBy("piece").orderBy(*order_by).rowsBetween(*preceding_frame)
    )
    local_agg_df = partitioned_df.withColumn(
        "in_slice", agg_func(value).over(local_window)
    )
    return local_agg_df.join(
        F.broadcast(carry_df.where(F.col("carried").isNotNull())), "piece", "left"
    )
