"""Element-wise sums and means of arrays. Partial aggregation before the shuffle supports groups of any size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.arrays import arrow_schema, to_batch
from shapegrid.functions.blocks import Block
from shapegrid.operators.ranking import collect_list_ordered

PARTIAL_SCHEMA = "group bigint, weight bigint, total array<double>"


def mean_arrays(partials: DataFrame, group_col: str = "group") -> DataFrame:
    """Merge partial ``total`` arrays and their weights into a summed ``weight`` and ``mean`` array per group."""
    return (
        partials.select(group_col, "weight", F.posexplode("total"))
        .groupBy(group_col, "pos")
        .agg(F.sum("weight").alias("weight"), F.sum("col").alias("total"))
        .groupBy(group_col)
        .agg(
            F.max("weight").alias("weight"),
            collect_list_ordered("pos", F.col("total") / F.col("weight")).alias("mean"),
        )
    )


def mean_shapes(series: DataFrame, group_col: str) -> DataFrame:
    """Return the size (``weight``) and ``mean`` z-normalized shape of each group of usable series."""
    output_schema = arrow_schema(PARTIAL_SCHEMA)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in Block.each_of(batches):
            order = np.argsort(block[group_col], kind="stable")
            groups, starts, sizes = np.unique(
                block[group_col][order], return_index=True, return_counts=True
            )
            yield to_batch(
                [groups, sizes, np.add.reduceat(block.vectors[order], starts)],
                output_schema,
            )

    partials = series.select(group_col, "points").mapInArrow(
        sum_partition, PARTIAL_SCHEMA
    )
    return mean_arrays(partials).withColumnRenamed("group", group_col)
