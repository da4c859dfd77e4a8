"""Conversions of equal-length arrays between Arrow batches and NumPy matrices."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

ROWS_PER_SLICE = 512


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column without nulls to a vector, or to a matrix if it contains equal-length lists."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def to_arrow(values: np.ndarray | pa.Array) -> pa.Array:
    """Convert a vector to a flat Arrow array, or a matrix to a list array."""
    if isinstance(values, pa.Array):
        return values
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(DataType.fromDDL(ddl))


def to_batch(
    columns: Sequence[np.ndarray | pa.Array], schema: pa.Schema
) -> pa.RecordBatch:
    arrays = [
        to_arrow(values).cast(field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def create_local_df(spark: SparkSession, ddl: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a small DataFrame as a local relation, so that reading it does not launch a Python task."""
    schema = arrow_schema(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(1)


def matrix_udf(
    kernel: Callable[..., np.ndarray | pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a NumPy function over float64 rows as an Arrow UDF.

    The kernel receives a few hundred rows at a time so that its temporary arrays fit in the CPU
    cache. Rows with a null argument are not passed to the kernel and return null.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def evaluate_slice(columns: list[pa.Array]) -> pa.Array:
        is_valid = np.logical_and.reduce(
            [to_numpy(column.is_valid()) for column in columns]
        )
        if not is_valid.any():
            return pa.nulls(len(is_valid), arrow_type)
        valid_columns = (
            columns
            if is_valid.all()
            else [column.filter(is_valid) for column in columns]
        )
        result = kernel(
            *(to_numpy(column).astype(np.float64) for column in valid_columns)
        )
        return (
            to_arrow(result)
            .cast(arrow_type)
            .take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))
        )

    def evaluate(*columns: pa.Array) -> pa.Array:
        starts = range(0, len(columns[0]), ROWS_PER_SLICE)
        slices = (
            [column.slice(start, ROWS_PER_SLICE) for column in columns]
            for start in starts
        )
        return pa.chunked_array(
            map(evaluate_slice, slices), arrow_type
        ).combine_chunks()

    evaluate.__name__ = kernel.__name__
    return F.arrow_udf(evaluate, return_type)
