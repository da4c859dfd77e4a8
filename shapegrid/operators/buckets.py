"""Hash-bucketed Spark tables that can be joined with any number of keys without shuffling the table.

Each task reads a whole bucket, and similar series share keys, which causes skew. Tables are therefore bucketed by
key and salt: a hot key is spread over many buckets, and only lookups of that key are replicated per salt.

Spark reads bucketing metadata from its catalog. The catalog entry exists only while a table is being written or
opened, so the directory can be copied or moved and needs no metastore.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shapegrid.operators.joins import hot_keys, replicate_per_salt, add_salt
from shapegrid.sources.files import escape_glob

ROWS_PER_BUCKET = 1 << 22
# Spark's default for spark.sql.sources.bucketing.maxBuckets.
MAX_BUCKETS = 100_000
# Prevent Spark from interpreting the table location as a glob pattern.
LITERAL_LOCATION = {"__globPaths__": "false"}


def choose_bucket_count(
    spark: SparkSession, row_count: int, rows_per_bucket: int = ROWS_PER_BUCKET
) -> int:
    """Return enough buckets to hold ``row_count`` rows and use every core, up to ``MAX_BUCKETS``."""
    if rows_per_bucket < 1:
        raise ValueError(f"a bucket must hold at least one row, not {rows_per_bucket}")
    return min(
        max(
            math.ceil(row_count / rows_per_bucket),
            spark.sparkContext.defaultParallelism,
            2,
        ),
        MAX_BUCKETS,
    )


@dataclass(frozen=True)
class BucketedTable:
    """A directory containing ``rows`` (one sorted file per bucket) and ``hot_keys`` (keys salted across buckets)."""

    path: str
    schema: StructType
    key: str
    buckets: int

    def write(self, df: DataFrame) -> None:
        """Write ``df`` to a new directory. ``df`` must be safe to evaluate twice."""
        spark = df.sparkSession
        bucket_cols = [self.key, "salt"]
        hot_keys(df, self.key).write.parquet(f"{self.path}/hot_keys")
        salted_df = add_salt(df, self._hot_keys(spark), self.key).repartition(
            self.buckets, *bucket_cols
        )
        writer = salted_df.write.bucketBy(self.buckets, *bucket_cols).sortBy(
            *bucket_cols
        )
        with _temp_table_name(spark) as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=f"{self.path}/rows", **LITERAL_LOCATION
            )

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``keys``, which must be distinct. Only the keys are shuffled."""
        spark = keys.sparkSession
        salted_keys = replicate_per_salt(
            keys.select(self.key), self._hot_keys(spark), self.key
        )
        return (
            self._rows(spark)
            .join(salted_keys.hint("merge"), [self.key, "salt"], "left_semi")
            .drop("salt")
        )

    def _hot_keys(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(escape_glob(f"{self.path}/hot_keys"))

    def _rows(self, spark: SparkSession) -> DataFrame:
        schema_ddl = f"{self.schema.toNullable().toDDL()}, salt bigint"
        bucket_cols = f"{self.key}, salt"
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet"
                f" CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {self.buckets:d} BUCKETS LOCATION {{folder}}",
                folder=escape_glob(f"{self.path}/rows"),
            )
            return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit. Its data files are not deleted."""
    table_name = f"shapegrid_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
