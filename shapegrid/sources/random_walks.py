"""Synthetic Gaussian random walks for testing an index."""

from __future__ import annotations

import posixpath
import uuid
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.arrays import to_arrow, to_numpy
from shapegrid.functions.hashing import scramble, standard_normals
from shapegrid.functions.points import SERIES_LENGTH
from shapegrid.operators.sketching import DEFAULT_SEED
from shapegrid.runtime import run_concurrently
from shapegrid.sources.files import WRITE_OPTIONS, HadoopFileSystem, escape_glob

WALKS_PER_FILE = 100_000


def generate_random_walks(
    ids_df: DataFrame, length: int = SERIES_LENGTH, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``points`` column to a single-column DataFrame of ids. Each walk is deterministic given the seed and id."""

    def generate_batch(ids: pa.Array) -> pa.Array:
        steps = standard_normals(scramble(to_numpy(ids), np.array([seed])), length)
        return to_arrow(steps.cumsum(axis=1).astype(np.float32))

    return ids_df.withColumn(
        "points", F.arrow_udf(generate_batch, "array<float>")(ids_df.columns[0])
    )


def write_walks(
    ids_df: DataFrame,
    path: str,
    num_datasets: int = 5,
    length: int = SERIES_LENGTH,
    seed: int = DEFAULT_SEED,
) -> str:
    """Write a random walk for each ``series_id`` into dataset directories and return the path of their manifest.

    A rerun with the same ids reuses completed directories. Incomplete ones are ignored and their data is
    written to a new directory. A different set of ids gets its own directories and manifest.
    """
    count, digest = ids_df.agg(F.count("*"), F.bit_xor(F.xxhash64("series_id"))).first()
    fs = HadoopFileSystem(ids_df.sparkSession, path)
    files_per_dataset = count // (num_datasets * WALKS_PER_FILE) + 1
    prefix = f"walks{count}-ids{(digest or 0) % 2**32:08x}-seed{seed}-length{length}"

    def get_or_write_dataset(bucket: int) -> str:
        dataset = f"{prefix}-{bucket + 1}of{num_datasets}"
        if success_markers := fs.glob(f"{escape_glob(path)}/{dataset}-*/_SUCCESS"):
            return posixpath.basename(posixpath.dirname(success_markers[0]))
        bucket_df = ids_df.where(
            F.pmod(F.xxhash64("series_id"), F.lit(num_datasets)) == bucket
        )
        dir_name = f"{dataset}-{uuid.uuid4().hex[:8]}"
        walks = generate_random_walks(
            bucket_df.repartition(files_per_dataset, "series_id"), length, seed
        )
        walks.withColumn("dataset", F.lit(dataset)).write.options(
            **WRITE_OPTIONS
        ).parquet(f"{path}/{dir_name}")
        return dir_name

    manifest_path = f"{path}/{prefix}-in{num_datasets}.txt"
    if not fs.exists(manifest_path):
        dir_names = run_concurrently(
            ids_df.sparkSession,
            *(partial(get_or_write_dataset, bucket) for bucket in range(num_datasets)),
        )
        fs.publish_text(
            manifest_path, "".join(f"{dir_name}\n" for dir_name in dir_names)
        )
    return manifest_path
