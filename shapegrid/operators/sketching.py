"""Encoding series as sketches, signatures and postings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shapegrid.functions.arrays import create_local_df, matrix_udf
from shapegrid.functions.grid import Grid
from shapegrid.functions.points import bind_once, content_key
from shapegrid.functions.shapes import centre_rows
from shapegrid.operators.validation import (
    filter_valid,
    validate_rows,
    deduplicate_and_flag_conflicts,
)

DEFAULT_SEED = 42
MAX_VECTORS = 1024
COORDINATE_SENTINEL = -(2**31)


def generate_random_vectors(
    length_df: DataFrame, num_vectors: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate random projection vectors whose weights are +1 or -1 with equal probability.

    ``length_df`` has a single row with the vector ``length``. Each weight is a hash of the seed, vector number and
    position, so a smaller table is a prefix of a larger one.
    """

    def random_sign(position: Column) -> Column:
        return F.when(
            F.md5(F.concat_ws(":", F.lit(seed), "vector_no", position)) < "8", 1.0
        ).otherwise(-1.0)

    numbered = length_df.withColumn(
        "vector_no",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_vectors - 1))),
    )
    return numbered.select(
        "vector_no",
        F.transform(F.sequence(F.lit(0), F.col("length") - 1), random_sign).alias(
            "weights"
        ),
    )


@dataclass(frozen=True, eq=False)
class Encoder:
    """Projection vectors and grid configuration, which must be shared by all readers and writers of an index."""

    vectors: np.ndarray
    grid: Grid

    def __post_init__(self) -> None:
        expected_shape = (self.grid.sketch_size, self.grid.length)
        if self.vectors.shape != expected_shape:
            raise ValueError(
                f"the grid needs {expected_shape} vectors and weights, but there are {self.vectors.shape}"
            )

    @classmethod
    def from_table(
        cls,
        vectors: DataFrame,
        sketch_size: int | None = None,
        grid_dim: int = Grid.grid_dim,
        cell_width: float = Grid.cell_width,
    ) -> Encoder:
        """Build an encoder from the first ``sketch_size`` rows (default: all) of a ``(vector_no, weights)`` table."""
        rows = vectors.orderBy("vector_no").limit(MAX_VECTORS + 1).collect()
        if not 0 < len(rows) <= MAX_VECTORS or [row.vector_no for row in rows] != list(
            range(len(rows))
        ):
            raise ValueError(
                f"expected 1 to {MAX_VECTORS} vectors, numbered from 0 without holes"
            )
        if len({len(row.weights or ()) for row in rows}) > 1:
            raise ValueError("the vectors differ in length")
        matrix = np.array([row.weights for row in rows[:sketch_size]], dtype=np.float64)
        if not np.isfinite(matrix).all():
            raise ValueError("the vectors hold weights that are not finite")
        size = len(matrix) if sketch_size is None else sketch_size
        return cls(matrix, Grid(size, grid_dim, cell_width, len(rows[0].weights)))

    @classmethod
    def draw(cls, spark: SparkSession, grid: Grid, seed: int = DEFAULT_SEED) -> Encoder:
        vectors = generate_random_vectors(
            create_local_df(spark, "length int", [(grid.length,)]),
            grid.sketch_size,
            seed,
        )
        return cls.from_table(vectors, grid.sketch_size, grid.grid_dim, grid.cell_width)

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_local_df(
            spark,
            "vector_no bigint, weights array<double>",
            list(enumerate(self.vectors)),
        )

    def sketch(self, points: Column) -> Column:
        """Return the dot products of a valid series' z-normalised points with the projection vectors."""
        projection = self.vectors.T
        decimals = self.grid.sketch_decimals

        def project(rows: np.ndarray) -> np.ndarray:
            # Dividing last keeps the sums of 32-bit points exact, so duplicates map to the same cells.
            centred, std = centre_rows(rows)
            sketches = centred @ projection / std
            return sketches if decimals is None else sketches.round(decimals)

        return matrix_udf(project, "array<double>")(points)

    def screen(
        self,
        df: DataFrame,
        *keys: str,
        keep: tuple[str, ...] = ("content_key", "signature"),
    ) -> DataFrame:
        """Validate and deduplicate to one row per id with its ``status`` and ``copies``, encoding the valid rows.

        ``keep`` selects which of ``points``, ``content_key``, ``sketch`` and ``signature`` to retain. Rows are
        encoded before the shuffle, so the points are shuffled only if they are retained.
        """
        sketch = self.sketch(F.expr("if(status = 'ok', points, NULL)"))
        encoded = (
            validate_rows(df, self.grid.length)
            .withColumns({"content_key": content_key(), "sketch": sketch})
            .withColumn("signature", self.grid.signature())
        )
        return deduplicate_and_flag_conflicts(
            encoded.drop(
                *({"points", "content_key", "sketch", "signature"} - set(keep))
            ),
            *keys,
        )

    def members(self, series: DataFrame) -> DataFrame:
        """Return the valid series, with a ``signature`` and a ``content_key`` in place of their points."""
        return filter_valid(self.screen(series, "series_id"))

    def probes(self, queries: DataFrame, key: str = "query_id") -> DataFrame:
        """Return the valid queries with their ``signature`` and points."""
        return filter_valid(self.screen(queries, key, keep=("points", "signature")))

    def sketches(self, df: DataFrame, key: str = "series_id") -> DataFrame:
        """Return the id and ``sketch`` of each valid series or query."""
        return filter_valid(self.screen(df, key, keep=("sketch",))).select(
            key, "sketch"
        )


def to_postings(df: DataFrame, grid: Grid, *passthrough_cols: str) -> DataFrame:
    """Explode each signature into one row per grid: ``passthrough_cols``, ``grid_id``, ``dim_1``, ``dim_2``, ..."""
    per_grid = df.withColumn(
        "grid_id", F.explode(F.sequence(F.lit(0), F.lit(grid.count - 1)))
    )
    start_idx = F.col("grid_id") * grid.grid_dim
    cell_cols = [
        F.get("signature", start_idx + offset).alias(name)
        for offset, name in enumerate(grid.dims)
    ]
    return per_grid.select(*passthrough_cols, "grid_id", *cell_cols)


def build_partial_signatures(
    postings: DataFrame, grid: Grid, min_votes: int
) -> DataFrame:
    """Rebuild ``(series_id, signature)`` for series with at least ``min_votes`` postings in the queried cells.

    Grids without a posting get a sentinel cell that matches nothing, so the originating queries count the same
    votes as they would with the full signature. Duplicate postings count once.
    """
    sentinel_cell = F.array_repeat(F.lit(COORDINATE_SENTINEL), grid.grid_dim)

    def to_signature(cells: Column) -> Column:
        grid_ids = F.sequence(F.lit(0), F.lit(grid.count - 1))
        return F.flatten(
            F.transform(
                grid_ids,
                lambda grid_id: F.coalesce(
                    F.try_element_at(cells, grid_id), sentinel_cell
                ),
            )
        )

    cells_df = postings.groupBy("series_id").agg(
        F.collect_set(F.struct("grid_id", F.array(*grid.dims))).alias("cells")
    )
    candidates = cells_df.where(F.size("cells") >= min_votes)
    return candidates.select(
        "series_id",
        bind_once(F.map_from_entries("cells"), to_signature).alias("signature"),
    )
