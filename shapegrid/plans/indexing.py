"""Jobs that build an index or append to one."""

from __future__ import annotations

import logging
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shapegrid.functions.grid import DEFAULT_THRESHOLD, Grid
from shapegrid.functions.points import SERIES_LENGTH
from shapegrid.index import GridIndex, load_encoder
from shapegrid.operators import profiles, tuning, validation
from shapegrid.operators.ranking import DEFAULT_K
from shapegrid.operators.sketching import DEFAULT_SEED, Encoder
from shapegrid.operators.zones import ROWS_PER_ZONE
from shapegrid.runtime import materialize
from shapegrid.sources.store import Store, TableWrite, publish
from shapegrid.sources.tables import LOCATED_SERIES, QUERIES, VECTORS

log = logging.getLogger(__name__)

TUNED_SKETCH_SIZES = (12, 30, 60)
TUNED_GRID_DIMS = (1, 2, 3)
TUNED_CELL_WIDTHS = (2, 4, 8, 16, 32)
TUNED_THRESHOLD_PERCENTS = range(0, 100, 10)


def build_index(
    spark: SparkSession,
    series_path: str,
    index_path: str,
    *,
    sketch_size: int = Grid.sketch_size,
    grid_dim: int = Grid.grid_dim,
    cell_width: float = Grid.cell_width,
    threshold: float = DEFAULT_THRESHOLD,
    vectors_path: str | None = None,
    length: int | None = None,
    seed: int = DEFAULT_SEED,
    rows_per_zone: int = ROWS_PER_ZONE,
) -> GridIndex:
    """Build an index of a collection.

    Projection vectors are loaded from ``vectors_path``, or generated from ``seed`` for series of ``length``
    points (default: the collection's most common length). Searches at or above ``threshold`` look up bands
    of grids; searches below it look up individual cells, which are less selective. A smaller ``rows_per_zone``
    reduces the data read per lookup but creates more partitions.
    """
    grid = Grid(sketch_size, grid_dim, cell_width)
    series = LOCATED_SERIES.read(spark, series_path)
    encoder = load_or_create_encoder(series, grid, vectors_path, length, seed)
    return GridIndex.new(spark, index_path, encoder, threshold, rows_per_zone).append(
        series
    )


def append_to_index(
    spark: SparkSession,
    series_path: str,
    index_path: str,
    *,
    sketch_size: int | None = None,
    grid_dim: int | None = None,
    cell_width: float | None = None,
) -> GridIndex:
    """Append a dataset to an index using its saved vectors. Parameters that differ from the saved ones are rejected."""
    index = GridIndex.open(
        spark,
        index_path,
        sketch_size=sketch_size,
        grid_dim=grid_dim,
        cell_width=cell_width,
    )
    return index.append(LOCATED_SERIES.read(spark, series_path))


def store_sketches(
    spark: SparkSession,
    series_path: str,
    sketches_path: str,
    *,
    sketch_size: int = Grid.sketch_size,
    vectors_path: str | None = None,
    length: int | None = None,
    seed: int = DEFAULT_SEED,
) -> Store:
    """Compute and store each series' sketch, along with the projection vectors used."""
    series = LOCATED_SERIES.read(spark, series_path)
    encoder = load_or_create_encoder(
        series, Grid(sketch_size, grid_dim=1), vectors_path, length, seed
    )
    sketches = validation.filter_valid(
        encoder.screen(series, "series_id", keep=("content_key", "sketch"))
    )
    tables = {"sketches": sketches, "vectors": encoder.to_table(spark)}
    return publish(spark, sketches_path, tables, grid=asdict(encoder.grid))


def index_sketches(
    spark: SparkSession,
    sketches_path: str,
    index_path: str,
    *,
    grid_dim: int = Grid.grid_dim,
    cell_width: float = Grid.cell_width,
) -> GridIndex:
    """Build an index from stored sketches, without reading the series again."""
    store = Store.open(spark, sketches_path)
    saved_encoder = load_encoder(store)
    encoder = replace(
        saved_encoder,
        grid=replace(saved_encoder.grid, grid_dim=grid_dim, cell_width=cell_width),
    )
    return _build_index_from_sketches(store.read("sketches"), index_path, encoder)


def tune_index(
    spark: SparkSession,
    series_path: str,
    query_path: str,
    index_path: str,
    *,
    recall: float = 0.9,
    k: int = DEFAULT_K,
    length: int | None = None,
    seed: int = DEFAULT_SEED,
) -> GridIndex:
    """Build the lowest-cost index that reaches the target ``recall`` at ``k`` on a set of representative queries.

    If no configuration reaches the target, the one with the highest recall is used. The index saves the
    chosen threshold as its default and records every evaluated configuration in its ``settings`` table.
    """
    raw_series = LOCATED_SERIES.read(spark, series_path)
    raw_queries = QUERIES.read(spark, query_path)
    full_encoder = load_or_create_encoder(
        raw_series, Grid(max(TUNED_SKETCH_SIZES)), None, length, seed
    )
    screened_df = materialize(
        full_encoder.screen(
            raw_series, "series_id", keep=("points", "content_key", "sketch")
        )
    )
    series = validation.filter_valid(screened_df)
    queries = validation.filter_valid(
        full_encoder.screen(raw_queries, "query_id", keep=("points", "sketch"))
    )
    grids = [
        Grid(size, dim, width, full_encoder.grid.length)
        for size in TUNED_SKETCH_SIZES
        for dim in TUNED_GRID_DIMS
        for width in TUNED_CELL_WIDTHS
    ]
    scores = materialize(
        tuning.rate_parameters(
            queries, series, grids, TUNED_THRESHOLD_PERCENTS, recall, k
        )
    )

    param_cols = ["sketch_size", "grid_dim", "cell_width", "threshold_pct"]
    best = scores.orderBy(
        F.asc_nulls_last("cost"), F.desc("recall"), *param_cols
    ).first()
    if (best.recall or 0) < recall:
        log.warning(
            "no setting reaches a recall of %s; the best has %s", recall, best.recall
        )
    is_chosen = F.array(*param_cols) == F.lit(
        [float(best[name]) for name in param_cols]
    )
    grid = Grid(
        best.sketch_size, best.grid_dim, best.cell_width, full_encoder.grid.length
    )
    return _build_index_from_sketches(
        series.withColumn("sketch", F.slice("sketch", 1, grid.sketch_size)),
        index_path,
        Encoder(full_encoder.vectors[: grid.sketch_size], grid),
        TableWrite("settings", scores.withColumn("chosen", is_chosen)),
        TableWrite(
            "quarantine",
            validation.get_rejected_rows(raw_series, screened_df, "series_id"),
        ),
        threshold=best.threshold_pct / 100,
    )


def load_or_create_encoder(
    series: DataFrame,
    grid: Grid,
    vectors_path: str | None,
    length: int | None = None,
    seed: int = DEFAULT_SEED,
) -> Encoder:
    """Load an encoder from ``vectors_path``, or create a random one for ``length`` (default: the most common length)."""
    spark = series.sparkSession
    if vectors_path:
        return Encoder.from_table(
            VECTORS.read(spark, vectors_path),
            grid.sketch_size,
            grid.grid_dim,
            grid.cell_width,
        )
    return Encoder.draw(
        spark,
        replace(
            grid, length=length or profiles.get_standard_length(series) or SERIES_LENGTH
        ),
        seed,
    )


def _build_index_from_sketches(
    sketches: DataFrame,
    path: str,
    encoder: Encoder,
    *writes: TableWrite,
    threshold: float = DEFAULT_THRESHOLD,
) -> GridIndex:
    index = GridIndex.new(sketches.sparkSession, path, encoder, threshold)
    return index.add(
        sketches.withColumn("signature", encoder.grid.signature()),
        sketches.count(),
        *writes,
    )
