"""Summarising a collection with representative series, k-means centroids or principal components.

Inputs must be valid series. Only small results are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shapegrid.functions.arrays import (
    arrow_schema,
    create_local_df,
    matrix_udf,
    to_batch,
    to_numpy,
)
from shapegrid.functions.blocks import Block, PairwiseDistances
from shapegrid.functions.seeding import init_centroids
from shapegrid.functions.shapes import squared_norms, znormalize
from shapegrid.operators.averages import PARTIAL_SCHEMA, mean_arrays, mean_shapes
from shapegrid.operators.partitioning import sample_by_hash
from shapegrid.operators.sketching import DEFAULT_SEED
from shapegrid.runtime import materialize

SAMPLES_PER_CENTROID = 64
MAX_OUTLIER_FRACTION = 0.02
MIN_TOTAL_VARIANCE = 1e-18


def nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the index (``number``) and ``distance`` of the centroid nearest to each z-normalised series.

    Ties go to the lowest index.
    """

    def find_nearest(points: np.ndarray) -> pa.Array:
        distances = PairwiseDistances(
            Block({"points": points}), Block({"points": centroids}, np.asarray)
        )
        _, indices, distance = distances.nearest(
            1, np.arange(len(centroids)), np.ones(distances.squared.shape, bool)
        )
        return pa.StructArray.from_arrays([indices, distance], ["number", "distance"])

    return matrix_udf(find_nearest, "struct<number: int, distance: double>")("points")


def select_representatives(series: DataFrame, count: int = 16) -> DataFrame:
    """Select up to ``count`` representative series by farthest-first traversal, starting from the lowest id.

    ``gap`` is the distance to the nearest previously selected representative, and ``members`` is the number of
    series for which this representative is the nearest.
    """
    series = materialize(series.select("series_id", "points"))
    selected, centroids = [], []
    candidate = (
        series.withColumn("gap", F.lit(None).cast("double"))
        .orderBy("series_id")
        .first()
    )
    while candidate and candidate.gap != 0:
        selected.append(candidate)
        centroids.append(znormalize(np.array([candidate.points]))[0])
        candidate = (
            _find_farthest_series(series, np.array(centroids))
            if len(selected) < count
            else None
        )

    selected_df = create_local_df(
        series.sparkSession,
        "pick_no int, series_id bigint, gap double",
        [(number, row.series_id, row.gap) for number, row in enumerate(selected, 1)],
    )
    pick_no = (nearest_centroid(np.array(centroids))["number"] + 1).alias("pick_no")
    return selected_df.join(
        series.groupBy(pick_no).agg(F.count("*").alias("members")), "pick_no"
    )


def fit_kmeans(
    series: DataFrame, num_clusters: int = 16, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Run k-means on the z-normalised series and return the assignments and the centroids.

    The assignments hold each series' ``cluster_no`` and ``distance``. Centroids are initialised from a sample.
    Full passes over the data then update them and reseed empty clusters, until at most ``MAX_OUTLIER_FRACTION``
    of the series are nearer to another cluster's mean.
    """
    spark = series.sparkSession
    series = materialize(series.select("series_id", "points"))
    centroids = means = np.empty((0, 0))
    if row_count := series.count():
        centroids, means = _refine_centroids(
            series, _init_centroids(series, row_count, num_clusters, seed), num_clusters
        )

    def distance_to_mean(points: np.ndarray, cluster_no: np.ndarray) -> np.ndarray:
        return np.sqrt(
            squared_norms(znormalize(points) - means[cluster_no.astype(int)])
        )

    assignments = series.withColumn(
        "cluster_no", nearest_centroid(centroids)["number"]
    ).select(
        "series_id",
        "cluster_no",
        matrix_udf(distance_to_mean, "double")("points", "cluster_no").alias(
            "distance"
        ),
    )
    return assignments, create_local_df(
        spark, "cluster_no int, centre array<double>", list(enumerate(means))
    )


def _init_centroids(
    series: DataFrame, row_count: int, num_clusters: int, seed: int
) -> np.ndarray:
    """Fit centroids to a uniform sample, then refit to a sample weighted towards series far from those centroids."""

    def fit_sample(weight: Column) -> np.ndarray:
        weighted_df = series.withColumn(
            "chance", F.least(weight * num_clusters * SAMPLES_PER_CENTROID, F.lit(1.0))
        )
        sample = Block.of(
            sample_by_hash(weighted_df, ["series_id"], F.col("chance"))
            .toArrow()
            .sort_by("series_id")
        )
        return init_centroids(sample.vectors, 1 / sample["chance"], num_clusters, seed)

    series = series.withColumn(
        "cost", nearest_centroid(fit_sample(F.lit(1 / row_count)))["distance"] ** 2
    )
    return fit_sample(
        1 / row_count + F.col("cost") / (series.agg(F.sum("cost")).first()[0] or 1.0)
    )


def _refine_centroids(
    series: DataFrame, centroids: np.ndarray, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd iterations and return the centroids that define the final clusters, and those clusters' means."""
    while True:
        assignments = series.withColumn(
            "cluster_no", nearest_centroid(centroids)["number"]
        )
        clusters = (
            mean_shapes(assignments, "cluster_no").toArrow().sort_by("cluster_no")
        )
        centroids = centroids[to_numpy(clusters["cluster_no"])]
        means = to_numpy(clusters["mean"])
        if (
            len(means) < num_clusters
            and (farthest := _find_farthest_series(series, means)).gap > 0
        ):
            centroids = np.vstack([means, znormalize(np.array([farthest.points]))])
            continue
        is_reassigned = (
            nearest_centroid(centroids)["number"] != nearest_centroid(means)["number"]
        )
        if (
            series.agg(F.avg(is_reassigned.cast("int"))).first()[0]
            <= MAX_OUTLIER_FRACTION
        ):
            return centroids, means
        centroids = means


def _find_farthest_series(series: DataFrame, centroids: np.ndarray) -> Row:
    return (
        series.withColumn("gap", nearest_centroid(centroids)["distance"])
        .orderBy(F.desc("gap"), "series_id")
        .first()
    )


def compute_principal_components(
    series: DataFrame, num_components: int = 30
) -> DataFrame:
    """Compute the principal components of the z-normalised series.

    ``captured`` is a component's explained variance and ``captured_share`` is its explained variance ratio.
    """
    covariance = _compute_covariance(materialize(series.select("series_id", "points")))
    rows = []
    if (total_variance := covariance.trace()) > MIN_TOTAL_VARIANCE:
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        components = zip(
            range(num_components),
            np.maximum(eigenvalues[::-1], 0),
            eigenvectors.T[::-1],
            strict=False,
        )
        rows = [
            (i, round(var, 9), round(var / total_variance, 9), weights)
            for i, var, weights in components
        ]
    schema = "vector_no bigint, captured double, captured_share double, weights array<double>"
    return create_local_df(series.sparkSession, schema, rows)


def _compute_covariance(series: DataFrame) -> np.ndarray:
    """Compute the population covariance matrix of the z-normalised series, with one variable per position.

    The data is shifted by one of the series to avoid catastrophic cancellation.
    """
    if not (first_row := series.orderBy("series_id").first()):
        return np.empty((0, 0))
    origin = znormalize(np.array([first_row.points]))
    output_schema = arrow_schema(PARTIAL_SCHEMA)
    size = origin.size + 1

    def sum_products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for block in Block.each_of(batches):
            augmented = np.column_stack([block.vectors - origin, np.ones(len(block))])
            products += augmented.T @ augmented
        yield to_batch(
            [np.arange(size), np.full(size, round(products[-1, -1])), products],
            output_schema,
        )

    partials = series.select("points").mapInArrow(sum_products, PARTIAL_SCHEMA)
    moments = to_numpy(mean_arrays(partials).toArrow().sort_by("group")["mean"])
    return moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
