"""Classify and forecast series based on similar series."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.arrays import matrix_udf
from shapegrid.functions.points import (
    SERIES_LENGTH,
    euclidean_distance,
    is_constant,
    with_moments,
)
from shapegrid.functions.shapes import znormalize
from shapegrid.operators.averages import mean_arrays
from shapegrid.operators.exact_search import ExactSearch
from shapegrid.operators.joins import join_dimension
from shapegrid.operators.sketching import DEFAULT_SEED
from shapegrid.runtime import materialize, materialize_all

FOREST_TREES = 32
FOREST_DEPTH = 9
FEATURE_DECIMALS = 9


def get_unambiguous_labels(labels: DataFrame) -> DataFrame:
    """Return ``(series_id, shape_class)`` for the series labelled with exactly one class."""
    return (
        labels.groupBy("series_id")
        .agg(
            F.min("shape_class").alias("shape_class"),
            F.max("shape_class").alias("last"),
        )
        .where(F.col("shape_class") == F.col("last"))
        .drop("last")
    )


def classify_by_neighbours(
    queries: DataFrame, series: DataFrame, labels: DataFrame, k: int = 5
) -> DataFrame:
    """Classify each query by majority vote of its ``k`` nearest labelled series, breaking ties by distance."""
    labelled = series.join(labels, "series_id", "left_semi")
    neighbours = join_dimension(
        materialize(ExactSearch(labelled).nearest(queries, k)), labels, "series_id"
    )
    return (
        neighbours.groupBy("query_id", "shape_class")
        .agg(
            F.count("*").alias("support"),
            F.min("rank").alias("rank"),
            F.min("distance").alias("distance"),
        )
        .groupBy("query_id")
        .agg(
            F.min_by("shape_class", F.struct(-F.col("support"), "rank")).alias(
                "predicted"
            ),
            F.max("support").cast("int").alias("support"),
            F.min("distance").alias("nearest_distance"),
        )
    )


def shape_traits(points: np.ndarray) -> np.ndarray:
    """Compute shape features for each series: roughness, spikes, periodicity, trend, level shift and segment means."""
    z = znormalize(points)
    length = z.shape[1]
    features = []
    for lag in 2 ** np.arange((length - 1).bit_length()):
        sq_diffs = (z[:, lag:] - z[:, :-lag]) ** 2 + 1e-12
        features += [
            sq_diffs.mean(axis=1),
            sq_diffs.max(axis=1) / sq_diffs.mean(axis=1),
            np.median(sq_diffs, axis=1),
        ]
    power = np.abs(np.fft.rfft(z)) ** 2 / length**2
    prefix_lengths = np.arange(1, length)
    level_shift = (
        z.cumsum(axis=1)[:, :-1] ** 2 / (prefix_lengths * (length - prefix_lengths))
    ).max(axis=1)
    trend = np.abs(z @ np.linspace(-1, 1, length)) / length
    features += [power.argmax(axis=1), *np.sort(power)[:, -3:].T, level_shift, trend]
    features += [
        *np.quantile(
            np.abs(z - np.median(z, axis=1, keepdims=True)),
            [0.25, 0.5, 0.75, 0.9, 1],
            axis=1,
        )
    ]
    features += [
        segment.mean(axis=1) for segment in np.array_split(z, min(8, length), axis=1)
    ]
    return np.column_stack(features).round(FEATURE_DECIMALS)


def extract_features(series: DataFrame) -> DataFrame:
    """Return the id of each valid series with the ``features`` vector used by the shape model."""
    features = matrix_udf(shape_traits, "array<double>")("points")
    return series.select("series_id", array_to_vector(features).alias("features"))


def fit_shape_model(examples: DataFrame, seed: int = DEFAULT_SEED) -> PipelineModel:
    """Fit a random forest on ``(features, shape_class)``. The model adds a ``predicted`` column."""
    label_indexer = StringIndexer(inputCol="shape_class", outputCol="label").fit(
        examples
    )
    forest = RandomForestClassifier(
        numTrees=FOREST_TREES, maxDepth=FOREST_DEPTH, seed=seed
    )
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted",
        labels=label_indexer.labelsArray[0],
    )
    return Pipeline(stages=[forest, label_decoder]).fit(
        label_indexer.transform(examples)
    )


def forecast_by_analogs(
    queries: DataFrame,
    series: DataFrame,
    horizon: int = 32,
    k: int = 10,
    length: int = SERIES_LENGTH,
) -> DataFrame:
    """Forecast each query's last ``horizon`` points from the ``k`` series with the most similar prefixes.

    Each analog's suffix is standardised by its prefix's mean and standard deviation. The suffixes are then
    averaged and rescaled to the query's prefix. ``rmse`` compares the ``forecast`` with the actual points.
    """

    def split_at_horizon(df: DataFrame, key: str) -> DataFrame:
        prefix = F.slice("points", 1, length - horizon)
        suffix = F.slice("points", -horizon, horizon)
        return df.select(key, prefix.alias("points"), suffix.alias("ending")).where(
            ~is_constant()
        )

    def standardize(mean: Column, stddev: Column) -> Column:
        return F.transform("ending", lambda point: (point - mean) / stddev)

    def rescale(mean: Column, stddev: Column) -> Column:
        return F.transform("mean", lambda point: point * stddev + mean)

    queries, series = materialize_all(
        split_at_horizon(queries, "query_id"), split_at_horizon(series, "series_id")
    )
    analogs = join_dimension(
        materialize(ExactSearch(series).nearest(queries, k)), series, "series_id"
    )
    suffixes = analogs.withColumns(
        {"weight": F.lit(1), "total": with_moments(F.col("points"), standardize)}
    )
    rmse = euclidean_distance(F.col("forecast"), F.col("ending")) / horizon**0.5
    return (
        queries.join(mean_arrays(suffixes, "query_id"), "query_id")
        .withColumn("forecast", with_moments(F.col("points"), rescale))
        .select("query_id", "forecast", F.round(rmse, 9).alias("rmse"))
    )
