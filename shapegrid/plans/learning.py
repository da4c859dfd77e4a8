"""Jobs that train models on a collection and save the results."""

from __future__ import annotations

import logging
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shapegrid.functions.grid import Grid
from shapegrid.functions.points import SERIES_LENGTH
from shapegrid.operators import prediction, prototypes
from shapegrid.operators.sketching import DEFAULT_SEED
from shapegrid.operators.validation import usable
from shapegrid.runtime import materialize
from shapegrid.sources.store import Store, publish
from shapegrid.sources.tables import LABELS, SERIES

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5


def learn_centroids(
    spark: SparkSession,
    series_path: str,
    output_path: str,
    *,
    count: int = 16,
    length: int = SERIES_LENGTH,
    seed: int = DEFAULT_SEED,
) -> Store:
    """Cluster series with k-means, and save the cluster ``centres`` and per-series ``assignments``."""
    series = usable(SERIES.read(spark, series_path), length=length)
    assignments, centroids = prototypes.fit_kmeans(series, count, seed)
    return publish(
        spark, output_path, {"centres": centroids, "assignments": assignments}
    )


def learn_vectors(
    spark: SparkSession,
    series_path: str,
    output_path: str,
    *,
    count: int = Grid.sketch_size,
    length: int = SERIES_LENGTH,
) -> Store:
    """Compute a collection's top principal components as unit vectors. The output can be used as a ``vectors_path``."""
    series = usable(SERIES.read(spark, series_path), length=length)
    return publish(
        spark,
        output_path,
        {"vectors": prototypes.compute_principal_components(series, count)},
    )


def train_classifier(
    spark: SparkSession,
    series_path: str,
    labels_path: str,
    output_path: str,
    *,
    length: int = SERIES_LENGTH,
    seed: int = DEFAULT_SEED,
) -> Store:
    """Train a shape classifier on the labelled series, save it, and classify every series with the saved model.

    Labelled series whose id is divisible by five form the holdout set used to measure accuracy.
    """
    series = prediction.extract_features(
        usable(SERIES.read(spark, series_path), length=length)
    )
    is_holdout = F.col("series_id") % HOLDOUT_MODULUS == 0
    split = (
        F.when(F.col("shape_class").isNull(), "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train")
    )
    labels = prediction.get_unambiguous_labels(LABELS.read(spark, labels_path))
    series = materialize(
        series.join(labels, "series_id", "left").withColumn("split_name", split)
    )

    train_df = series.where(F.col("split_name") == "train")
    model_folder = None
    if not train_df.isEmpty():
        model_folder = f"model/{uuid.uuid4().hex}"
        prediction.fit_shape_model(train_df, seed).save(f"{output_path}/{model_folder}")
    predictions = materialize(_predict(series, output_path, model_folder))

    is_correct = F.col("predicted").eqNullSafe(F.col("shape_class")).cast("int")
    accuracy = (
        predictions.where(F.col("split_name") == "test")
        .agg(F.avg(is_correct))
        .first()[0]
    )
    log.info("accuracy on the held-out series: %s", accuracy)
    return publish(
        spark,
        output_path,
        {"predictions": predictions},
        model=model_folder,
        length=length,
        accuracy=accuracy,
    )


def classify_series(
    spark: SparkSession, classifier_path: str, series_path: str, output_path: str
) -> Store:
    """Classify a collection with a previously trained shape classifier."""
    properties = Store.open(spark, classifier_path).properties
    if "model" not in properties:
        raise FileNotFoundError(f"{classifier_path} holds no trained classifier")
    series = usable(SERIES.read(spark, series_path), length=properties["length"])
    predictions = _predict(
        prediction.extract_features(series), classifier_path, properties["model"]
    )
    return publish(spark, output_path, {"predictions": predictions})


def _predict(series: DataFrame, path: str, model_folder: str | None) -> DataFrame:
    if model_folder is None:
        return series.drop("features").withColumn(
            "predicted", F.lit(None).cast("string")
        )
    predictions = PipelineModel.load(f"{path}/{model_folder}").transform(series)
    return predictions.select(*series.drop("features").columns, "predicted")
