"""Classification and forecasting queries based on series similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shapegrid.operators import families, prediction
from shapegrid.plans import learning
from shapegrid.queries import sql
from shapegrid.queries.inputs import Inputs
from shapegrid.sources.tables import LABELS, SERIES


def label_spreading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate manually assigned labels to unlabelled series through the similarity graph."""
    data = Inputs(spark, data_dir)
    return families.propagate_labels(
        data.members(), prediction.get_unambiguous_labels(data.load(LABELS)), data.grid
    )


def shape_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the manually labelled series and predict the class of every series."""
    data = Inputs(spark, data_dir)
    model_store = learning.train_classifier(
        spark, data.path(SERIES), data.path(LABELS), data.scratch("classifier")
    )
    return model_store.read("predictions").select(
        "series_id", "split_name", "predicted"
    )


KNN_CLASSIFICATION_SQL = f"""
WITH labelled AS (SELECT * FROM {sql.ALL_DISTANCES} JOIN {sql.LABELS} USING (series_id))
SELECT query_id, shape_class AS predicted, count(*)::INT AS support,
       min(min(distance)) OVER (PARTITION BY query_id) AS nearest_distance
FROM {sql.ranked("labelled", "5")} GROUP BY query_id, shape_class
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY count(*) DESC, min(rank)) = 1
"""


def knn_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each query by majority vote of its five nearest labelled series."""
    data = Inputs(spark, data_dir)
    labels_df = prediction.get_unambiguous_labels(data.load(LABELS))
    return prediction.classify_by_neighbours(
        data.usable_queries(), data.usable_series(), labels_df
    )


def _normalize_by_head(series_sql: str) -> str:
    non_constant_sql = f"""(
        SELECT * EXCLUDE (z, mean, deviation) FROM {series_sql} WHERE list_min(points[:224]) < list_max(points[:224])
    )"""
    return f"(SELECT * REPLACE (z[:224] AS z), z[225:] AS ending FROM {sql.with_znormalized(non_constant_sql, 'points[:224]')})"


ANALOG_FORECAST_SQL = f"""
WITH q AS {_normalize_by_head(sql.QUERY_SHAPES)}, s AS {_normalize_by_head(sql.SERIES_SHAPES)},
pairs AS (SELECT query_id, series_id, {sql.DISTANCE} AS distance FROM q, s),
steps AS (
    SELECT query_id, i, avg(s.ending[i]) * min(q.deviation) + min(q.mean) AS guess, min(q.points[224 + i]) AS truth
    FROM {sql.ranked("pairs")} JOIN q USING (query_id) JOIN s USING (series_id), range(1, 33) t(i) GROUP BY ALL
)
SELECT query_id, list(guess ORDER BY i) AS forecast, round(sqrt(avg((guess - truth) ^ 2)), 9) AS rmse
FROM steps GROUP BY query_id
"""


def analog_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each query's final points from stored series with a similar prefix, and report the RMSE."""
    data = Inputs(spark, data_dir)
    return prediction.forecast_by_analogs(data.usable_queries(), data.usable_series())
