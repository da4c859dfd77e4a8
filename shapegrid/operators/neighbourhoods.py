"""Nearest-neighbour analysis by exact distance: k-NN graphs, outliers and novelty. Inputs must be valid series."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.operators.exact_search import ExactSearch, as_queries
from shapegrid.operators.recall_search import DEFAULT_RECALL, RecallSearch
from shapegrid.runtime import materialize

SUSPECTS_PER_OUTLIER = 10


def build_knn_graph(
    series: DataFrame, k: int = 5, recall: float = DEFAULT_RECALL
) -> DataFrame:
    """Build a k-NN graph in which a ``recall`` fraction of edges point to true nearest neighbours; 1 is exact."""
    series = materialize(series.select("series_id", "points"))
    matches = (
        RecallSearch(series, others_only=True).neighbours_to_recall(k, recall).matches
    )
    return matches.toDF("series_id", "neighbour_id", "distance", "rank")


def find_outliers(series: DataFrame, count: int = 100) -> DataFrame:
    """Return the ``count`` series with the largest nearest-neighbour distance.

    Searching each series' own region gives an upper bound on its distance. The series with the highest bounds
    are resolved exactly first. Of the rest, only those whose bound could still reach the top ``count`` are
    searched, and each search stops early once a neighbour is close enough to rule the series out.
    """
    series = materialize(series.select("series_id", "points"))
    search = ExactSearch(series, others_only=True)
    bounded = search.search_own_homes(1)[1]
    top_candidates = bounded.orderBy(F.desc("radius"), "query_id").limit(
        SUSPECTS_PER_OUTLIER * count
    )
    initial_outliers = materialize(
        _rank_outliers(search.nearest_within(top_candidates, 1), count)
    )

    remaining = bounded.join(
        F.broadcast(top_candidates.select("query_id")), "query_id", "left_anti"
    )
    if cutoff := initial_outliers.where(F.col("rank") == count).first():
        wins_tie = (F.col("radius") == cutoff.distance) & (
            F.col("query_id") < cutoff.query_id
        )
        remaining = remaining.where((F.col("radius") > cutoff.distance) | wins_tie)
    nearest = search.nearest_within(
        remaining, 1, near_enough=cutoff.distance if cutoff else 0.0
    )
    ranked = _rank_outliers(initial_outliers.unionByName(nearest), count)
    return ranked.toDF("series_id", "nearest_id", "distance", "rank")


def _rank_outliers(nearest: DataFrame, count: int) -> DataFrame:
    entry = F.struct(
        (-F.col("distance")).alias("closeness"), "query_id", "series_id", "distance"
    )
    top_entries = (
        nearest.orderBy(F.desc("distance"), "query_id")
        .limit(count)
        .agg(F.collect_list(entry).alias("entries"))
    )
    return top_entries.select(F.posexplode(F.sort_array("entries"))).select(
        "col.query_id",
        "col.series_id",
        "col.distance",
        (F.col("pos") + 1).alias("rank"),
    )


def find_novel_series(
    incoming: DataFrame, series: DataFrame, radius: float = 2.0
) -> DataFrame:
    """Return the incoming series that have no stored series within ``radius``."""
    incoming = materialize(incoming)
    matches = ExactSearch(series).nearest_within(
        as_queries(incoming).withColumn("radius", F.lit(radius)), 1
    )
    return incoming.join(
        matches.select(F.col("query_id").alias("series_id")), "series_id", "left_anti"
    )


def nearest_distance_quantiles(
    series: DataFrame, percents: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Compute percentiles of the nearest-neighbour distance, with a rank error of at most 0.01%.

    Searching each series' own region gives an upper bound on its distance, and therefore on the highest
    percentile. The search radius is capped at that bound, which avoids a full scan for isolated series.
    """
    series = materialize(series.select("series_id", "points"))
    search = ExactSearch(series, others_only=True)
    _, bounded = search.search_own_homes(1)
    max_radius = bounded.agg(
        F.percentile_approx("radius", min(max(percents) + 1, 100) / 100)
    ).first()[0]
    closer_matches = search.search_elsewhere(
        bounded.withColumn("radius", F.least("radius", F.lit(max_radius))), 1
    )
    distances = closer_matches.select("query_id", "distance").unionAll(
        bounded.select("query_id", "radius")
    )
    nearest = distances.groupBy("query_id").agg(F.min("distance").alias("distance"))
    quantiles = nearest.agg(
        F.percentile_approx("distance", [percent / 100 for percent in percents]).alias(
            "at"
        )
    )
    exploded = quantiles.select(F.posexplode("at").alias("pos", "distance")).where(
        F.col("distance") < math.inf
    )
    return exploded.select(F.get(F.lit(list(percents)), "pos").alias("pct"), "distance")
