"""Operations on the similarity graph, where an edge joins two series that meet the grid vote threshold.

Series with the same signature have the same edges, so the work is done once per distinct signature. Only
``find_similar_pairs`` enumerates individual edges, because they are its output.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.grid import DEFAULT_THRESHOLD, Grid
from shapegrid.operators.candidates import MatchConstraints
from shapegrid.operators.components import connected_components
from shapegrid.operators.exact_search import as_queries
from shapegrid.operators.grid_search import GridSearch
from shapegrid.operators.joins import join_dimension
from shapegrid.operators.sketching import Encoder
from shapegrid.operators.votes import distinct_signatures, vote_join, vote_links
from shapegrid.runtime import materialize, materialize_as_table

ITERATIONS_PER_TABLE_WRITE = 16


def find_similar_pairs(
    series: DataFrame, encoder: Encoder, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return every similar pair ``series_a < series_b`` in a collection, with its ``votes`` and ``distance``.

    Pairs are matched on signatures. The collection is then read again to fetch the points of the matched series.
    """
    members = encoder.members(series).where(F.col("series_id").isNotNull())
    encoded = materialize(members.select("series_id", "content_key", "signature"))
    search = GridSearch(encoded, series, encoder.grid)
    pairs = search.all_candidates(
        as_queries(encoded), threshold, MatchConstraints(one_way=True)
    )
    id_columns = "query_id", "series_id"
    return pairs.select(
        F.least(*id_columns).alias("series_a"),
        F.greatest(*id_columns).alias("series_b"),
        "votes",
        "distance",
    )


def find_connected_components(
    members: DataFrame, grid: Grid, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return each series with its connected component's lowest id (``family_id``) and size (``family_size``)."""
    if grid.min_votes(threshold) > grid.count:
        return members.selectExpr(
            "series_id", "series_id AS family_id", "1L AS family_size"
        )
    members = materialize(members.select("series_id", "signature"))
    nodes = materialize(
        members.groupBy("signature").agg(F.min("series_id").alias("series_id"))
    )
    components = connected_components(
        vote_links(nodes, grid, grid.min_votes(threshold))
    )
    signature_components = nodes.join(
        components, F.col("series_id") == F.col("node"), "left"
    ).select("signature", F.coalesce("component", "series_id").alias("component"))
    series_components = materialize(
        join_dimension(members, signature_components, "signature").drop("signature")
    )
    component_stats = series_components.groupBy("component").agg(
        F.min("series_id").alias("family_id"), F.count("*").alias("family_size")
    )
    return join_dimension(series_components, component_stats, "component").drop(
        "component"
    )


def compute_dataset_overlap(
    members: DataFrame, grid: Grid, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count edges (``links``) and the first dataset's matched series (``covered``) per ordered pair of datasets."""
    with_dataset = members.where(F.col("dataset").isNotNull())
    nodes = materialize(
        distinct_signatures(with_dataset, "series_id", "copies", "dataset")
    )
    other_nodes = nodes.withColumnsRenamed(
        {"dataset": "other_dataset", "copies": "other_copies"}
    )
    overlap = (
        vote_join(as_queries(nodes), other_nodes, grid, grid.min_votes(threshold))
        .where(F.col("dataset") != F.col("other_dataset"))
        .groupBy("query_id", "dataset", "copies", "other_dataset")
        .agg(F.sum("other_copies").alias("partners"))
        .groupBy("dataset", "other_dataset")
        .agg(
            F.sum(F.col("copies") * F.col("partners")).alias("links"),
            F.sum("copies").alias("covered"),
        )
    )
    dataset_sizes = nodes.groupBy("dataset").agg(F.sum("copies").alias("size"))
    return (
        overlap.join(dataset_sizes, "dataset")
        .withColumn("covered_share", F.col("covered") / F.col("size"))
        .drop("size")
    )


def propagate_labels(
    members: DataFrame,
    labels: DataFrame,
    grid: Grid,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Propagate ``(series_id, shape_class)`` labels breadth-first along the edges, one hop per iteration.

    A series takes the most common class among its labelled neighbours, with ties broken by class name.
    ``round_no`` is the iteration that labelled it, or 0 for a seed label. Those neighbours can only be series
    labelled in the previous iteration, so only that frontier votes. Each iteration writes only the newly labelled
    series; the unlabelled set is rewritten every ``ITERATIONS_PER_TABLE_WRITE`` iterations to keep query plans short.
    """
    series = materialize(
        members.select("series_id", "signature").join(labels, "series_id", "left")
    )
    is_labelled = F.col("shape_class").isNotNull()
    unlabelled = materialize(
        distinct_signatures(series.where(~is_labelled), "series_id", "copies")
    )
    frontier = distinct_signatures(
        series.where(is_labelled), "series_id", "voters", "shape_class"
    )
    empty_ids = unlabelled.select("series_id").limit(0)
    min_votes = grid.min_votes(threshold)
    assignments = []
    visited_ids = empty_ids
    for step in count(1):
        if step % ITERATIONS_PER_TABLE_WRITE == 0:
            unlabelled = materialize_as_table(
                unlabelled.join(visited_ids, "series_id", "left_anti")
            )
            visited_ids = empty_ids
        label_votes = vote_join(
            as_queries(frontier),
            unlabelled.join(visited_ids, "series_id", "left_anti"),
            grid,
            min_votes,
        )
        newly_labelled = materialize_as_table(
            unlabelled.join(_majority_vote(label_votes), "series_id")
        )
        visited_ids = visited_ids.unionAll(newly_labelled.select("series_id"))
        assignments.append(
            newly_labelled.select("signature", "taken", F.lit(step).alias("step"))
        )
        frontier = newly_labelled.withColumnsRenamed(
            {"copies": "voters", "taken": "shape_class"}
        )
        if frontier.isEmpty():
            break

    return join_dimension(
        series, reduce(DataFrame.unionByName, assignments), "signature", "left"
    ).select(
        "series_id",
        F.coalesce("shape_class", "taken").alias("shape_class"),
        F.when(is_labelled, 0).otherwise(F.col("step")).alias("round_no"),
    )


def _majority_vote(label_votes: DataFrame) -> DataFrame:
    return (
        label_votes.groupBy("series_id", "shape_class")
        .agg(F.sum("voters").alias("support"))
        .groupBy("series_id")
        .agg(
            F.min_by("shape_class", F.struct(-F.col("support"), "shape_class")).alias(
                "taken"
            )
        )
    )
