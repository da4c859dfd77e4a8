"""Distributed connected components for graphs of any size and topology."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.graphs import merge_component_labels
from shapegrid.functions.hashing import scramble
from shapegrid.operators.joins import join_dimension
from shapegrid.runtime import materialize_as_table

LINKS_PER_CONTRACTION = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in the edges ``(a, b)``, using one node's id per component.

    In each iteration, every task contracts its edges to one leader per local component. A node
    assigned to several leaders creates edges between them, and those edges form the next, smaller
    graph. Leaders are chosen in a new random order each time, so even a long chain converges in a
    logarithmic number of iterations.
    """
    levels = []
    for step in count():
        assignments = materialize_as_table(_contract_edges(edges, step))
        leaders = assignments.groupBy("node").agg(
            F.min("leader").alias("component"), F.max("leader").alias("last")
        )
        levels.append(leaders.drop("last"))
        if leaders.where(F.col("component") != F.col("last")).isEmpty():
            break
        conflicts = join_dimension(assignments, levels[-1], "node").where(
            F.col("leader") != F.col("component")
        )
        edges = conflicts.select(
            F.col("component").alias("a"), F.col("leader").alias("b")
        )

    components = levels.pop()
    for level in reversed(levels):
        merged = join_dimension(
            level, components.toDF("component", "merged"), "component", "left"
        )
        components = materialize_as_table(
            merged.select("node", F.coalesce("merged", "component").alias("component"))
        )
    return components


def _contract_edges(edges: DataFrame, step: int) -> DataFrame:
    """Contract sorted edges in bounded chunks, returning ``(node, leader)`` for each node in each chunk."""
    chunk_size = LINKS_PER_CONTRACTION

    def assign_leaders(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [batch[name].to_numpy() for name in ("a", "b") for batch in chunk]
        )
        _, first_indices, node_indices = np.unique(
            scramble(endpoints, np.array([step])),
            return_index=True,
            return_inverse=True,
        )
        nodes = endpoints[first_indices]
        labels = merge_component_labels(
            np.arange(len(nodes)), *np.split(node_indices, 2)
        )
        return pa.record_batch({"node": nodes, "leader": nodes[labels]})

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk: list[pa.RecordBatch] = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield assign_leaders(chunk)
                chunk = []
        if chunk:
            yield assign_leaders(chunk)

    sorted_edges = (
        edges.distinct().hint("rebalance", "a").sortWithinPartitions("a", "b")
    )
    return sorted_edges.mapInArrow(contract_partition, "node bigint, leader bigint")
