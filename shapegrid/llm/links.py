"""Tiled pairwise comparison that finds the links (similar pairs) in a Jaccard join.

Each member is assigned to all of its candidate ``groups``, and a pair is counted only in the first group that
contains both. Groups are partitioned into bounded-size blocks, and each pair of blocks in a group is a tile.
A tile emits only link counts and one star graph per local connected component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.arrays import arrow_schema, to_batch
from shapegrid.functions.blocks import nonzero_indices
from shapegrid.functions.graphs import merge_component_labels
from shapegrid.llm.prefixes import DocumentBlock, find_similar_pairs
from shapegrid.operators.components import connected_components
from shapegrid.operators.joins import join_dimension
from shapegrid.runtime import materialize, materialize_as_table

MEMBERS_PER_BLOCK = 512
TOKENS_PER_BLOCK = 100_000

STARS_SCHEMA = "doc_id bigint, leader bigint, n_links bigint"


def count_all_links(members: DataFrame, percent: int) -> DataFrame:
    """Return ``(doc_id, component_id, n_links)`` for linked members. A cluster of size n takes O(n^2) comparisons."""
    blocks = _split_into_blocks(members, F.lit(None))
    return _merge_star_components(_stars(blocks, _build_block_pairs(blocks), percent))


def find_components(members: DataFrame, percent: int) -> DataFrame:
    """Return the same components as ``count_all_links`` without the counts, in linear time for a dense cluster.

    The first pass compares the members of a large group with its first block only. Members that end up in a large
    component are then placed in separate blocks in every group, so that comparisons among them can be skipped.
    """
    blocks = _split_into_blocks(members, F.lit(None))
    large_group_blocks = blocks.where(F.col("parts") > 2)
    if large_group_blocks.isEmpty():
        return _merge_star_components(
            _stars(blocks, _build_block_pairs(blocks), percent)
        ).drop("n_links")
    first_pass_tiles = large_group_blocks.where(F.col("block.part") > 0).select(
        "block", _block_key("block.group", F.lit(0)).alias("other")
    )
    first_pass_stars = _stars(large_group_blocks, first_pass_tiles, percent)

    components = materialize(_merge_star_components(first_pass_stars).drop("n_links"))
    large_components = (
        components.groupBy("component_id")
        .count()
        .where(F.col("count") > MEMBERS_PER_BLOCK)
        .drop("count")
    )
    labeled_members = members.join(
        join_dimension(components, large_components, "component_id"), "doc_id", "left"
    )
    blocks = _split_into_blocks(labeled_members, F.col("component_id"))
    return _merge_star_components(
        first_pass_stars.unionAll(_stars(blocks, _build_block_pairs(blocks), percent))
    ).drop("n_links")


def _block_key(group: str, part: Column) -> Column:
    return F.struct(F.col(group).alias("group"), part.cast("int").alias("part"))


def _split_into_blocks(members: DataFrame, component_id: Column) -> DataFrame:
    """Partition each group by known component, then by hash to limit block size. Return ``(block, parts, members)``."""
    component_columns = component_id.isNotNull().alias("is_connected"), F.coalesce(
        component_id, F.lit(0)
    ).alias("component_id")
    memberships = members.select(
        "*", F.posexplode("groups").alias("place", "name")
    ).withColumns(
        {
            "group": F.struct("name", *component_columns),
            "earlier_groups": F.slice("groups", 1, F.col("place")),
        }
    )
    blocks_needed = F.greatest(
        F.count("*") / MEMBERS_PER_BLOCK, F.sum(F.size("tokens")) / TOKENS_PER_BLOCK
    )
    with_part_counts = join_dimension(
        memberships,
        memberships.groupBy("group").agg(F.ceil(blocks_needed).alias("parts")),
        "group",
    )
    by_block = with_part_counts.groupBy(
        _block_key("group", F.pmod(F.xxhash64("doc_id"), F.col("parts"))).alias(
            "block"
        ),
        "parts",
    )
    member = F.struct(
        "doc_id",
        "n_shingles",
        "copies",
        "prefix",
        "tokens",
        "weights",
        "earlier_groups",
    )
    return materialize_as_table(by_block.agg(F.collect_list(member).alias("members")))


def _build_block_pairs(blocks: DataFrame) -> DataFrame:
    """Return ``(block, other)`` for each pair of distinct blocks in a group, skipping pairs in one known component."""
    subgroups = blocks.select("block.group.name", "block.group", "parts").distinct()
    subgroup_pairs = subgroups.join(
        subgroups.toDF("name", "other", "other_parts"), "name"
    )
    needs_self_join = (
        (F.col("group") == F.col("other"))
        & (F.col("parts") > 1)
        & ~F.col("group.is_connected")
    )
    pairs_to_compare = subgroup_pairs.where(
        (F.col("group") < F.col("other")) | needs_self_join
    )

    def explode_parts(count_column: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))

    left_parts = pairs_to_compare.withColumn(
        "part", explode_parts("parts")
    ).repartition("group", "part")
    tiles = left_parts.withColumn("other_part", explode_parts("other_parts")).select(
        _block_key("group", F.col("part")).alias("block"),
        _block_key("other", F.col("other_part")).alias("other"),
    )
    return materialize(tiles.where(F.col("block") < F.col("other")))


def _stars(blocks: DataFrame, tiles: DataFrame, percent: int) -> DataFrame:
    """Return each linked member's lowest reachable id (``leader``) and link count, per tile and within each block."""
    schema = arrow_schema(STARS_SCHEMA)

    def verify_tile(
        left: DocumentBlock, right: DocumentBlock
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        adjacency = find_similar_pairs(left, right, percent)
        doc_ids, node_indices = np.unique(
            np.append(left.doc_ids, right.doc_ids), return_inverse=True
        )
        left_indices, right_indices = np.split(node_indices, [len(left.doc_ids)])
        link_counts = np.zeros(len(doc_ids), np.int64)
        link_counts[left_indices], link_counts[right_indices] = (
            adjacency @ right.copies,
            left.copies @ adjacency,
        )
        rows, cols = nonzero_indices(adjacency)
        leaders = doc_ids[
            merge_component_labels(
                np.arange(len(doc_ids)), left_indices[rows], right_indices[cols]
            )
        ]
        return (
            doc_ids[link_counts > 0],
            leaders[link_counts > 0],
            link_counts[link_counts > 0],
        )

    def verify_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            blocks_per_tile = (
                [DocumentBlock(side.values) for side in tile] for tile in batch["sides"]
            )
            results = [
                verify_tile(tile_blocks[0], tile_blocks[-1])
                for tile_blocks in blocks_per_tile
            ]
            yield to_batch(
                [np.concatenate(column) for column in zip(*results, strict=True)],
                schema,
            )

    tile_key = F.struct("block", "other")
    block_key = F.explode(F.array("block", "other"))
    tile_block_keys = tiles.select(
        tile_key.alias("tile"),
        F.xxhash64(tile_key).alias("tile_hash"),
        block_key.alias("block"),
    )
    tile_members = join_dimension(
        tile_block_keys, blocks.select("block", "members"), "block"
    )
    cross_block_tiles = (
        tile_members.groupBy("tile")
        .agg(F.collect_list("members").alias("sides"))
        .select("sides")
    )
    has_pairs = (F.size("members") > 1) & ~F.col("block.group.is_connected")
    single_block_tiles = blocks.where(has_pairs).select(
        F.array("members").alias("sides")
    )
    return materialize(
        cross_block_tiles.unionAll(single_block_tiles).mapInArrow(
            verify_tiles, STARS_SCHEMA
        )
    )


def _merge_star_components(stars: DataFrame) -> DataFrame:
    """Merge stars that share a member into connected components, returning ``(doc_id, component_id, n_links)``."""
    members = stars.groupBy("doc_id").agg(
        F.min("leader").alias("node"), F.sum("n_links").alias("n_links")
    )
    members = materialize(members)
    leader_edges = stars.join(members, "doc_id").where(F.col("leader") != F.col("node"))
    components = materialize(
        connected_components(
            leader_edges.select(F.col("node").alias("a"), F.col("leader").alias("b"))
        )
    )
    min_ids = components.groupBy("component").agg(F.min("node").alias("lowest"))
    labeled_members = join_dimension(
        members, join_dimension(components, min_ids, "component"), "node", "left"
    )
    return labeled_members.select(
        "doc_id", F.coalesce("lowest", "node").alias("component_id"), "n_links"
    )
