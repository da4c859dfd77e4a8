"""Subsequence search over sensor histories, with a window starting at every minute. Inputs are per-minute values."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.blocks import Block, PairwiseDistances, nonzero_indices
from shapegrid.functions.points import SERIES_LENGTH, is_finite
from shapegrid.functions.sliding import SlidingDistances, Windows
from shapegrid.operators.exact_search import (
    ExactSearch,
    can_broadcast_queries,
    broadcast_scan,
)
from shapegrid.operators.joins import broadcast_if_small
from shapegrid.operators.sensors import (
    from_epoch_minute,
    explode_sliding_windows,
    build_segments,
    iter_window_blocks,
)
from shapegrid.operators.tiles import tile
from shapegrid.operators.validation import usable
from shapegrid.runtime import materialize

WINDOWS_PER_STRETCH = 512
STRETCHES_PER_TILE = 16


def patterns_to_queries(patterns: DataFrame, length: int = SERIES_LENGTH) -> DataFrame:
    """Return the valid patterns that have a finite radius, as ``(query_id, points, radius)``."""
    valid_patterns = usable(patterns, "pattern_id", length).where(
        is_finite(F.col("radius"))
    )
    return valid_patterns.select(
        F.col("pattern_id").alias("query_id"), "points", "radius"
    )


def find_patterns(
    minutes: DataFrame, patterns: DataFrame, length: int = SERIES_LENGTH
) -> DataFrame:
    """For each pattern and sensor, count the windows within the radius (``hits``) and return the nearest one."""

    def match_windows(query_block: Block, windows: Block, mask: np.ndarray) -> tuple:
        distances = PairwiseDistances(query_block, windows)
        rows, cols = nonzero_indices(distances.within(query_block["radius"], mask))
        window_keys = windows["sensor_id"][cols], windows["start"][cols]
        return (
            query_block["query_id"][rows],
            *window_keys,
            distances.rounded(rows, cols),
        )

    def expand_segments(segment_block: Block) -> Iterator[Block]:
        return filter(len, iter_window_blocks(segment_block, length))

    queries = materialize(patterns_to_queries(patterns, length))
    segments = _build_overlapping_segments(minutes, length)
    schema = "pattern_id bigint, sensor_id bigint, start bigint, distance double"
    if can_broadcast_queries(queries):
        hits = broadcast_scan(
            queries, segments, match_windows, schema, unfold=expand_segments
        )
    else:
        windows = explode_sliding_windows(segments, length).withColumn(
            "start", F.col("start") + F.col("shift")
        )
        windows = windows.withColumn("series_id", F.xxhash64("sensor_id", "start"))
        hits = ExactSearch(windows, carry=("sensor_id", "start")).compare(
            queries, match_windows, schema
        )
    return hits.groupBy("pattern_id", "sensor_id").agg(
        from_epoch_minute(F.min(F.struct("distance", "start"))["start"]).alias(
            "window_start"
        ),
        F.min("distance").alias("distance"),
        F.count("*").alias("hits"),
    )


def compute_matrix_profile(
    minutes: DataFrame, length: int = SERIES_LENGTH
) -> DataFrame:
    """For each window, find the nearest non-overlapping window (``partner``) from the same sensor.

    Segments are shuffled instead of windows, and long histories are spread across many tiles. A history that fits
    in one tile gets its final result there, so only windows from long histories need a second shuffle to select
    the nearest neighbour.
    """

    def find_nearest_neighbours(
        query_block: Block, series_block: Block, mask: np.ndarray
    ) -> list[np.ndarray]:
        candidates = [(np.empty(0, np.int64),) * 3 + (np.empty(0),)]
        targets = list(iter_window_blocks(series_block, length))
        for row, source in enumerate(iter_window_blocks(query_block, length)):
            for col in np.flatnonzero(mask[row]):
                ordered_pair = (
                    (source, targets[col])
                    if query_block["start"][row] < series_block["start"][col]
                    else (targets[col], source)
                )
                candidates.extend(_find_nearest_between_blocks(*ordered_pair, length))
        sensor_id, start, partner, distance = (
            np.concatenate(column) for column in zip(*candidates, strict=True)
        )
        order = np.lexsort((partner, distance, start, sensor_id))
        is_nearest = np.ones(len(order), bool)
        is_nearest[1:] = (np.diff(start[order]) != 0) | (np.diff(sensor_id[order]) != 0)
        return [
            column[order[is_nearest]]
            for column in (sensor_id, start, partner, distance)
        ]

    def compute_tile_profiles(segments: DataFrame) -> DataFrame:
        bucketed_df = segments.withColumns(
            {"bucket": F.col("sensor_id"), "series_id": F.col("start")}
        )
        schema = "sensor_id bigint, start bigint, partner bigint, distance double"
        return tile(None, bucketed_df, STRETCHES_PER_TILE).apply(
            find_nearest_neighbours, schema
        )

    segments = materialize(_build_overlapping_segments(minutes, length))
    multi_tile_sensors = (
        segments.groupBy("sensor_id")
        .count()
        .where(F.col("count") > STRETCHES_PER_TILE)
        .select("sensor_id")
    )
    multi_tile_sensors = broadcast_if_small(materialize(multi_tile_sensors))
    return (
        compute_tile_profiles(
            segments.join(multi_tile_sensors, "sensor_id", "left_semi")
        )
        .groupBy("sensor_id", "start")
        .agg(F.min(F.struct("distance", "partner")).alias("best"))
        .select("sensor_id", "start", "best.*")
        .unionByName(
            compute_tile_profiles(
                segments.join(multi_tile_sensors, "sensor_id", "left_anti")
            )
        )
    )


def find_motifs_and_discords(
    minutes: DataFrame, length: int = SERIES_LENGTH
) -> DataFrame:
    """Find each sensor's windows with the smallest (motif) and largest (discord) nearest-neighbour distance."""
    extremes = (
        compute_matrix_profile(minutes, length)
        .groupBy("sensor_id")
        .agg(
            F.min(F.struct("distance", "start", "partner")).alias("motif"),
            F.min(F.struct(-F.col("distance"), "start", "distance")).alias("discord"),
        )
    )
    return extremes.select(
        "sensor_id",
        from_epoch_minute("motif.start").alias("motif_start"),
        from_epoch_minute("motif.partner").alias("partner_start"),
        F.col("motif.distance").alias("motif_distance"),
        from_epoch_minute("discord.start").alias("discord_start"),
        F.col("discord.distance").alias("discord_distance"),
    )


def _build_overlapping_segments(minutes: DataFrame, length: int) -> DataFrame:
    """Build segments that overlap so that each window is fully contained in exactly one."""
    segments = build_segments(
        minutes, WINDOWS_PER_STRETCH, WINDOWS_PER_STRETCH + length - 1
    )
    return segments.where(F.col("filled_minutes") >= length).select(
        "sensor_id", "start", "points"
    )


def _find_nearest_between_blocks(
    earlier: Windows, later: Windows, length: int
) -> Iterator[tuple]:
    """For each window in either block, yield its nearest neighbour in the other block.

    Only pairs where the window from ``later`` starts after the window from ``earlier`` ends are considered.
    """
    if (
        not len(earlier)
        or not len(later)
        or later["start"][-1] < earlier["start"][0] + length
    ):
        return
    non_overlapping = later["start"] >= earlier["start"][:, None] + length
    distances = SlidingDistances(earlier, later)
    for windows, candidates, pair_distances, mask in (
        (earlier, later, distances, non_overlapping),
        (later, earlier, distances.transposed(), non_overlapping.T),
    ):
        rows, cols, distance = pair_distances.nearest(1, candidates["start"], mask)
        yield windows["sensor_id"][rows], windows["start"][rows], candidates["start"][
            cols
        ], distance
