"""Approximate nearest-neighbour search with a target recall, for batches too large to search exactly.

Each query first searches its home region, which gives a radius that contains its true neighbours. An exact search
then visits every region that intersects this radius, although most neighbours lie in much closer regions. This
search covers only a fraction of the radius, called the *reach* (Arya et al., 1998). The reach is calibrated by
comparing a bounded sample of the queries with all series and taking the smallest value that meets the target recall.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.arrays import to_numpy
from shapegrid.functions.blocks import Block
from shapegrid.operators.exact_search import (
    PAIR_SCHEMA,
    ExactSearch,
    closest_pairs,
    broadcast_scan,
)
from shapegrid.operators.partitioning import sample_by_hash
from shapegrid.operators.ranking import DEFAULT_K, top_matches
from shapegrid.runtime import materialize, materialize_with_counts

DEFAULT_RECALL = 0.9
SAMPLED_QUERIES = 512
STANDARD_ERRORS = 3


@dataclass(frozen=True)
class ApproximateResult:
    """Ranked matches with exact distances, and the reach used to find them."""

    matches: DataFrame
    reach: float


class RecallSearch(ExactSearch):
    """Approximate search that computes exact distances but may miss neighbours, subject to a target recall."""

    def nearest_to_recall(
        self, queries: DataFrame, k: int = DEFAULT_K, recall: float = DEFAULT_RECALL
    ) -> ApproximateResult:
        """Return ``k`` approximate nearest neighbours for each query, or all series if there are fewer.

        The expected recall over the whole batch is at least ``recall``. It is estimated from up to
        ``SAMPLED_QUERIES`` queries, sampled by hash. A recall of 1 runs an exact search without sampling.
        """
        _check_recall(recall)
        home_matches, bounded_queries = self.search_home(
            materialize(queries.select("query_id", "points")), k
        )
        return self._complete(
            home_matches, *materialize_with_counts(bounded_queries), k, recall
        )

    def neighbours_to_recall(
        self, k: int = DEFAULT_K, recall: float = DEFAULT_RECALL
    ) -> ApproximateResult:
        """Run ``nearest_to_recall`` as a self-join, using the materialised series as the queries."""
        _check_recall(recall)
        return self._complete(
            *self.search_own_homes(k), self._series.count(), k, recall
        )

    def _complete(
        self,
        home_matches: DataFrame,
        queries: DataFrame,
        num_queries: int,
        k: int,
        recall: float,
    ) -> ApproximateResult:
        reach = 1.0
        if recall < 1 and num_queries:
            oversampled = sample_by_hash(
                queries, ["query_id"], 2 * SAMPLED_QUERIES / num_queries
            )
            sample = oversampled.orderBy(F.xxhash64("query_id")).limit(SAMPLED_QUERIES)
            reach = estimate_min_reach(
                self._reaches_needed(sample, k),
                min(num_queries, SAMPLED_QUERIES),
                recall,
            )
        return ApproximateResult(
            top_matches(
                home_matches.unionByName(self.search_elsewhere(queries, k, reach)), k
            ),
            reach,
        )

    def _reaches_needed(self, sample: DataFrame, k: int) -> np.ndarray:
        """Return the reach required to find each true neighbour of the sampled queries.

        This is the distance from the query to the neighbour's region, as a fraction of the query's radius.
        """
        partitioned = self._partitioned_for(k)
        exclude_self = self._others_only
        if (regions := partitioned.regions) is None:
            return np.zeros(0)

        def find_pairs_with_reach(
            query_block: Block, series_block: Block, mask: np.ndarray
        ) -> tuple:
            rows, cols, distance = closest_pairs(
                query_block, series_block, mask, k, exclude_self
            )
            gaps = regions.gaps(
                query_block.vectors[rows], regions.home(series_block.vectors[cols])
            )
            radius = query_block["radius"][rows]
            reach = np.divide(gaps, radius, out=np.zeros(len(gaps)), where=radius > 0)
            return (
                query_block["query_id"][rows],
                series_block["series_id"][cols],
                distance,
                reach,
            )

        series = partitioned.series.select("series_id", "points")
        pairs = broadcast_scan(
            sample,
            series,
            find_pairs_with_reach,
            f"{PAIR_SCHEMA}, reach double",
            self._embed,
        )
        return to_numpy(top_matches(pairs, k).select("reach").toArrow()["reach"])


def estimate_min_reach(
    required_reaches: np.ndarray, num_queries: int, recall: float
) -> float:
    """Estimate the smallest reach that achieves ``recall`` on the sampled queries, with a margin for sampling error.

    A query's neighbours tend to be found or missed together, so the margin counts each query as one trial.
    """
    target = recall + STANDARD_ERRORS * math.sqrt(recall * (1 - recall) / num_queries)
    return (
        float(
            np.quantile(required_reaches, min(target, 1), method="higher").clip(max=1)
        )
        if len(required_reaches)
        else 1.0
    )


def _check_recall(recall: float) -> None:
    if not 0 < recall <= 1:
        raise ValueError(f"the recall must be above 0 and at most 1, not {recall}")
