"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple


class Segment(NamedTuple):
    """A span of positive scores ``first`` to ``last`` inclusive, with prefix sums ``low`` before and ``high`` after."""

    first: int
    last: int
    low: float
    high: float


def find_maximal_segments(
    sums_before: Sequence[float], sums_after: Sequence[float]
) -> list[Segment]:
    """Return the highest-scoring segment and, recursively, those on either side of it, ordered by position.

    Segments start and end on positive scores, so the inputs cover only those: the prefix sum of all scores
    just before and just after each positive one. Segments are merged only if that improves the score.
    """
    segments: list[Segment] = []
    # Index of each segment's nearest predecessor with a smaller ``low``; these back-pointers keep the scan linear.
    back_pointers: list[int] = []
    for last, (low, high) in enumerate(zip(sums_before, sums_after, strict=True)):
        first, prev_index = last, len(segments) - 1
        while True:
            while prev_index >= 0 and segments[prev_index].low >= low:
                prev_index = back_pointers[prev_index]
            if prev_index < 0 or segments[prev_index].high >= high:
                break
            first = segments[prev_index].first
            low = segments[prev_index].low
            merge_start = prev_index
            prev_index = back_pointers[prev_index]
            del segments[merge_start:], back_pointers[merge_start:]
        segments.append(Segment(first, last, low, high))
        back_pointers.append(prev_index)
    return segments
