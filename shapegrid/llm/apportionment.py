"""Weighted allocation of a budget across sources with per-source caps."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_shares(
    budget: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``budget`` by weight, redistributing any excess until no source exceeds its cap (water-filling)."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    eligible_sources = (source for source, weight in enumerate(weights) if weight > 0)
    for source in sorted(
        eligible_sources, key=lambda source: caps[source] / weights[source]
    ):
        shares[source] = min(
            Fraction(caps[source]), budget * weights[source] / remaining_weight
        )
        budget -= shares[source]
        remaining_weight -= weights[source]
    return shares
