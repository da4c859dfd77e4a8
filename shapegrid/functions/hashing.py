"""Deterministic counter-based random numbers, so that task retries produce the same output."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def scramble(keys: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """Hash each key and counter to 64 pseudorandom bits. For a fixed counter, distinct keys never collide."""
    bits = keys.astype(np.uint64) + counters.astype(np.uint64) * np.uint64(_INCREMENT)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(_FIRST_MULTIPLIER)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(_SECOND_MULTIPLIER)
    return bits ^ (bits >> np.uint64(31))


def standard_normals(keys: np.ndarray, count: int) -> np.ndarray:
    """Generate ``count`` independent standard normal values per key using the Box-Muller transform."""
    uniform = (
        scramble(keys[:, None], np.arange(2 * count)) >> np.uint64(11)
    ) * 2.0**-53
    return np.sqrt(-2 * np.log1p(-uniform[:, :count])) * np.cos(
        2 * np.pi * uniform[:, count:]
    )
