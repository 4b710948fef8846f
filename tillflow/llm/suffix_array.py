"""Suffix, longest common prefix (LCP) and longest previous factor (LPF) arrays for one shard.

Suffixes are compared on their first `depth` bytes and must all be at least that long.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def longest_previous_factors(
    data: np.ndarray,
    starts: np.ndarray,
    positions: np.ndarray,
    depth: int,
    min_length: int = 1,
) -> np.ndarray:
    """For each suffix of `data` at `starts`, return its maximum LCP with one at a smaller position.

    Among suffixes with a smaller position, the best match is the nearest predecessor or successor
    in suffix order (Crochemore and Ilie, 2008). Suffixes with equal `positions` don't match each
    other. Lengths are capped at `depth`, and those below `min_length` are returned as 0.
    """
    if not len(starts):
        return np.zeros(0, np.int64)
    prefixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable")
    prefixes = prefixes[order]
    positions = positions[order]
    mismatches = prefixes[1:] != prefixes[:-1]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
    lcp[lcp < min_length] = 0

    prev_lcp = _lcp_with_previous_smaller(positions, lcp)
    next_lcp = _lcp_with_previous_smaller(positions[::-1], lcp[::-1])[::-1]
    factors = np.empty(len(order), np.int64)
    factors[order] = np.maximum(prev_lcp, next_lcp)
    return factors


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return the range minimum of `lcp` between each suffix and the previous smaller position.

    Uses vectorized pointer jumping: a suffix whose target does not have a smaller position follows
    that target's pointer. A suffix becomes inactive once its match length drops to zero.
    """
    match_lengths = np.concatenate([[0], lcp])
    pointers = np.arange(len(positions)) - 1
    active = np.flatnonzero(match_lengths)
    while len(active):
        active = active[positions[pointers[active]] >= positions[active]]
        targets = pointers[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[targets]
        )
        pointers[active] = pointers[targets]
        active = active[match_lengths[active] > 0]
    return match_lengths
