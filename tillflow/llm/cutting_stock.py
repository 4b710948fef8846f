"""Solve the cutting-stock problem for a size histogram using Gilmore-Gomory column generation.

A *pattern* specifies how many items of each size go into one bin. Runtime depends on the number of
distinct sizes, not on the number of items.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

# (pattern, number of bins using that pattern) pairs.
Plan = list[tuple[dict[int, int], int]]

_TOLERANCE = 1e-9
_PIVOTS_PER_SIZE = 50


def plan_bins(demand: Mapping[int, int], capacity: int) -> Plan:
    """Return patterns and their bin counts that exactly meet the `demand` for each size.

    The LP relaxation is rounded down, and the few remaining items are packed first-fit decreasing.
    """
    sizes = np.array(
        sorted((size for size in demand if demand[size]), reverse=True), np.int64
    )
    if not len(sizes):
        return []
    if sizes[0] > capacity or sizes[-1] < 1:
        raise ValueError(f"sizes must be from 1 to {capacity}")
    remaining = np.array([demand[size] for size in sizes], np.int64)
    patterns, bin_counts = solve_relaxation(sizes, remaining, capacity)

    plan = []

    def allocate_bins(pattern: np.ndarray, max_bins: float) -> None:
        used = np.flatnonzero(pattern)
        if (n_bins := int(min(max_bins, (remaining[used] // pattern[used]).min()))) > 0:
            remaining[used] -= n_bins * pattern[used]
            plan.append(
                (dict(zip(sizes[used].tolist(), pattern[used].tolist())), n_bins)
            )

    for pattern, bin_count in zip(patterns, bin_counts):
        allocate_bins(pattern, bin_count + 1e-6)
    while remaining.any():
        allocate_bins(_fill_largest_first(sizes, remaining, capacity), np.inf)
    return plan


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the bin count in the LP relaxation; return patterns and their fractional counts.

    Uses the revised simplex method. The pricing subproblem is a knapsack that finds the pattern
    with the highest value at the current dual prices. The basis is optimal once no pattern's value
    exceeds 1. Every basis meets the demand, so the anti-cycling pivot limit never drops items.
    """
    patterns = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    bin_counts = basis_inv @ demand
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        entering, value = _solve_knapsack(sizes, basis_inv.sum(axis=0), capacity)
        if value <= 1 + 1e-6:
            break
        direction = basis_inv @ entering
        candidates = np.flatnonzero(direction > 1e-7)
        ratios = bin_counts[candidates] / direction[candidates]
        blocking = candidates[ratios <= ratios.min() + _TOLERANCE]
        leaving = blocking[direction[blocking].argmax()]

        step = bin_counts[leaving] / direction[leaving]
        pivot_row = basis_inv[leaving] / direction[leaving]
        bin_counts = np.maximum(bin_counts - step * direction, 0)
        basis_inv -= np.outer(direction, pivot_row)
        patterns[leaving], bin_counts[leaving], basis_inv[leaving] = (
            entering,
            step,
            pivot_row,
        )
    return patterns, bin_counts


def _solve_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[np.ndarray, float]:
    """Solve the unbounded knapsack problem by dynamic programming over the used capacity."""
    price_by_size = np.zeros(capacity + 1)
    price_by_size[sizes] = np.maximum(prices, 0)
    best_value = np.zeros(capacity + 1)
    last_size = np.zeros(capacity + 1, np.int64)
    for weight in range(1, capacity + 1):
        candidates = best_value[:weight] + price_by_size[weight:0:-1]
        prev_weight = candidates.argmax()
        best_value[weight], last_size[weight] = (
            candidates[prev_weight],
            weight - prev_weight,
        )
    counts = np.zeros(capacity + 1, np.int64)
    weight = capacity
    while weight:
        counts[last_size[weight]] += price_by_size[last_size[weight]] > 0
        weight -= last_size[weight]
    return counts[sizes], best_value[capacity]


def _fill_largest_first(
    sizes: np.ndarray, remaining: np.ndarray, free_capacity: int
) -> np.ndarray:
    pattern = np.zeros_like(remaining)
    for i in np.flatnonzero(remaining):
        pattern[i] = min(remaining[i], free_capacity // sizes[i])
        free_capacity -= pattern[i] * sizes[i]
    return pattern
