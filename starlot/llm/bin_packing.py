"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), for the items of a single shard.

Large items are sorted, split into groups of equal count and rounded up to their group's maximum length. That leaves
few enough distinct sizes to find the optimal mix of bin configurations by linear programming (Gilmore and Gomory,
1961). The actual items then fill the rounded slots, and the remaining items are packed by best-fit decreasing.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np

_TOLERANCE = 1e-7

# Iteration limit to guard against cycling. Stopping early is safe because every simplex step leaves a feasible plan.
_SIMPLEX_STEPS_PER_SIZE = 30


def pack(
    lengths: np.ndarray, capacity: int, size_groups: int, small_share: float
) -> np.ndarray:
    """Return the bin id assigned to each item. Items up to ``small_share`` of the capacity count as small."""
    lengths_list = lengths.tolist()
    longest_first = np.argsort(-lengths, kind="stable")
    large_items = longest_first[lengths[longest_first] > small_share * capacity]
    bin_ids = np.full(len(lengths), -1)
    unassigned = _BucketQueue()
    open_bins = _BucketQueue()
    n_bins = 0
    for item in large_items.tolist():
        unassigned.add(lengths_list[item], item)

    for slot_sizes, bin_count in plan_configurations(
        *round_up_sizes(lengths[large_items], size_groups), capacity
    ):
        for _ in range(bin_count):
            # Carry each slot's unused space over to the next slot to recover the capacity lost to rounding.
            free_space = capacity - sum(slot_sizes)
            for slot_size in slot_sizes:
                free_space += slot_size
                if best_fit := unassigned.take_largest_up_to(free_space):
                    free_space -= best_fit[0]
                    bin_ids[best_fit[1]] = n_bins
            open_bins.add(free_space, n_bins)
            n_bins += 1

    for item in longest_first[bin_ids[longest_first] < 0].tolist():
        free_space, bin_id = open_bins.take_smallest_from(lengths_list[item]) or (
            capacity,
            n_bins,
        )
        n_bins = max(n_bins, bin_id + 1)
        bin_ids[item] = bin_id
        open_bins.add(free_space - lengths_list[item], bin_id)
    return bin_ids


def round_up_sizes(
    lengths_desc: np.ndarray, size_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Round descending lengths up to the maximum of each equal-count group; return the distinct sizes and counts."""
    per_group = max(-(-len(lengths_desc) // size_groups), 1)
    return np.unique(
        lengths_desc[np.arange(len(lengths_desc)) // per_group * per_group],
        return_counts=True,
    )


def plan_configurations(
    sizes: np.ndarray, counts: np.ndarray, capacity: int
) -> list[tuple[list[int], int]]:
    """Solve the LP relaxation and return each configuration's slot sizes and bin count, rounded down."""
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    for _ in range(_SIMPLEX_STEPS_PER_SIZE * len(sizes)):
        inverse = np.linalg.inv(basis)
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _TOLERANCE:
            break
        bin_counts, direction = inverse @ counts, inverse @ entering
        decreasing = np.flatnonzero(direction > _TOLERANCE)
        basis[
            :, decreasing[np.argmin(bin_counts[decreasing] / direction[decreasing])]
        ] = entering
    bin_counts = np.floor(np.linalg.solve(basis, counts) + _TOLERANCE).astype(int)
    plan = [
        (np.repeat(sizes, column)[::-1].tolist(), count)
        for column, count in zip(basis.T, bin_counts.tolist())
    ]
    return sorted(plan, reverse=True)


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem: return the item count per size that maximizes one bin's total price."""
    best_value = np.zeros(capacity + 1)
    last_added = np.zeros(capacity + 1, int)
    # Capacities that differ by less than the smallest size are independent, so they can be computed together.
    for start in range(sizes[0], capacity + 1, sizes[0]):
        capacities = np.arange(start, min(start + sizes[0], capacity + 1))
        remaining = capacities[:, None] - sizes
        candidates = np.where(remaining >= 0, best_value[remaining] + prices, 0)
        best_value[capacities], last_added[capacities] = np.maximum(
            candidates.max(axis=1), 0
        ), candidates.argmax(axis=1)
    configuration = np.zeros(len(sizes), int)
    free_space = capacity
    while best_value[free_space] > 0:
        configuration[last_added[free_space]] += 1
        free_space -= sizes[last_added[free_space]]
    return configuration


class _BucketQueue:
    """A bucket queue with small integer keys. A bitmask of non-empty buckets is used to find the nearest key."""

    def __init__(self) -> None:
        self._things: dict[int, list[int]] = defaultdict(list)
        self._in_use = 0

    def add(self, key: int, item: int) -> None:
        self._things[key].append(item)
        self._in_use |= 1 << key

    def take_largest_up_to(self, max_key: int) -> tuple[int, int] | None:
        mask = self._in_use & (2 << max_key) - 1
        return self._take(mask.bit_length() - 1) if mask else None

    def take_smallest_from(self, min_key: int) -> tuple[int, int] | None:
        mask = self._in_use >> min_key
        return self._take(min_key + (mask & -mask).bit_length() - 1) if mask else None

    def _take(self, key: int) -> tuple[int, int]:
        bucket = self._things[key]
        if len(bucket) == 1:
            self._in_use ^= 1 << key
        return key, bucket.pop()
