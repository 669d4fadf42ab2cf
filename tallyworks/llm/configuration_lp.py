"""Bin packing on a length histogram using the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one bin. The LP minimizes the number of bins, each with one
configuration, needed to cover the histogram. Runtime depends on the bin capacity, not on the number of items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import numpy as np

# Item lengths in descending order.
Configuration = tuple[int, ...]

MAX_SIZES = 128
# Maximum fraction of any size's demand covered in one iteration.
STEP_SIZE = 0.1
# Covering a size's full demand multiplies its price by exp(-PRICE_DECAY).
PRICE_DECAY = 3.0


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Configuration, int]]:
    """Return (configuration, bin count) pairs that exactly cover a histogram of positive lengths."""
    return round_to_bins(
        solve_relaxation(coarsen_histogram(histogram), capacity), histogram, capacity
    )


def coarsen_histogram(histogram: Mapping[int, int]) -> dict[int, int]:
    """Reduce the histogram to at most `MAX_SIZES` sizes, rounding adjacent lengths up to their group's maximum."""
    groups = np.array_split(sorted(histogram), MAX_SIZES)
    return {
        int(group[-1]): sum(map(histogram.get, group.tolist()))
        for group in groups
        if len(group)
    }


def solve_relaxation(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, float]:
    """Compute fractional bin counts per configuration that cover the histogram, using multiplicative weights.

    Each size has a price, initially its length. Each iteration adds bins of the highest-value configuration and
    decays the prices of its sizes according to the fraction of their demand covered. This favors under-covered
    sizes even if some space is wasted, so all sizes are consumed at about the same rate.
    """
    sizes, demands = (
        np.array(sorted(histogram.items(), reverse=True), np.int64).reshape(-1, 2).T
    )
    limits = np.minimum(demands, capacity // sizes)
    coverage = np.zeros(len(sizes))
    solution: dict[Configuration, float] = Counter()
    while (has_demand := coverage < 1 - 1e-9).any():
        counts = solve_knapsack(
            sizes,
            sizes * np.exp(-PRICE_DECAY * coverage),
            limits * has_demand,
            capacity,
        )
        used = np.flatnonzero(counts)
        num_bins = (
            np.minimum(STEP_SIZE, 1 - coverage[used]) * demands[used] / counts[used]
        ).min()
        coverage += num_bins * counts / demands
        solution[tuple(np.repeat(sizes, counts).tolist())] += num_bins
    return solution


def solve_knapsack(
    sizes: np.ndarray, prices: np.ndarray, limits: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the bounded knapsack problem by dynamic programming and return the selected count of each size."""
    best_value = np.zeros(capacity + 1)
    decisions = []
    for item, (size, price, remaining) in enumerate(
        zip(sizes.tolist(), prices.tolist(), limits.tolist())
    ):
        # Binary splitting: bundles of 1, 2, 4, ... items can represent any count.
        bundle = 1
        while remaining:
            bundle = min(bundle, remaining)
            with_bundle = best_value[: -bundle * size] + bundle * price
            without_bundle = best_value[bundle * size :]
            decisions.append(
                (item, bundle, bundle * size, with_bundle > without_bundle)
            )
            np.maximum(with_bundle, without_bundle, out=without_bundle)
            remaining, bundle = remaining - bundle, 2 * bundle
    counts = np.zeros(len(sizes), np.int64)
    free_space = capacity
    for item, bundle, length, improves_value in reversed(decisions):
        if free_space >= length and improves_value[free_space - length]:
            counts[item] += bundle
            free_space -= length
    return counts


def round_to_bins(
    solution: Mapping[Configuration, float], histogram: Mapping[int, int], capacity: int
) -> list[tuple[Configuration, int]]:
    """Convert a fractional solution, whose sizes may be rounded up, to whole bins of actual item lengths.

    Configurations are processed in descending order, carrying the rounding error forward. An item that is too
    long for all remaining configurations starts a new bin, which is filled using best fit only.
    """
    unassigned = _UnassignedItems(histogram, capacity)
    bins = []
    carry = 0.0
    for configuration in sorted(solution, reverse=True):
        while unassigned.longest() > configuration[0]:
            bins.append(unassigned.fill((), None))
        carry += solution[configuration]
        while carry > 0.5 and unassigned.longest():
            bins.append(unassigned.fill(configuration, round(carry)))
            carry -= bins[-1][1]
    while unassigned.longest():
        bins.append(unassigned.fill((), None))
    return bins


class _UnassignedItems:
    """Counts, by length, of the items not yet assigned to a bin."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int64)
        self._counts[list(histogram)] = list(histogram.values())

    def longest(self, max_length: int | None = None) -> int:
        """Return the largest unassigned length, up to `max_length` if given, or 0 if there is none."""
        return int(
            np.flatnonzero(
                self._counts[: None if max_length is None else max_length + 1] > 0
            ).max(initial=0)
        )

    def fill(
        self, slots: Configuration, max_bins: int | None
    ) -> tuple[Configuration, int]:
        """Assign items to as many identical bins as possible, up to `max_bins`.

        Each slot gets the longest item that fits its size plus any space left by earlier slots. A shorter item
        can always replace a longer one later, so this never adds a bin. Remaining space is filled using best fit.
        """
        bin_items: list[int] = []
        free_space = self._capacity - sum(slots)
        for slot in slots:
            free_space += slot
            if length := self.longest(free_space):
                free_space -= self._take(bin_items, length)
        while length := self.longest(free_space):
            free_space -= self._take(
                bin_items, length, min(free_space // length, int(self._counts[length]))
            )
        if free_space and len(bin_items) > 2:
            self._close_gap(bin_items, free_space)

        lengths, counts_per_bin = np.unique(bin_items, return_counts=True)
        num_bins = 1 + int((self._counts[lengths] // counts_per_bin).min())
        num_bins = min(num_bins, max_bins or num_bins)
        self._counts[lengths] -= (num_bins - 1) * counts_per_bin
        return tuple(sorted(bin_items, reverse=True)), num_bins

    def _take(self, bin_items: list[int], length: int, count: int = 1) -> int:
        self._counts[length] -= count
        bin_items += [length] * count
        return length * count

    def _close_gap(self, bin_items: list[int], gap: int) -> None:
        """Swap the two shortest items for the most even pair that fills the bin exactly, to conserve short items."""
        bin_items.sort(reverse=True)
        target = gap + bin_items[-1] + bin_items[-2]
        shorter = np.arange(1, target // 2 + 1)
        candidates = shorter[
            (self._counts[shorter] > (2 * shorter == target))
            & (self._counts[target - shorter] > 0)
        ]
        if len(candidates):
            for _ in range(2):
                self._counts[bin_items.pop()] += 1
            self._take(bin_items, int(candidates[-1]))
            self._take(bin_items, target - int(candidates[-1]))
