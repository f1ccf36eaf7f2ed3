"""Bin packing for one shard of item lengths, using linear grouping (Fernandez de la Vega and Lueker, 1981).

1. Sort the large items, split them into groups of equal cardinality, and round each length up to its group's maximum.
2. With few distinct sizes, choosing the best mix of *configurations* (ways to fill one bin) is a small linear
   programme. Solve it by column generation (Gilmore and Gomory, 1961) and round down to whole bins.
3. Assign the actual items to their groups' slots, which reclaims the space added by rounding up.
4. Place the few remaining large items, then the small ones, using best-fit decreasing.
"""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

_TOLERANCE = 1e-7
# The LP has converged when no configuration could reduce the bin count by more than this fraction.
_OPTIMALITY_GAP = 1e-4
# Guards against cycling on degenerate pivots. Every basis is a feasible packing, so stopping early only uses more bins.
_PIVOTS_PER_SIZE = 50


class _Bins:
    """Tracks each item's bin and offset, and indexes the open bins by remaining capacity."""

    def __init__(self, lengths: list[int], capacity: int):
        self.bin_of = [0] * len(lengths)
        self.offset_of = [0] * len(lengths)
        self._lengths = lengths
        self._capacity = capacity
        self._count = 0
        self._with_room: defaultdict[int, list[int]] = defaultdict(list)
        self._rooms: list[int] = []

    def open(self, items: list[int]) -> None:
        """Place the items in a new bin."""
        self._fill(self._count, self._capacity, items)
        self._count += 1

    def best_fit(self, item: int) -> None:
        """Place an item in the fullest bin that fits it, opening a new bin if none does."""
        index = bisect_left(self._rooms, self._lengths[item])
        if index == len(self._rooms):
            return self.open([item])
        free_space = self._rooms[index]
        bin_id = self._with_room[free_space].pop()
        if not self._with_room[free_space]:
            del self._rooms[index]
        self._fill(bin_id, free_space, [item])

    def _fill(self, bin_id: int, free_space: int, items: list[int]) -> None:
        for item in items:
            self.bin_of[item], self.offset_of[item] = (
                bin_id,
                self._capacity - free_space,
            )
            free_space -= self._lengths[item]
        if not self._with_room[free_space]:
            insort(self._rooms, free_space)
        self._with_room[free_space].append(bin_id)


def pack_lengths(
    lengths: np.ndarray, capacity: int, large_share: float, groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items into bins, and return each item's bin id and offset within that bin.

    Lengths must be between 1 and ``capacity``. Items longer than ``large_share * capacity`` are treated as large.
    """
    order = np.argsort(-lengths, kind="stable")
    large_items, small_items = np.split(
        order, [np.count_nonzero(lengths > large_share * capacity)]
    )
    bins = _Bins(lengths.tolist(), capacity)
    pending_by_size: defaultdict[int, list[int]] = defaultdict(list)
    for group in filter(len, np.array_split(large_items, groups)):
        pending_by_size[int(lengths[group[0]])] += group.tolist()

    if pending_by_size:
        sizes = np.array(list(pending_by_size))
        demand = np.array(list(map(len, pending_by_size.values())))
        for configuration, bin_count in zip(
            *solve_configurations(sizes, demand, capacity)
        ):
            slots = [
                pending_by_size[size]
                for size in np.repeat(sizes, configuration).tolist()
            ]
            for _ in range(int(bin_count + _TOLERANCE)):
                bins.open([items.pop() for items in slots if items])

    for item in [
        *(item for items in pending_by_size.values() for item in items),
        *small_items.tolist(),
    ]:
        bins.best_fit(item)
    return np.array(bins.bin_of, dtype=np.int64), np.array(
        bins.offset_of, dtype=np.int64
    )


def solve_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP and return the configurations (rows of item counts per size) and their fractional bin counts."""
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / np.diag(basis))
    bin_counts = demand / np.diag(basis)
    knapsack = _Knapsack(sizes, capacity)
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        entering = knapsack.most_valuable(dual_prices)
        if dual_prices @ entering <= 1 + _OPTIMALITY_GAP:
            break
        nonzero = np.flatnonzero(entering)
        direction = (inverse[:, nonzero] * entering[nonzero]).sum(axis=1)
        candidate_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidate_rows[
            np.argmin(bin_counts[candidate_rows] / direction[candidate_rows])
        ]
        step = bin_counts[leaving] / direction[leaving]
        pivot_row = inverse[leaving] / direction[leaving]
        bin_counts -= step * direction
        inverse -= np.outer(direction, pivot_row)
        basis[leaving], bin_counts[leaving], inverse[leaving] = (
            entering,
            step,
            pivot_row,
        )
    return basis, bin_counts


class _Knapsack:
    """Unbounded knapsack solver for the pricing step, using dynamic programming over remaining capacity."""

    def __init__(self, sizes: np.ndarray, capacity: int):
        self._layers: list[tuple[np.ndarray, np.ndarray]] = []
        capacities = np.array([capacity])
        while capacities[-1] >= sizes.min():
            remaining = capacities[:, None] - sizes
            capacities, next_states = np.unique(
                np.where(remaining < sizes.min(), 0, remaining), return_inverse=True
            )
            self._layers.append((remaining >= 0, next_states.reshape(remaining.shape)))

    def most_valuable(self, prices: np.ndarray) -> np.ndarray:
        """Return the highest-value configuration as item counts per size."""
        best_values, layer_values = np.zeros(1), []
        for fits, next_states in reversed(self._layers):
            layer_values.append((prices + best_values[next_states]) * fits)
            best_values = layer_values[-1].max(axis=1, initial=0)
        counts = np.zeros(len(prices), dtype=np.int64)
        state = 0
        for (_, next_states), values in zip(self._layers, reversed(layer_values)):
            if values[state, size_index := values[state].argmax()] <= 0:
                break
            counts[size_index] += 1
            state = next_states[state, size_index]
        return counts
