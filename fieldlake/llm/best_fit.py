"""Best-fit-decreasing bin packing with a segment tree over the bins' free capacity.

See Ding et al., "Fewer Truncations Improve Language Modeling", 2024. The tree has one leaf per free capacity
value rather than per bin, so a search costs O(log capacity) regardless of the number of bins.
"""

from __future__ import annotations

import numpy as np


class FreeCapacityTree:
    """A segment tree of open bins, keyed by free capacity. Each node stores the maximum in its subtree."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = {}

    def _update(self, free_capacity: int) -> None:
        node = self._leaves + free_capacity
        max_free = self._greatest
        max_free[node] = free_capacity if self._bins[free_capacity] else 0
        while node := node // 2:
            max_free[node] = max(max_free[2 * node], max_free[2 * node + 1])

    def put(self, bin_id: int, free_capacity: int) -> None:
        """Insert bin `bin_id` with the given free capacity."""
        self._bins.setdefault(free_capacity, []).append(bin_id)
        self._update(free_capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `length` and return its id and free capacity, or None if no bin fits."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        free_capacity = node - self._leaves
        bin_id = self._bins[free_capacity].pop()
        self._update(free_capacity)
        return bin_id, free_capacity


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id and offset in that bin. Lengths must be 1 to `capacity`; ties keep input order."""
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    tree, n_bins = FreeCapacityTree(capacity), 0
    order = np.argsort(-lengths, kind="stable")
    for item_idx, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, free_capacity = tree.take_tightest(length) or (n_bins, capacity)
        bin_ids[item_idx], offsets[item_idx], n_bins = (
            bin_id,
            capacity - free_capacity,
            max(n_bins, bin_id + 1),
        )
        tree.put(bin_id, free_capacity - length)
    return bin_ids, offsets
