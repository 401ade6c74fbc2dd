"""Best-fit-decreasing bin packing, based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024)."""

from __future__ import annotations

from typing import Generic, NamedTuple, TypeVar

import numpy as np

Bin = TypeVar("Bin")


class FreeCapacityTree(Generic[Bin]):
    """Segment tree that indexes open bins by free capacity. Each node stores the maximum in its subtree.

    There is one leaf per capacity value, so a search takes log2(capacity) steps regardless of the number of bins.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: list[list[Bin]] = [[] for _ in range(capacity + 1)]

    def add(self, free_capacity: int, open_bin: Bin) -> None:
        self._bins[free_capacity].append(open_bin)
        if len(self._bins[free_capacity]) == 1:
            self._set(free_capacity, free_capacity)

    def take_tightest(self, min_capacity: int) -> tuple[int, Bin] | None:
        """Pop the bin with the smallest free capacity of at least `min_capacity`, which must be positive."""
        if self._largest[1] < min_capacity:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < min_capacity)
        free_capacity = node - self._leaves
        if len(self._bins[free_capacity]) == 1:
            self._set(free_capacity, 0)
        return free_capacity, self._bins[free_capacity].pop()

    def bins(self) -> list[Bin]:
        """Return all bins, fullest first."""
        return [open_bin for bucket in self._bins for open_bin in bucket]

    def _set(self, free_capacity: int, value: int) -> None:
        node = self._leaves + free_capacity
        self._largest[node] = value
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def pack_pieces(lengths: list[int], capacity: int) -> list[list[int]]:
    """Assign each piece to its best-fit bin, longest first, and return the piece indexes for each bin."""
    tree: FreeCapacityTree[list[int]] = FreeCapacityTree(capacity)
    for index in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        free_capacity, pieces = tree.take_tightest(lengths[index]) or (capacity, [])
        pieces.append(index)
        tree.add(free_capacity - lengths[index], pieces)
    return tree.bins()


class BinLayout(NamedTuple):
    """A layout shared by `repeats` bins. Each entry in `runs` is a (piece length, piece count) pair."""

    runs: tuple[tuple[int, int], ...]
    repeats: int

    @property
    def used(self) -> int:
        return sum(length * count for length, count in self.runs)


def pack_histogram(
    counts: np.ndarray, initial_layouts: list[BinLayout]
) -> list[BinLayout]:
    """Pack `counts[length]` pieces of each length up to the capacity, starting from `initial_layouts`.

    This is the histogram form of `pack_pieces`: identical bins are filled together. Each length adds at most two
    layouts, so the running time does not grow with the counts.
    """
    capacity = len(counts) - 1
    tree: FreeCapacityTree[BinLayout] = FreeCapacityTree(capacity)
    for layout in initial_layouts:
        tree.add(capacity - layout.used, layout)
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            best_fit = tree.take_tightest(length)
            free_capacity, layout = best_fit or (capacity, BinLayout((), remaining))
            per_bin = min(free_capacity // length, remaining)
            n_filled = min(layout.repeats, remaining // per_bin)
            tree.add(
                free_capacity - length * per_bin,
                BinLayout((*layout.runs, (length, per_bin)), n_filled),
            )
            if best_fit and n_filled < layout.repeats:
                tree.add(
                    free_capacity, BinLayout(layout.runs, layout.repeats - n_filled)
                )
            remaining -= n_filled * per_bin
    return tree.bins()
