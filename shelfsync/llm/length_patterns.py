"""Plan sequence packing from a length histogram using non-negative least squares (NNLS).

This follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The plan's size and
cost depend only on the sequence capacity, not on the number of documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np

from shelfsync.llm.best_fit import BinLayout, pack_histogram

_STEPS_PER_CLASS = 10


def plan_layouts(
    counts: np.ndarray, max_depth: int, max_size_classes: int
) -> list[BinLayout]:
    """Return bin layouts with one slot per piece, given `counts[length]` pieces of each length up to the capacity.

    Pieces not covered by the fitted patterns are packed with best fit, which also fills gaps in those patterns.
    """
    layouts, residual = fit_layouts(counts, max_depth, max_size_classes)
    return pack_histogram(residual, layouts)


def fit_layouts(
    counts: np.ndarray, max_depth: int, max_size_classes: int
) -> tuple[list[BinLayout], np.ndarray]:
    """Fit patterns of up to `max_depth` pieces and return their layouts and the residual counts.

    Lengths are rounded up into at most `max_size_classes` size classes, which bounds the number of patterns. Fitted
    repeat counts are rounded to integers and capped by the number of pieces available.
    """
    capacity = len(counts) - 1
    class_width = -(-capacity // max_size_classes)
    num_classes = capacity // class_width
    histogram = np.append(
        0,
        counts[1 : num_classes * class_width + 1]
        .reshape(num_classes, class_width)
        .sum(axis=1),
    )
    patterns = np.array(
        [
            sizes + (0,) * (max_depth - len(sizes))
            for sizes in enumerate_exact_patterns(num_classes, max_depth, num_classes)
        ]
    )
    repeats = np.rint(fit_pattern_counts(patterns, histogram)).astype(np.int64)
    residual, layouts = counts.copy(), []
    for index in sorted(np.flatnonzero(repeats), key=repeats.__getitem__, reverse=True):
        sizes = [size for size in patterns[index].tolist() if size]
        layouts.extend(
            _allocate_pieces(residual, sizes, int(repeats[index]), class_width)
        )
    return layouts, residual


def enumerate_exact_patterns(
    capacity: int, max_depth: int, max_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield every non-increasing tuple of up to `max_depth` sizes, each at most `max_size`, that sums to `capacity`."""
    if not capacity:
        yield ()
    elif max_depth:
        for size in range(min(capacity, max_size), (capacity - 1) // max_depth, -1):
            yield from (
                (size, *rest)
                for rest in enumerate_exact_patterns(
                    capacity - size, max_depth - 1, size
                )
            )


def fit_pattern_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts of `patterns` to `histogram` with the Lawson-Hanson active set method.

    The residual is measured in tokens, so leftover pieces are short ones, which best fit places easily. The
    solution uses at most one pattern per size, which keeps repeat counts large and rounding error small.
    """
    sizes = np.arange(len(histogram), dtype=float)
    target = histogram * sizes
    norms = np.sqrt(
        (
            (patterns[:, :, None] == patterns[:, None, :]).sum(axis=2) * patterns**2
        ).sum(axis=1)
    )
    active_set = _ActiveSet(target)
    for _ in range(_STEPS_PER_CLASS * len(histogram)):
        weighted_residual = active_set.misfit() * sizes
        gains = sum(weighted_residual[column] for column in patterns.T) / norms
        best_idx = int(gains.argmax())
        if gains[best_idx] <= 1e-6 * target.max():
            break
        active_set.add(
            best_idx, np.bincount(patterns[best_idx], minlength=len(sizes)) * sizes
        )
    repeats = np.zeros(len(patterns))
    repeats[active_set.chosen] = active_set.amounts
    return repeats


class _ActiveSet:
    """A least-squares fit with positive coefficients, updated incrementally as columns are added."""

    def __init__(self, target: np.ndarray):
        self._target = target
        self._columns = np.empty((0, len(target)))
        self._inverse_gram = np.empty((0, 0))
        self.chosen: list[int] = []
        self.amounts = np.empty(0)

    def misfit(self) -> np.ndarray:
        return self._target - self.amounts @ self._columns

    def add(self, column_id: int, column: np.ndarray) -> None:
        """Add a column and step towards the new optimum, dropping any column whose coefficient reaches 0."""
        dot_products = self._columns @ column
        update_vector = np.append(self._inverse_gram @ dot_products, -1)
        schur_complement = column @ column - dot_products @ update_vector[:-1]
        self._inverse_gram = np.pad(self._inverse_gram, (0, 1)) + np.outer(
            update_vector, update_vector / schur_complement
        )
        self._columns = np.vstack([self._columns, column])
        self.amounts = np.append(self.amounts, 0)
        self.chosen.append(column_id)
        while True:
            step = self._inverse_gram @ (self._columns @ self.misfit())
            step_limits = np.divide(
                self.amounts, -step, out=np.full(len(step), np.inf), where=step < 0
            )
            self.amounts += step_limits.min(initial=1) * step
            if step_limits.min(initial=1) == 1:
                return
            self._drop(int(step_limits.argmin()))

    def _drop(self, index: int) -> None:
        pivot_row = self._inverse_gram[index]
        reduced = self._inverse_gram - np.outer(pivot_row, pivot_row / pivot_row[index])
        self._inverse_gram = np.delete(np.delete(reduced, index, 0), index, 1)
        self._columns = np.delete(self._columns, index, 0)
        self.amounts = np.delete(self.amounts, index)
        del self.chosen[index]


def _allocate_pieces(
    counts: np.ndarray, sizes: list[int], remaining_repeats: int, class_width: int
) -> Iterator[BinLayout]:
    """Yield layouts for a pattern, using the longest pieces of each size class first. Decrements `counts` in place."""
    while remaining_repeats:
        runs: Counter[int] = Counter()
        for size in sizes:
            lengths = range(size * class_width, (size - 1) * class_width, -1)
            length = next(
                (length for length in lengths if counts[length] > runs[length]), None
            )
            if length is None:
                return
            runs[length] += 1
        repeats = min(
            remaining_repeats,
            *(int(counts[length]) // run_size for length, run_size in runs.items()),
        )
        for length, run_size in runs.items():
            counts[length] -= repeats * run_size
        remaining_repeats -= repeats
        yield BinLayout(tuple(runs.items()), repeats)
