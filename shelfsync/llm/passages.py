"""Compare all fixed-size word windows in a corpus without shuffling one hash per word.

A window's *anchor* (minimizer) is the minimum hash of its n-grams of half the window size, so equal windows have
equal anchors. Consecutive windows that share an anchor position form a *stretch*. If a stretch has occurred before,
all its windows are duplicates; if no other stretch has its anchor, none are. Only the remaining windows need to be
compared individually.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from shelfsync.llm.hashing import hash_values, ngram_hashes


class Windows:
    """A text's sliding windows of `size` words, indexed by start position. Each stretch ends where the next begins."""

    def __init__(self, words: Sequence[bytes], size: int):
        word_hashes = hash_values(words)
        anchor_size = (size + 1) // 2
        candidate_hashes = ngram_hashes(word_hashes, anchor_size)
        minimizers = _sliding_minimum(candidate_hashes, size - anchor_size + 1)
        is_start = np.ones(len(minimizers), bool)
        # End a stretch when its anchor leaves the window, even if an equal one follows, so that no stretch
        # contains duplicate windows.
        is_start[1:] = (minimizers[1:] != minimizers[:-1]) | (
            candidate_hashes[: len(minimizers)] == minimizers
        )[:-1]
        self.hashes = ngram_hashes(word_hashes, size).view(np.int64)
        self.anchors = minimizers[is_start].view(np.int64)
        self._bounds = np.append(np.flatnonzero(is_start), len(minimizers))

    def stretch_hashes(self) -> np.ndarray:
        packed = self.hashes.astype("<i8").tobytes()
        byte_offsets = (8 * self._bounds).tolist()
        return hash_values(
            [packed[start:end] for start, end in zip(byte_offsets, byte_offsets[1:])]
        ).view(np.int64)

    def within(self, stretch_indexes: Sequence[int]) -> np.ndarray:
        """Return the indexes of the windows in the given stretches."""
        mask = np.zeros(len(self.anchors), bool)
        mask[stretch_indexes] = True
        return np.flatnonzero(np.repeat(mask, np.diff(self._bounds)))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
