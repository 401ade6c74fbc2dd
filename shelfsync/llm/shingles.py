"""Word shingle hashing, MinHash sketches, and exact Jaccard similarity."""

from __future__ import annotations

import numpy as np

from shelfsync.llm.hashing import (
    hash_values,
    ngram_hashes,
    mix64,
    split_words,
    unique_counts,
)

SKETCH_SIZE = 128

_PERMUTATION_MULTIPLIERS = (
    mix64(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)) >> 32
).astype(np.uint32)[:, None] | 1
_SHINGLE_BATCH_SIZE = 2048
_COLUMN_BATCH_SIZE = 4096


def shingle_set(text: str, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the lowercased text's word shingles.

    A text with fewer than `shingle_size` words yields one shingle of all its words. A text with no words uses the
    raw text as its only shingle.
    """
    words = split_words(text.lower()) or [text.encode()]
    return unique_counts(
        ngram_hashes(hash_values(words), min(shingle_size, len(words)))
    )[0]


def minhash_sketch(shingles: np.ndarray) -> np.ndarray:
    """Compute a MinHash sketch: a 16-bit hash of the minimum shingle under each fixed random permutation.

    The probability that two sets have the same minimum equals their Jaccard similarity.
    """
    hashes = (mix64(shingles) >> 32).astype(np.uint32)
    batch_starts = range(0, len(hashes), _SHINGLE_BATCH_SIZE)
    min_hashes = np.min(
        [
            (
                _PERMUTATION_MULTIPLIERS * hashes[start : start + _SHINGLE_BATCH_SIZE]
            ).min(axis=1)
            for start in batch_starts
        ],
        axis=0,
    )
    return mix64(min_hashes.astype(np.uint64)).astype(np.int16)


def pack_probe(sketch: np.ndarray) -> bytes:
    """Pack the two lowest bits of each sketch value into two bit planes."""
    return np.packbits([sketch & 1, sketch & 2]).tobytes()


def probe_hamming_distances(probes: np.ndarray) -> np.ndarray:
    """Count the differing sketch positions for each pair of members in a bucket.

    `probes` is a byte array of shape (buckets, members, bytes).
    """
    low_plane, high_plane = np.split(
        np.moveaxis(probes.view(np.uint64), 2, 0).copy(), 2
    )
    return sum(
        np.bitwise_count(
            (low[:, :, None] ^ low[:, None, :]) | (high[:, :, None] ^ high[:, None, :])
        )
        for low, high in zip(low_plane, high_plane)
    )


def jaccard_similarities(
    sets: list[np.ndarray], left: slice, right: slice
) -> np.ndarray:
    """Compute pairwise Jaccard similarities between `sets[left]` and `sets[right]`.

    Intersection sizes are products of binary indicator matrices, with one column per shingle found in multiple sets.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (doc_freqs > 1)[shingle_ids]
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    batch_ids, columns = np.divmod(
        (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]], _COLUMN_BATCH_SIZE
    )
    intersections = np.zeros((len(sizes[left]), len(sizes[right])))
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        in_batch = batch_ids == batch_id
        indicators = np.zeros((len(sets), columns[in_batch].max() + 1), np.float32)
        indicators[rows[in_batch], columns[in_batch]] = 1
        intersections += indicators[left] @ indicators[right].T
    return intersections / (sizes[left, None] + sizes[None, right] - intersections)
