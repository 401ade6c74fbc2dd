"""Word and n-gram hashing that is deterministic across processes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_IS_WORD_BYTE = [code >= 128 or chr(code).isalnum() for code in range(256)]
_SEPARATORS_TO_SPACES = bytes(
    code if in_word else 32 for code, in_word in enumerate(_IS_WORD_BYTE)
)
_WORD_BYTES_TO_SPACES = bytes(
    32 if in_word else code for code, in_word in enumerate(_IS_WORD_BYTE)
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def split_words(text: str) -> list[bytes]:
    """Tokenize `text` into runs of ASCII letters, digits and non-ASCII characters."""
    return text.encode().translate(_SEPARATORS_TO_SPACES).split()


def split_symbols(text: str) -> list[bytes]:
    """Return the runs of punctuation that `split_words` discards."""
    return text.encode().translate(_WORD_BYTES_TO_SPACES).split()


def hash_values(values: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a hash for each n-gram of `size` consecutive `hashes`."""
    count = max(0, len(hashes) - size + 1)
    ngrams = hashes[:count]
    for offset in range(1, size):
        ngrams = ngrams * _GOLDEN + hashes[offset : offset + count]
    return ngrams


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    return np.unique(values, return_counts=True)
