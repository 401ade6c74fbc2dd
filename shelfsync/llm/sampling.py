"""Deterministic hash-based sampling of training rows, unaffected by retries or partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, crc32, lit, pmod, xxhash64

_HASH_BUCKETS = 1 << 53


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def in_sample(fraction: Column, *columns: str) -> Column:
    """Return a predicate selecting about `fraction` of the distinct values of `columns`, or all if `fraction >= 1`."""
    return (
        pmod(xxhash64(lit("sample"), *columns), lit(_HASH_BUCKETS))
        < fraction * _HASH_BUCKETS
    )
