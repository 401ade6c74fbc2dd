"""A Bloom filter of document ids, stored as a table of 64-bit words and built and probed with built-in Spark functions.

Each id sets two bits in one word. The filter is much smaller than the rows it represents, so it can be broadcast
even when they cannot, which lets most texts skip the shuffle when joining against those rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, call_function, lit, pmod, xxhash64

from shelfsync.storage import materialize

_WORD_ROW_BYTES = 32
# The false positive rate is about 2% at the target load and 40% at the maximum load.
_IDS_PER_WORD = 4
_MAX_IDS_PER_WORD = 32


def split_by_bloom_filter(
    docs: DataFrame, lookup: DataFrame, most_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into rows whose `doc_id` may be in `lookup` and rows whose id is definitely not.

    Null is treated as a regular id. If a filter of `most_bytes` would be saturated, all rows go in the first result.
    """
    n_ids = lookup.count()
    n_words = min(n_ids // _IDS_PER_WORD + 1, most_bytes // _WORD_ROW_BYTES)
    if n_ids >= n_words * _MAX_IDS_PER_WORD:
        return docs, docs.limit(0)
    word_index, mask = _word_index_and_mask(lookup["doc_id"], n_words)
    bloom_filter = broadcast(
        materialize(
            lookup.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
        )
    )
    word_index, mask = _word_index_and_mask(docs["doc_id"], n_words)
    might_contain = (word_index == bloom_filter["word"]) & (
        bloom_filter["bits"].bitwiseAND(mask) == mask
    )
    return docs.join(bloom_filter, might_contain, "left_semi"), docs.join(
        bloom_filter, might_contain, "left_anti"
    )


def _word_index_and_mask(doc_id: Column, n_words: int) -> tuple[Column, Column]:
    """Return the word index and bit mask for an id."""

    def hash_to_bucket(seed: int, n_buckets: int) -> Column:
        return pmod(xxhash64(lit(seed), doc_id.cast("bigint")), lit(n_buckets))

    one = lit(1).cast("bigint")
    first, second = (
        call_function("shiftleft", one, hash_to_bucket(seed, 64).cast("int"))
        for seed in (1, 2)
    )
    return hash_to_bucket(0, n_words), first.bitwiseOR(second)
