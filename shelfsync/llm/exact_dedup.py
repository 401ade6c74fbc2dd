"""Exact text deduplication using polynomial fingerprints and byte-level verification.

The fingerprint of bytes x is the sum of x[i] * base ** i modulo a prime. A text's fingerprint is therefore the sum
of its chunks' fingerprints, each multiplied by base ** offset, so the chunks of a large text can be hashed on any
executor and in any order. Only fingerprints are grouped. Texts that share one are then compared with the group's
canonical text as a stream of chunk pairs, so a hash collision never drops a document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from shelfsync.llm.corpus import (
    ROW_KEY,
    split_into_byte_chunks,
    filter_kept_rows,
    select_keyed_texts,
    join_stored,
)
from shelfsync.llm.tasks import map_rows
from shelfsync.operators.frames import union_all
from shelfsync.operators.keyed import lookup_join
from shelfsync.storage import ScratchFolder, materialize, scratch_scope

# One (base, prime modulus) pair per fingerprint component. The values fit in 31 bits so that sums fit in 64.
POLYNOMIALS = ((1_226_874_159, 2_147_483_647), (742_938_285, 2_147_483_629))

_COMPARISONS_PER_SALT = 64


def find_exact_duplicates(
    docs: DataFrame,
    chunk_bytes: int = 32_768,
    polynomials: Sequence[tuple[int, int]] = POLYNOMIALS,
) -> DataFrame:
    """Return each row key with its `repeats`, its duplicate group's `keep_id` and `group_size`, and a `kept` flag.

    Texts are compared byte for byte, and null equals empty. Each group keeps its largest `doc_id`; a null id is
    kept only if there is no other. Use `corpus.expand_results_per_row` to get one row per input row.
    """
    texts = select_keyed_texts(docs)
    output_folder = ScratchFolder(docs.sparkSession)
    with scratch_scope():
        pending, resolved = (
            materialize(compute_fingerprints(docs, chunk_bytes, polynomials)),
            [],
        )
        while True:
            candidates = materialize(_with_canonical_keys(pending))
            collisions = materialize(
                _find_mismatched_candidates(
                    texts, candidates.filter("candidates > 1"), chunk_bytes
                )
            )
            if collisions.isEmpty():
                break
            resolved.append(lookup_join(candidates, collisions, ROW_KEY, "left_anti"))
            pending = materialize(
                lookup_join(pending, collisions, ROW_KEY, "left_semi")
            )
        verified = union_all([candidates, *resolved])
        group_sizes = verified.groupBy("keep_id", "keep_tag").agg(
            F.sum("repeats").alias("group_size")
        )
        results = lookup_join(
            verified, group_sizes.hint("merge"), ["keep_id", "keep_tag"], "inner"
        )
        return output_folder.store(
            results.select(*ROW_KEY, "repeats", "keep_id", "group_size", "kept")
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` by text, keeping the row with the largest `doc_id` and preserving all columns."""
    return filter_kept_rows(docs, find_exact_duplicates(docs))


def compute_fingerprints(
    docs: DataFrame,
    chunk_bytes: int,
    polynomials: Sequence[tuple[int, int]] = POLYNOMIALS,
) -> DataFrame:
    """Return each row key with its `repeats` and a `fingerprint`: the byte length plus one hash per polynomial."""
    if not 0 < chunk_bytes <= 1 << 24:
        raise ValueError("A chunk must have between 1 byte and 16 MiB.")

    def hash_chunks(chunks: Iterator[tuple]) -> Iterator[tuple]:
        powers = np.array(
            [_modular_powers(base, prime, chunk_bytes) for base, prime in polynomials]
        )
        for *key, chunk_no, data in chunks:
            sums = (powers[:, : len(data)] @ np.frombuffer(data, np.uint8)).tolist()
            offset = chunk_no * chunk_bytes
            shifted = [
                part * pow(base, offset, prime) % prime
                for part, (base, prime) in zip(sums, polynomials)
            ]
            yield *key, chunk_no, shifted

    texts = select_keyed_texts(docs)
    is_large = octet_length("text") > chunk_bytes
    rebalanced = split_into_byte_chunks(
        texts.filter(is_large), "text", chunk_bytes
    ).hint("rebalance", "doc_id", "chunk_no")
    chunks = split_into_byte_chunks(
        texts.filter(~is_large), "text", chunk_bytes
    ).unionByName(rebalanced)
    hashed = map_rows(
        chunks,
        hash_chunks,
        "doc_id long, text_tag long, n_bytes long, chunk_no int, parts array<long>",
    )
    parts = {f"part_{index}": col("parts")[index] for index in range(len(polynomials))}
    distinct_chunks = (
        hashed.withColumns(parts)
        .groupBy(*ROW_KEY, "n_bytes", "chunk_no", *parts)
        .count()
    )
    totals = (F.sum(part) % prime for part, (_, prime) in zip(parts, polynomials))
    return distinct_chunks.groupBy(*ROW_KEY).agg(
        F.max("count").alias("repeats"),
        array(F.max("n_bytes"), *totals).alias("fingerprint"),
    )


@lru_cache(maxsize=8)
def _modular_powers(base: int, prime: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.append(powers, powers * pow(base, len(powers), prime) % prime)
    return powers[:count]


def _with_canonical_keys(df: DataFrame) -> DataFrame:
    """Add the number of `candidates` that share each row's fingerprint, and the key of their canonical row."""
    canonical = F.max(struct(*ROW_KEY))
    groups = df.groupBy("fingerprint").agg(
        F.count("*").alias("candidates"),
        canonical["doc_id"].alias("keep_id"),
        canonical["text_tag"].alias("keep_tag"),
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")) & (
        col("text_tag") == col("keep_tag")
    )
    # Force a sort-merge join: there is nearly one group per row, regardless of Spark's size estimate.
    return (
        lookup_join(df, groups.hint("merge"), ["fingerprint"], "inner")
        .withColumn("kept", is_kept)
        .drop("fingerprint")
    )


def _find_mismatched_candidates(
    texts: DataFrame, candidates: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return the keys of the `candidates` that differ from their canonical text in any chunk.

    Large groups are salted, and the canonical text's chunks are replicated to every salt.
    """
    candidate_texts = join_stored(texts, candidates.drop("repeats"), 96, "inner")
    chunks = materialize(
        split_into_byte_chunks(candidate_texts, "text", chunk_bytes).dropDuplicates(
            [*ROW_KEY, "chunk_no"]
        )
    )
    n_salts = ceil(col("candidates") / _COMPARISONS_PER_SALT)
    join_keys = ["keep_id", "keep_tag", "chunk_no", "salt"]
    canonical = chunks.filter("kept").withColumn(
        "salt", explode(sequence(lit(0).cast("bigint"), n_salts - 1))
    )
    copies = chunks.filter("not kept").withColumn(
        "salt", pmod(xxhash64(*ROW_KEY), n_salts)
    )
    # Prevent an automatic broadcast: chunks can be much larger in memory than on disk.
    paired = lookup_join(
        copies,
        canonical.select(*join_keys, col("data").alias("original")).hint("merge"),
        join_keys,
        "inner",
    )
    return paired.filter("data != original").select(*ROW_KEY).distinct()
