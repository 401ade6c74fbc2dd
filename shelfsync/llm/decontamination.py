"""Detect and remove benchmark contamination in a training corpus, using only built-in Spark functions.

A *window* is a word n-gram of a benchmark item; a non-empty item with fewer than n words forms a single window.
Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The windows are broadcast and
the corpus is scanned in place. At each word position, a hash of the next few words is looked up among the window
prefix hashes, and each hit is verified against the full window. Only verified hits are shuffled.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from shelfsync.llm.corpus import (
    ROW_KEY,
    get_broadcast_threshold,
    broadcast_if_small,
    explode_repeats,
    matches_row_key,
    select_keyed_texts,
    exclude_rows,
)
from shelfsync.operators.frames import union_all
from shelfsync.storage import materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_PREFIX_WORDS = 4


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Compute the n-gram overlap of each row of `docs` with `benchmark`, which has `item_id` and `text` columns.

    `hit_words` holds the sorted 1-based positions of the words covered by a matching window, out of `n_words`.
    `item_ids` holds the sorted ids of the matching items, as strings. A row is `contaminated` if it has hits
    covering at least `min_percent` of its words. Null text has no words. Items with a null id produce hits but are
    not listed, and rows that share an item id count as one item. Duplicate documents each get an output row.
    """
    overlap = explode_repeats(
        materialize(_compute_overlap_per_key(docs, benchmark, window_words))
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "hit_words",
        "item_ids",
        _is_contaminated(min_percent).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Return the uncontaminated rows of `docs` with all columns unchanged."""
    return exclude_rows(
        docs,
        _compute_overlap_per_key(docs, benchmark, window_words).filter(
            _is_contaminated(min_percent)
        ),
    )


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return all rows of `docs`, with matched words and their trailing separators removed from `text`."""
    overlap = _compute_overlap_per_key(docs, benchmark, window_words).select(
        *ROW_KEY, "n_words", "hit_words"
    )
    hits = broadcast_if_small(
        materialize(overlap.filter(size("hit_words") > 0)), 96 + 4 * size("hit_words")
    )
    tokens = regexp_extract_all(
        docs["text"], lit(f"[{_SEPARATORS}]*[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0
    )
    kept_positions = array_except(sequence(lit(1), hits["n_words"]), hits["hit_words"])
    # Bind the tokens to a lambda argument so that they are extracted once instead of once per position.
    kept_tokens = transform(
        array(tokens),
        lambda words: transform(kept_positions, lambda i: get(words, i - 1)),
    )
    cleaned = coalesce(
        array_join(when(hits["n_words"] > 0, kept_tokens[0]), ""), docs["text"]
    )
    joined = docs.join(hits, matches_row_key(docs, hits), "left")
    return joined.withColumn("text", cleaned).drop(
        *(hits[name] for name in hits.columns)
    )


def _is_contaminated(min_percent: int) -> Column:
    n_hit = size("hit_words").cast("bigint")
    return (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words").cast("bigint"))


def _tokenize() -> Column:
    lowercased = translate("text", ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(f"[^{_SEPARATORS}]+"), 0).alias("words")


def _build_ngrams(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct n-gram as `window`, with the ids of the `items` that contain it."""
    items = benchmark.select(col("item_id").cast("string"), _tokenize())
    starts = sequence(lit(1), greatest(array_size("words") - window_words + 1, lit(1)))
    windows = items.withColumn("at", explode(starts)).withColumn(
        "window", F.slice("words", "at", window_words)
    )
    return (
        windows.filter(array_size("window") > 0)
        .groupBy("window")
        .agg(collect_set("item_id").alias("items"))
    )


def _compute_overlap_per_key(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Compute the overlap per row key, scanning the corpus once for each broadcast-sized batch of windows."""
    windows = materialize(_build_ngrams(benchmark, window_words))
    strings = concat("window", "items")
    row_bytes = 64 + 16 * size(strings) + octet_length(array_join(strings, ""))
    total_bytes, min_words = windows.agg(
        F.sum(row_bytes), F.min(size("window"))
    ).first()
    n_batches = math.ceil(
        (total_bytes or 1) / get_broadcast_threshold(docs.sparkSession)
    )
    texts = select_keyed_texts(docs)
    prefix_words = min(_PREFIX_WORDS, min_words or 1)
    batch_hits = []
    for batch in range(n_batches):
        scanned = _scan(
            texts,
            windows.filter(pmod(xxhash64("window"), lit(n_batches)) == batch),
            prefix_words,
        )
        batch_hits.append(materialize(scanned.filter("at > 0")) if batch else scanned)
    spans = collect_set(when(col("at") > 0, struct("at", "length")))
    hit_positions = transform(
        spans, lambda span: sequence(span["at"], span["at"] + span["length"] - 1)
    )
    return (
        union_all(batch_hits)
        .groupBy(*ROW_KEY)
        .agg(
            count_if(col("at") == 0).alias("repeats"),
            F.max("n_words").alias("n_words"),
            _sorted_union(hit_positions).alias("hit_words"),
            _sorted_union(collect_set("items")).alias("item_ids"),
        )
    )


def _scan(texts: DataFrame, windows: DataFrame, prefix_words: int) -> DataFrame:
    """Return one row per window match at word position `at`, plus a sentinel row with `at` = 0 for each text."""
    prefixes = windows.select(
        xxhash64(F.slice("window", 1, prefix_words)).alias("opening"),
        size("window").alias("length"),
    ).distinct()
    pos = col("at")
    positions = texts.select(*ROW_KEY, _tokenize()).withColumn(
        "at", explode(sequence(lit(0), size("words")))
    )
    candidates = (
        positions.withColumn(
            "opening", when(pos > 0, xxhash64(F.slice("words", pos, prefix_words)))
        )
        .join(broadcast(prefixes), "opening", "left")
        .filter((pos == 0) | (pos + col("length") - 1 <= size("words")))
    )
    verified = (
        candidates.withColumn(
            "window", when(pos > 0, F.slice("words", pos, col("length")))
        )
        .join(broadcast(windows), "window", "left")
        .filter((pos == 0) | isnotnull("items"))
    )
    return verified.select(
        *ROW_KEY, size("words").alias("n_words"), "at", "length", "items"
    )


def _sorted_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(arrays)))
