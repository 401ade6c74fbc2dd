"""Entry points that run each operator with production settings, given a SparkSession and a data directory.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, quality), `benchmark` (item_id, text) and `pages`
(page_id, url, html). Tokenizer files are read from `tokenizer_dir`, falling back to the `TOKENIZER_DIR` environment
variable.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from shelfsync.llm import warc
from shelfsync.llm.corpus import ROW_KEY, select_keyed_texts, expand_results_per_row
from shelfsync.llm.decontamination import compute_benchmark_overlap
from shelfsync.llm.exact_dedup import find_exact_duplicates
from shelfsync.llm.jaccard_join import jaccard_join
from shelfsync.llm.language_id import LanguageModel, train_language_model
from shelfsync.llm.pattern_packing import pack_documents
from shelfsync.llm.quality import train_quality_model
from shelfsync.llm.sampling import in_fold
from shelfsync.llm.span_dedup import remove_repeated_spans
from shelfsync.llm.token_counts import count_tokens
from shelfsync.llm.token_shards import read_sequences, write_token_shards
from shelfsync.llm.tokenizing import SequenceFormat
from shelfsync.operators.keyed import lookup_join
from shelfsync.sources.tables import ensure_parallelism, table_path
from shelfsync.storage import ScratchFolder

CONTEXT_TOKENS = 4096
END_ID = 1
MIN_QUALITY_SCORE = 0.3

# (number of folds, index of the fold held out from training)
_QUALITY_HOLDOUT = (5, 0)
_LANGUAGE_HOLDOUT = (4, 2)


def read_side_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return ensure_parallelism(
        read_side_table(spark, data_dir, table_name), table_path(data_dir, table_name)
    )


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Give tokenizer_dir, or set TOKENIZER_DIR to the folder that holds {filename}."
        )
    return os.path.join(folder, filename)


def training_format(tokenizer_dir: str | None = None) -> SequenceFormat:
    return SequenceFormat(
        tokenizer_path("word_bpe_49k.json", tokenizer_dir), END_ID, CONTEXT_TOKENS
    )


def language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on `docs`, holding out a quarter of them."""
    return train_language_model(docs.filter(~in_fold(*_LANGUAGE_HOLDOUT)))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = count_tokens(
        read_corpus(spark, data_dir),
        tokenizer_path("piece_bpe_32k.model", tokenizer_dir),
    )
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit"), "n_chunks"
    )


def pattern_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_documents(read_corpus(spark, data_dir), training_format(tokenizer_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and how many documents share 80% of its five-word shingles."""
    return expand_results_per_row(jaccard_join(read_corpus(spark, data_dir))).drop(
        "text_tag"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its canonical document, duplicate group size, and the SHA-256 digest of its text."""
    docs = read_corpus(spark, data_dir)
    digests = (
        select_keyed_texts(docs)
        .select(*ROW_KEY, sha2("text", 256).alias("text_sha256"))
        .distinct()
    )
    return lookup_join(
        expand_results_per_row(find_exact_duplicates(docs)), digests, ROW_KEY, "inner"
    ).drop("text_tag")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a count and digest of the matched items."""
    overlap = compute_benchmark_overlap(
        read_corpus(spark, data_dir), read_side_table(spark, data_dir, "benchmark")
    )
    return overlap.select(
        "doc_id",
        col("n_words").cast("bigint"),
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives to `folder` (default: a scratch folder), then read them back and index them."""
    chunks = warc.page_chunks(
        read_corpus(spark, data_dir, "pages"), datetime.now(timezone.utc)
    )
    archives = warc.write_archives(chunks, folder or ScratchFolder(spark).uri)
    return warc.page_index(warc.read_chunks(archives))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a fifth of the labels from training."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(*_QUALITY_HOLDOUT)
    labels = read_side_table(spark, data_dir, "labels").filter(~held_out)
    model = train_quality_model(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score(spark).alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def token_shards(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write packed token ids to `folder` (default: a scratch folder), then read back and summarize each sequence."""
    seq_format = training_format(tokenizer_dir)
    shards = write_token_shards(
        read_corpus(spark, data_dir), folder or ScratchFolder(spark).uri, seq_format
    )
    return read_sequences(shards).select(
        "shard",
        "row",
        "n_tokens",
        "cu_seqlens",
        "doc_ids",
        "pieces",
        crc32("input_ids").alias("input_ids_crc32"),
        crc32("position_ids").alias("position_ids_crc32"),
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the sentence spans that already occur earlier in the corpus."""
    return remove_repeated_spans(read_corpus(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, cosine similarity, and whether it is rejected as an outlier."""
    docs = read_corpus(spark, data_dir)
    prediction = language_model(docs).verdict(spark).alias("verdict")
    scored = docs.select(
        "doc_id", in_fold(*_LANGUAGE_HOLDOUT).alias("held_out"), prediction
    )
    return scored.select("doc_id", "held_out", "verdict.*").withColumnRenamed(
        "lang", "lang_pred"
    )
