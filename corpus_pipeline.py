"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. All stages except the last
filter `docs` without modifying rows, and preserve any extra columns. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from shelfsync.llm.decontamination import drop_contaminated
from shelfsync.llm.exact_dedup import drop_exact_duplicates
from shelfsync.llm.jaccard_join import drop_near_duplicates
from shelfsync.llm.language_id import drop_rejected
from shelfsync.llm.pattern_packing import pack_documents
from shelfsync.llm.queries import (
    language_model,
    read_corpus,
    read_side_table,
    training_format,
)
from shelfsync.session import build_session
from shelfsync.storage import ScratchFolder, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not close to any language in the `lang` column."""
    return drop_rejected(docs, language_model(docs))


def keep_one_per_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping one row with the largest id. Null text counts as empty; null ids sort lowest."""
    return drop_exact_duplicates(docs)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Null text counts as empty; null ids sort last."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Keeps documents with no words and does not deduplicate."""
    return drop_contaminated(docs, read_side_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Null or empty text yields only the EOS token."""
    return pack_documents(docs, training_format())


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_per_text),
    ("near_dedup", keep_one_per_class),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each output as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        scratch_dir = ScratchFolder(spark)
        with scratch_scope():
            docs = scratch_dir.store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the places of the packed pieces"
    )
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
