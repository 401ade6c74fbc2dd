"""Test helpers and small corpora. All generated text is synthetic."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfsync.llm.corpus import BROADCAST_BYTES_SETTING

# Column names the operators use internally, plus one that is not a valid unquoted identifier.
CONFLICTING_COLUMNS = (
    "text_tag repeats repeat kept keep_id row n_bytes chunk_no data whole words at window length n_words hit_words "
    "count label turn cluster size digest first ties role set_id numbers score rejected a.b"
).split()

NO_BROADCASTS = {
    BROADCAST_BYTES_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

SYLLABLES = {
    "north": "th er on an ing st ou re ed wh".split(),
    "south": "ci ón ga ll os ez ña do mi que".split(),
    "east": "ка ро ми ст но ве жи ль ду ша".split(),
    "isle": "ku ii pp ää yv kk jy uu äk vy".split(),
}


def random_words(rng: Random, num_words: int, language: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def random_text(rng: Random, num_words: int, language: str = "north") -> str:
    """Generate `num_words` random words with punctuation and line breaks."""
    separators = rng.choices([" ", ", ", ". ", ".\n"], [24, 2, 3, 1], k=num_words)
    return (
        "".join(
            word + sep
            for word, sep in zip(random_words(rng, num_words, language), separators)
        ).rstrip(" ,.\n")
        + "."
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, duplicates, and IDs shared by different texts."""
    rng = Random(0)
    duplicate_text = random_text(rng, 60)
    long_text = random_text(rng, 15_000)
    return [
        (901, None),
        (902, ""),
        (902, None),
        (903, " \n\t"),
        (904, "?! ..."),
        (905, "one"),
        (906, duplicate_text),
        (906, duplicate_text),
        (906, random_text(rng, 40)),
        (None, duplicate_text),
        (None, random_text(rng, 30)),
        (None, None),
        (907, long_text),
        (-908, "İstanbul ΣΊΣΥΦΟΣ e\u0301 \u0301\x00 😀𠀀 七。<s></s> <|endoftext|>x"),
    ]


def make_df(
    spark: SparkSession,
    records: Iterable[tuple],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Build a three-partition DataFrame, adding each of `CONFLICTING_COLUMNS` that is not already in the schema."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, record)) for record in records], to_arrow_schema(struct)
    )
    extra_columns = [
        lit(name).alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in struct.names
    ]
    return (
        spark.createDataFrame(table, struct).repartition(3).select("*", *extra_columns)
    )


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each row over `columns` (all by default) for order-independent comparison."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def assert_passthrough_and_count_rows(
    result_df: DataFrame, input_df: DataFrame
) -> Counter:
    """Assert that a filter preserved the schema and passthrough columns, then count its (doc_id, text) pairs."""
    assert result_df.dtypes == input_df.dtypes
    rows = result_df.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return Counter((row.doc_id, row.text) for row in rows)


def reference_split_words(text: str | None) -> list[str]:
    return re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text or "")


def read_sample_rows(
    data_dir: str, table: str = "documents", columns: tuple = ("doc_id", "text")
) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_matches_duckdb(result_df: DataFrame, data_dir: str, query: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(query)
        assert result_df.columns == expected.columns
        assert row_counts(result_df) == Counter(expected.fetchall())
