"""Tests that chunked token counts match the reference tokenizers' counts on the full text."""

from collections import Counter
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfsync.llm.queries import token_counts, tokenizer_path
from shelfsync.llm.token_counts import count_tokens
from tests.llm.support import (
    row_counts,
    edge_case_rows,
    random_text,
    read_sample_rows,
    make_df,
)

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def reference_token_counter(name):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=tokenizer_path(name))
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def chunk_boundary_texts() -> list[str]:
    """Return repetitive texts whose encoding depends on the start offset, and fuzzed boundary-sensitive texts."""
    rng = Random(1)
    fragments = [
        " ",
        "  ",
        "\n",
        "a",
        "ab",
        "'s",
        "=",
        "e\u0301",
        "😀",
        "𠀀",
        "七",
        "12",
        "<s>",
        "<|endoftext|>",
        "İ",
        "▁",
    ]
    repetitive_texts = [
        random_text(rng, 21) + unit * 1_501 + random_text(rng, 90)
        for unit in ("a", " ", "=-", "\n ", "𠀀", "\u0301")
    ]
    fuzz_texts = [
        "".join(
            fragment * rng.choice([1, 1, 2, 7, 40])
            for fragment in rng.choices(fragments, k=150)
        )
        for _ in range(30)
    ]
    return [
        *repetitive_texts,
        *fuzz_texts,
        *(random_text(rng, 400)[:length] for length in (300, 301, 302, 501, 502, 503)),
    ]


@pytest.mark.parametrize(
    "name", [SENTENCEPIECE_MODEL, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunked_counts_match_full_text_counts(spark, name):
    records = [*edge_case_rows(), *enumerate(chunk_boundary_texts())]
    reference_count = reference_token_counter(name)
    counts_df = count_tokens(
        make_df(spark, records), tokenizer_path(name), chunk_chars=301, overlap=100
    )
    expected = Counter(
        (doc_id, len((text or "").encode()), reference_count(text or ""))
        for doc_id, text in records
    )
    assert row_counts(counts_df, "doc_id", "n_bytes", "n_tokens") == expected


def test_widens_overlap_only_for_misaligned_texts(spark):
    plain_text = random_text(Random(2), 4_000)[:20_000]
    records = [
        (1, plain_text),
        (2, plain_text[:9_001] + "=" * 1_000 + plain_text[10_001:]),
    ]
    counts_df = count_tokens(
        make_df(spark, records),
        tokenizer_path(SENTENCEPIECE_MODEL),
        chunk_chars=301,
        overlap=100,
    )
    chunk_counts = {row.doc_id: row.n_chunks for row in counts_df.collect()}
    assert chunk_counts[1] == 100 and 1 < chunk_counts[2] < 30


def test_empty_input_yields_no_counts(spark):
    assert count_tokens(
        make_df(spark, []), tokenizer_path(SENTENCEPIECE_MODEL)
    ).isEmpty()


def test_rejects_invalid_settings(spark):
    with pytest.raises(ValueError, match="overlap"):
        count_tokens(
            make_df(spark, []),
            tokenizer_path(SENTENCEPIECE_MODEL),
            chunk_chars=150,
            overlap=100,
        )
    with pytest.raises(ValueError, match="neither"):
        count_tokens(make_df(spark, []), "vocabulary.txt")


def test_token_counts_query_on_sample_corpus(spark, data_dir):
    reference_count = reference_token_counter(SENTENCEPIECE_MODEL)
    expected = [
        (doc_id, len(text.encode()), reference_count(text))
        for doc_id, text in read_sample_rows(data_dir)
    ]
    actual = row_counts(
        token_counts(spark, data_dir), "doc_id", "n_bytes", "n_tokens", "over_limit"
    )
    assert actual == Counter((*row, row[-1] > 4096) for row in expected)
