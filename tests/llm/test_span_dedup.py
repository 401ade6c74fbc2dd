"""Tests span deduplication against a brute-force lookup of each sentence span among all earlier spans."""

from collections import Counter
from itertools import combinations
from random import Random

from shelfsync.llm.queries import repeated_span_removal
from shelfsync.llm.span_dedup import SpanRule, remove_repeated_spans, split_sentences
from tests.llm.support import (
    NO_BROADCASTS,
    row_counts,
    random_words,
    edge_case_rows,
    reference_split_words,
    read_sample_rows,
    make_df,
)
from tests.support import settings


def brute_force(documents: list[list[str]], rule: SpanRule) -> list[str]:
    seen, cleaned = set(), []
    for sentences in documents:
        duplicate_indices = set()
        for start, end in combinations(range(len(sentences) + 1), 2):
            span = "".join(sentences[start:end])
            word_count = len(reference_split_words(span))
            if word_count >= rule.enough_words or (
                word_count >= rule.least_words and end - start >= rule.sentences
            ):
                duplicate_indices.update(range(start, end) if span in seen else ())
                seen.add(span)
        cleaned.append(
            "".join(
                sentence
                for i, sentence in enumerate(sentences)
                if i not in duplicate_indices
            )
        )
    return cleaned


def test_sentence_span_dedup_matches_brute_force(spark):
    rng = Random(11)
    pool = [
        " ".join(random_words(rng, rng.choice([1, 2, 5, 9, 16, 31]))) + ". "
        for _ in range(60)
    ]
    spans = [
        pool[start : start + rng.randint(1, 7)]
        for start in rng.choices(range(60), k=600)
    ]
    documents = [sum(rng.sample(spans, rng.randint(1, 5)), []) for _ in range(60)] + [
        pool[:6]
    ] * 30
    docs_df = make_df(spark, enumerate(map("".join, documents)))
    for rule, conf in [(SpanRule(), {}), (SpanRule(2, 1, 1_000), NO_BROADCASTS)]:
        with settings(spark, conf):
            actual = row_counts(remove_repeated_spans(docs_df, rule), "doc_id", "text")
        assert actual == Counter(enumerate(brute_force(documents, rule)))


def test_removes_long_duplicate_passage_starting_and_ending_mid_sentence(spark):
    rng, records, expected = Random(12), [], []
    for lengths in [
        (51,),
        (25, 26),
        (20, 11, 20),
        (18, 5, 5, 5, 18),
        (50,),
        (20, 9, 20),
    ]:
        passage = ". ".join(" ".join(random_words(rng, length)) for length in lengths)
        earlier = f"First came {passage} as new."
        later = f"Then {passage} (once more)."
        doc_id = len(records)
        records += [(doc_id, earlier), (doc_id + 1, later)]
        deduped = (
            "Then (once more).",
            len(lengths[1:-1]),
            len(passage) + 1,
            ((5, len(passage) + 6),),
        )
        expected += [
            (doc_id, earlier, 0, 0, ()),
            (doc_id + 1, *(deduped if sum(lengths) >= 50 else (later, 0, 0, ()))),
        ]
    assert (
        sorted(row_counts(remove_repeated_spans(make_df(spark, records)))) == expected
    )


def test_word_window_dedup_matches_brute_force(spark):
    rng = Random(13)
    pool = random_words(rng, 3_000)
    spans = [
        pool[start : start + rng.randint(30, 120)]
        for start in rng.choices(range(3_000), k=150)
    ]
    documents = [sum(rng.choices(spans, k=rng.randint(1, 4)), []) for _ in range(80)]
    documents += [
        ["la"] * 51,
        random_words(rng, 7) * 20,
        random_words(rng, 55) * 2,
        *documents[:5],
    ]
    seen, expected = set(), []
    for words in documents:
        duplicate_indices = set()
        for start in range(len(words) - 49):
            window = tuple(words[start : start + 50])
            duplicate_indices.update(range(start, start + 50) if window in seen else ())
            seen.add(window)
        expected.append(
            "".join(
                f"{word} " for i, word in enumerate(words) if i not in duplicate_indices
            )
        )
    # Append the document ID so that each text is a unique sentence.
    docs_df = make_df(
        spark,
        [
            (doc_id, f"{' '.join(words)} {doc_id}")
            for doc_id, words in enumerate(documents)
        ],
    )
    for conf in [{}, NO_BROADCASTS]:
        with settings(spark, conf):
            actual = row_counts(remove_repeated_spans(docs_df), "doc_id", "text")
        assert actual == Counter(
            (doc_id, f"{text}{doc_id}") for doc_id, text in enumerate(expected)
        )


def test_ignores_case_and_spacing_and_preserves_line_breaks(spark):
    records = [
        (2, "Intro é. A B!  c, d?\nEnd."),
        (1, "a b. C d."),
        (3, "x. y. z.\nx. y.\nz"),
        (4, "a b. e. c d."),
    ]
    cleaned_df = remove_repeated_spans(make_df(spark, records), SpanRule(2, 1, 100))
    assert sorted(row_counts(cleaned_df)) == [
        (1, "a b. C d.", 0, 0, ()),
        (2, "Intro é. \nEnd.", 2, 11, ((9, 20),)),
        (3, "x. y. z.\n", 3, 7, ((9, 16),)),
        (4, "a b. e. c d.", 0, 0, ()),
    ]


def test_splits_sentences_on_terminal_punctuation_and_line_breaks():
    text = 'It is 3.5 m... "Really?" Yes\n---\n七。八。 End'
    ends, _ = split_sentences(text)
    actual = [text[start:end] for start, end in zip([0, *ends], ends)]
    assert actual == [
        "It is 3.5 m... ",
        '"Really?" ',
        "Yes\n",
        "---\n七。",
        "八。 ",
        "End",
    ]


def test_preserves_edge_case_rows_except_duplicate_with_null_id(spark):
    records = edge_case_rows()
    duplicate_texts = {text for doc_id, text in records if doc_id == 906}
    expected = [
        (doc_id, "" if doc_id is None and text in duplicate_texts else text or "")
        for doc_id, text in records
    ]
    assert row_counts(
        remove_repeated_spans(make_df(spark, records)), "doc_id", "text"
    ) == Counter(expected)


def test_empty_input_yields_no_rows(spark):
    assert remove_repeated_spans(make_df(spark, [])).isEmpty()


def test_query_empties_later_duplicates_and_removes_only_reported_spans(
    spark, data_dir
):
    cleaned_by_id = {
        row.doc_id: row for row in repeated_span_removal(spark, data_dir).collect()
    }
    seen = set()
    for doc_id, text in sorted(read_sample_rows(data_dir)):
        row = cleaned_by_id.pop(doc_id)
        bounds = [0, *(bound for span in row.removed for bound in span), len(text)]
        assert row.text == "".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        if text in seen and len(reference_split_words(text)) >= SpanRule().enough_words:
            assert not reference_split_words(row.text)
        seen.add(text)
    assert not cleaned_by_id
