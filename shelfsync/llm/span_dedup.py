"""Deduplicate passages across a corpus using sliding sentence spans and sliding word windows.

Every sentence starts one span and ends one, where a span is the shortest run of sentences that is long enough not to
recur by chance. These spans also cover any longer duplicate run. Sentences are compared by their lowercased words,
and spans by a 64-bit hash. Only the hashes are shuffled until the rows containing duplicates are known.

A duplicate passage may start or end mid-sentence and contain no complete span, so all long word windows are compared
as well, regardless of sentence boundaries.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, collect_set, inline, posexplode, size

from shelfsync.llm.corpus import ROW_KEY, id_sort_key, select_keyed_texts, join_stored
from shelfsync.llm.hashing import hash_values, split_words, unique_counts
from shelfsync.llm.passages import Windows
from shelfsync.llm.tasks import map_rows
from shelfsync.operators.frames import union_all
from shelfsync.operators.keyed import lookup_join
from shelfsync.storage import ScratchFolder, materialize, scratch_scope

# Terminal punctuation and any closing quotes followed by whitespace, CJK terminal punctuation, or a line break.
_SENTENCE_END = re.compile(r"[.!?…。！？\n](?:(?<=[。！？\n])\s*|[\"'”’»)\]]*\s+)")
# A word as defined by `split_words`, including any leading punctuation.
_WORD = re.compile(r"(?:(?<!\S)[!-/:-@\[-`{-~]+)?[0-9A-Za-z\x80-\U0010ffff]+")

_MATCH_TYPES = ("spans", "stretches", "windows")


@dataclass(frozen=True)
class SpanRule:
    """Minimum match lengths. A span needs `sentences` sentences and `least_words` words, or just `enough_words` words.

    A passage of `passage_words` words qualifies regardless of sentence boundaries.
    """

    sentences: int = 3
    least_words: int = 20
    enough_words: int = 30
    passage_words: int = 50

    def spans(self, word_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each span's start and exclusive end sentence index, in order, given per-sentence `word_counts`."""
        count = len(word_counts)
        starts, ends = self._shortest_runs(word_counts)
        rev_starts, rev_ends = self._shortest_runs(word_counts[::-1])
        packed_spans = np.append(
            starts * (count + 1) + ends,
            (count - rev_ends) * (count + 1) + count - rev_starts,
        )
        return np.divmod(unique_counts(packed_spans)[0], count + 1)

    def _shortest_runs(self, word_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.arange(len(word_counts))
        offsets = np.append(0, np.cumsum(word_counts))
        multi_sentence_ends = np.maximum(
            starts + self.sentences,
            np.searchsorted(offsets, offsets[:-1] + self.least_words),
        )
        ends = np.minimum(
            multi_sentence_ends,
            np.searchsorted(offsets, offsets[:-1] + self.enough_words),
        )
        in_bounds = ends <= len(word_counts)
        return starts[in_bounds], ends[in_bounds]


def split_sentences(text: str) -> tuple[list[int], list[list[bytes]]]:
    """Return the end offset and words of each sentence. Fragments without words are merged into the next sentence."""
    ends, sentences, start = [], [], 0
    for end in [*(match.end() for match in _SENTENCE_END.finditer(text)), len(text)]:
        if words := split_words(text[start:end].lower()):
            ends.append(end)
            sentences.append(words)
        start = end
    return ends, sentences


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return each row's `doc_id` and `text`, removing sentence spans and long passages seen earlier in the corpus.

    Occurrences are ordered by `doc_id` (nulls last) and then by position, so duplicates within a text are removed too.
    `removed` lists the `start` and `end` character offsets of each removed range in the original text;
    `removed_sentences` and `removed_chars` are the totals. A partially matched sentence keeps its remaining words and
    is not counted; it is left intact if only one word would be removed. Null and fully removed texts are returned as
    empty strings. Rows with the same id and text are treated as one document and get the same result.
    """

    def deduplicate_texts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, *duplicates in rows:
            yield (
                (doc_id, *_remove_spans(text, *duplicates, rule))
                if any(duplicates)
                else (doc_id, text, 0, 0, [])
            )

    texts = select_keyed_texts(docs)
    joined = join_stored(
        texts,
        _find_duplicate_spans(texts, rule),
        128 + 4 * sum(map(size, _MATCH_TYPES)),
        "left",
    )
    return map_rows(
        joined.select("doc_id", "text", *_MATCH_TYPES),
        deduplicate_texts,
        "doc_id long, text string, removed_sentences long, removed_chars long, "
        "removed array<struct<start: long, end: long>>",
    )


def _find_duplicate_spans(texts: DataFrame, rule: SpanRule) -> DataFrame:
    """Return the indexes of duplicate `spans`, `stretches` and remaining `windows` for each row key that has any."""

    def hash_texts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *key, text in rows:
            _, sentences = split_sentences(text)
            windows = _build_windows(sentences, rule)
            yield *key, _span_hashes(
                sentences, rule
            ), windows.stretch_hashes(), windows.anchors

    output_folder = ScratchFolder(texts.sparkSession)
    with scratch_scope():
        schema = "doc_id long, text_tag long, spans array<long>, stretches array<long>, anchors array<long>"
        hashed = materialize(map_rows(texts, hash_texts, schema))
        spans = _filter_duplicated_keys(
            hashed.select(*ROW_KEY, posexplode("spans").alias("number", "hash")), "hash"
        )
        pairs = hashed.select(
            *ROW_KEY,
            posexplode(arrays_zip("stretches", "anchors")).alias("number", "pair"),
        )
        anchored = pairs.selectExpr(
            *ROW_KEY, "number", "pair.stretches as hash", "pair.anchors as anchor"
        )
        stretches = _filter_duplicated_keys(anchored, "anchor")
        first_stretches = materialize(_first_occurrences(stretches, "hash", "anchor"))
        partial_candidates = _filter_duplicated_keys(
            first_stretches.select("first.*", "anchor"), "anchor"
        )
        windows = _filter_duplicated_keys(
            _expand_to_windows(partial_candidates, texts, rule), "hash"
        )
        matches = [
            _later_occurrences(spans, _first_occurrences(spans, "hash")),
            _later_occurrences(stretches, first_stretches),
            _later_occurrences(windows, _first_occurrences(windows, "hash")),
        ]
        duplicates = union_all(
            [
                df.select(*ROW_KEY, col("number").alias(kind))
                for kind, df in zip(_MATCH_TYPES, matches)
            ]
        )
        return output_folder.store(
            duplicates.groupBy(*ROW_KEY).agg(
                *(collect_set(kind).alias(kind) for kind in _MATCH_TYPES)
            )
        )


def _filter_duplicated_keys(occurrences: DataFrame, key: str) -> DataFrame:
    """Materialize and return the occurrences whose `key` appears more than once."""
    duplicate_keys = occurrences.groupBy(key).count().filter("count > 1").select(key)
    return materialize(lookup_join(occurrences, duplicate_keys, [key], "left_semi"))


def _first_occurrences(occurrences: DataFrame, *keys: str) -> DataFrame:
    return occurrences.groupBy(*keys).agg(
        F.min(id_sort_key(*ROW_KEY, "number")).alias("first")
    )


def _later_occurrences(
    occurrences: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    joined = lookup_join(
        occurrences, first_occurrences, first_occurrences.drop("first").columns, "inner"
    )
    return joined.filter(id_sort_key(*ROW_KEY, "number") != col("first"))


def _expand_to_windows(
    stretches: DataFrame, texts: DataFrame, rule: SpanRule
) -> DataFrame:
    """Return the row key, `number` and `hash` of every window in `stretches`."""

    def hash_windows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *key, text, stretch_indexes in rows:
            windows = _build_windows(split_sentences(text)[1], rule)
            window_indexes = windows.within(stretch_indexes)
            yield *key, window_indexes.astype(np.int32), windows.hashes[window_indexes]

    stretches_by_doc = materialize(
        stretches.groupBy(*ROW_KEY).agg(collect_set("number").alias("chosen"))
    )
    joined = join_stored(
        texts, stretches_by_doc, 96 + 4 * size("chosen"), "inner"
    ).select(*ROW_KEY, "text", "chosen")
    schema = "doc_id long, text_tag long, number array<int>, hash array<long>"
    hashed = materialize(map_rows(joined, hash_windows, schema))
    return hashed.select(*ROW_KEY, inline(arrays_zip("number", "hash")))


def _word_counts(sentences: list[list[bytes]]) -> np.ndarray:
    return np.fromiter(map(len, sentences), np.int64, len(sentences))


def _build_windows(sentences: list[list[bytes]], rule: SpanRule) -> Windows:
    return Windows(list(chain.from_iterable(sentences)), rule.passage_words)


def _span_hashes(sentences: list[list[bytes]], rule: SpanRule) -> np.ndarray:
    starts, ends = rule.spans(_word_counts(sentences))
    hashes = (
        hash_values([b" ".join(words) for words in sentences]).astype("<u8").tobytes()
    )
    return hash_values(
        [
            hashes[8 * start : 8 * end]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
    ).view(np.int64)


def _remove_spans(
    text: str,
    spans: list[int],
    stretches: list[int],
    windows: list[int],
    rule: SpanRule,
) -> tuple[str, int, int, list[tuple[int, int]]]:
    sentence_ends, sentences = split_sentences(text)
    word_counts = _word_counts(sentences)
    char_bounds = [0, *sentence_ends]
    word_bounds = np.append(0, np.cumsum(word_counts))

    @lru_cache(maxsize=1)
    def get_word_starts(sentence: int) -> list[int]:
        return [
            match.start()
            for match in _WORD.finditer(
                text, char_bounds[sentence], char_bounds[sentence + 1]
            )
        ]

    def get_char_offset(word: int) -> int:
        sentence = int(word_bounds.searchsorted(word, "right")) - 1
        return (
            char_bounds[sentence]
            if word == word_bounds[sentence]
            else get_word_starts(sentence)[word - word_bounds[sentence]]
        )

    passage_starts = np.array(windows, np.int64)
    if stretches:
        passage_starts = np.append(
            passage_starts, _build_windows(sentences, rule).within(stretches)
        )
    starts, ends = (
        word_bounds[boundaries[spans]] for boundaries in rule.spans(word_counts)
    )
    starts = np.append(starts, passage_starts)
    ends = np.append(ends, passage_starts + rule.passage_words)
    covered = (
        np.cumsum(
            np.bincount(starts, minlength=word_bounds[-1] + 1)
            - np.bincount(ends, minlength=word_bounds[-1] + 1)
        )
        > 0
    )
    covered_counts = np.add.reduceat(covered[:-1], word_bounds[:-1])
    # Ignore one-word partial matches: unrelated sentences next to a passage often start or end with the same word.
    covered[:-1] &= np.repeat(
        (covered_counts > 1) | (covered_counts == word_counts), word_counts
    )
    retained_parts, removed_ranges, cursor = [], [], 0
    for start_word, end_word in (
        np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2).tolist()
    ):
        start = get_char_offset(start_word)
        end = get_char_offset(end_word)
        # Preserve the line break when a removed range starts mid-line and runs to the end of a line.
        if start and text[start - 1] != "\n" and text[end - 1] == "\n":
            end -= 1
        retained_parts.append(text[cursor:start])
        removed_ranges.append((start, end))
        cursor = end
    cleaned = "".join([*retained_parts, text[cursor:]])
    return (
        cleaned,
        int((covered_counts == word_counts).sum()),
        len(text) - len(cleaned),
        removed_ranges,
    )
