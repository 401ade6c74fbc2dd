"""A common interface for pretrained tokenizers: SentencePiece `.model` and Hugging Face tokenizers `.json` files."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby, islice
from pathlib import Path
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

if TYPE_CHECKING:
    from tokenizers import Tokenizer

# About 60 MB per worker, retained across tasks.
_CACHED_WORDS = 340_000
# Latin, Greek and Cyrillic letters, none of which composes with the preceding letter.
_LETTERS = [char for char in map(chr, range(0x500)) if char.isalpha()]
_PUNCTUATION = b".,;:!?"
_PROBE_TEXT = " One  two,\tit's 3 4.5\n\n(six) \u0301 - ! \r\nÉté 七\x0b八\x0c camelCase?! ΟΔΟΣ; aя: end..."


class Unit(NamedTuple):
    """A character span after which an encoding can be spliced with any other encoding that has the same span."""

    start: int
    end: int
    tokens_through: int


class PieceTokenizer:
    """Wrapper for a SentencePiece model."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_proto=content)
        self.size = self._model.vocab_size()

    def encode(self, text: str) -> np.ndarray:
        return self._model.encode_as_numpy(text)

    def units(self, text: str) -> tuple[list[Unit], int]:
        """Return the tokens as units, along with the total token count.

        A token sequence is the byte-pair encoding (BPE) of its text if and only if every adjacent pair is the encoding
        of its own text: the first merge across a boundary would also occur in that pair alone. Splicing two encodings
        at a shared token introduces no new adjacent pairs.
        """
        offsets = self._model.encode_as_offset_mapping(text)["offsets"]
        return [
            Unit(start, end, count)
            for count, (start, end) in enumerate(offsets, 1)
            if start < end
        ], len(offsets)

    def has_stable_units(self) -> bool:
        """Return whether this is a BPE model rather than a unigram model. Only the latter supports n-best encoding."""
        try:
            self._model.nbest_encode("a", nbest_size=2)
        except RuntimeError:
            return True
        return False


class _WordIdCache(dict):
    """Cache of packed token ids for whitespace-delimited words, populated on first lookup.

    Normalization and pre-tokenization dominate the library's run time, so each letter's normalized mid-word form is
    precomputed, and words made up of those letters are passed directly to the model.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        self._spellings = {}
        for letter in _LETTERS if tokenizer.pre_tokenizer else ():
            word = (
                tokenizer.normalizer.normalize_str(f"a{letter}a")
                if tokenizer.normalizer
                else f"a{letter}a"
            )
            if len(pre_tokens := tokenizer.pre_tokenizer.pre_tokenize_str(word)) == 1:
                self._spellings[ord(letter)] = pre_tokens[0][0][1:-1]
        self._is_spelled = frozenset(map(chr, self._spellings)).issuperset

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            for rare_word in list(islice(self, _CACHED_WORDS * 3 // 4, None)):
                del self[rare_word]
        stem = word.rstrip(_PUNCTUATION)
        if not (stem and self._is_spelled(letters := stem.decode())):
            ids = _encode_packed_ids(self._tokenizer, word.decode())
        elif stem != word:
            ids = self[stem] + self[word[len(stem) :]]
        else:
            ids = array(
                "I",
                [
                    token.id
                    for token in self._tokenize(letters.translate(self._spellings))
                ],
            ).tobytes()
        self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.encode().split()))


def _encode_packed_ids(tokenizer: Tokenizer, text: str) -> bytes:
    return array(
        "I", tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
    ).tobytes()


class JsonTokenizer:
    """Wrapper for a Hugging Face tokenizer. Uses a per-word cache if it produces identical ids on a probe text."""

    def __init__(self, content: bytes):
        # Disable parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._model = Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        self.size = self._model.get_vocab_size()
        encode_uncached = partial(_encode_packed_ids, self._model)
        encode_cached = _WordIdCache(self._model).of_text
        probe = " ".join(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in self._model.get_added_tokens_decoder().values()
                ),
            ]
        )
        self._encode = (
            encode_cached
            if encode_cached(probe) == encode_uncached(probe)
            else encode_uncached
        )

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self._encode(text), np.uintc)

    def units(self, text: str) -> tuple[list[Unit], int]:
        """Return the pre-tokens as units, along with the total token count.

        Pre-tokens are matched left to right and encoded independently, so text before the end of a pre-token does not
        affect the tokens that follow.
        """
        encoding = self._model.encode(text, add_special_tokens=False)
        offsets, units, count = encoding.offsets, [], 0
        for _, tokens in groupby(encoding.word_ids):
            first_token = count
            count = count + sum(1 for _ in tokens)
            units.append(Unit(offsets[first_token][0], offsets[count - 1][1], count))
        return units, count

    def has_stable_units(self) -> bool:
        return True


@lru_cache(maxsize=2)
def _load_tokenizer(suffix: str, content: bytes) -> PieceTokenizer | JsonTokenizer:
    return PieceTokenizer(content) if suffix == ".model" else JsonTokenizer(content)


class TokenizerFile:
    """A tokenizer file that is read on the driver and broadcast, so executors do not need a local copy."""

    def __init__(self, spark: SparkSession, path: str):
        self._suffix = Path(path).suffix
        if self._suffix not in (".model", ".json"):
            raise ValueError(
                f"{path} is neither a sentencepiece .model nor a tokenizers .json file."
            )
        self._content: Broadcast[bytes] = spark.sparkContext.broadcast(
            Path(path).read_bytes()
        )

    def load(self) -> PieceTokenizer | JsonTokenizer:
        """Load the tokenizer, which each worker caches across tasks."""
        return _load_tokenizer(self._suffix, self._content.value)


@dataclass(frozen=True)
class SequenceFormat:
    """Training sequence format: each document's token ids followed by `end_id`, up to `capacity` per sequence."""

    tokenizer_path: str
    end_id: int
    capacity: int = 4096

    def pieces(self, ids: np.ndarray) -> Iterator[np.ndarray]:
        """Append `end_id` to a document's ids and split every `capacity` tokens into little-endian uint32 arrays."""
        ids_with_eos = np.append(ids, self.end_id).astype("<u4")
        return (
            ids_with_eos[start : start + self.capacity]
            for start in range(0, len(ids_with_eos), self.capacity)
        )
