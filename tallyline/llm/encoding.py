"""Encode text as little-endian 32-bit token ids using a ``tokenizers`` definition file.

Any tokenizer is supported. If probing shows that it tokenizes words independently, each distinct
word is encoded once and cached, which produces the same ids many times faster.
"""

import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyline.llm.words import Words

BYTES_PER_ID = 4

# Per-encoder cache limits: maximum number of words, and maximum word size in bytes.
CACHED_WORDS = 400_000
MAX_CACHED_WORD_BYTES = 32

# Non-combining Latin letters, and common trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x130))))
_MARKS = ".,;:!?"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_MARKS}]*)")


class Encoder(dict):
    """A text encoder whose dict entries cache the token ids of recently seen words."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        probe = " a  b\tc\nd\ve\ff\r\n. , 1 2 "
        self._by_word = bool(self._tokenizer.pre_tokenizer) and self._splits(
            probe, probe.split()
        )
        self._spelling = self._spelling_of_letters() if self._by_word else None

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Return the packed token ids of each text, without adding special tokens."""
        if not self._by_word:
            return map(self._encode, texts.to_pylist())
        words = Words.split(texts)
        distinct_words = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        ids = pa.array(
            list(map(self.__getitem__, distinct_words)), pa.large_binary()
        ).take(words.codes)
        _, offsets_buffer, data = ids.buffers()
        text_offsets = np.frombuffer(offsets_buffer, np.int64)[words.offsets].tolist()
        return (
            data[start:stop].to_pybytes()
            for start, stop in zip(text_offsets, text_offsets[1:])
        )

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        plain_match = self._spelling and _PLAIN_WORD.fullmatch(text)
        if not plain_match:
            ids = self._encode(text)
        elif plain_match[2]:
            ids = self[plain_match[1].encode()] + self[plain_match[2].encode()]
        else:
            # Call the model directly: normalization and pre-tokenization cost more than the model.
            tokens = self._model.tokenize(text.translate(self._spelling))
            ids = packed([token.id for token in tokens])
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids

    def _encode(self, text: str) -> bytes:
        return packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _spelling_of_letters(self) -> dict[int, str] | None:
        """Build a translation table from each letter to its normalized, pre-tokenized form.

        Return None unless letter sequences reach the model unsplit, trailing punctuation is split
        off, and no added token consists solely of these letters and punctuation marks.
        """
        char_map = {ord(letter): "".join(self._pieces(letter)) for letter in _LETTERS}
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        supports_fast_path = (
            self._pieces(_LETTERS * 2) == [(_LETTERS * 2).translate(char_map)]
            and all(self._splits(f"a{mark}", ["a", mark]) for mark in _MARKS)
            and not any(set(token) <= set(_LETTERS + _MARKS) for token in added_tokens)
        )
        return char_map if supports_fast_path else None

    def _splits(self, text: str, parts: Iterable[str]) -> bool:
        """Check whether pre-tokenizing `text` is equivalent to pre-tokenizing each part in turn."""
        return self._pieces(text) == [
            piece for part in parts for piece in self._pieces(part)
        ]

    def _pieces(self, text: str) -> list[str]:
        if normalizer := self._tokenizer.normalizer:
            text = normalizer.normalize_str(text)
        return [
            piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]


def packed(ids: list[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)
