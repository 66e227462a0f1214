"""Count tokens under a unigram vocabulary without materializing the tokens.

An Aho-Corasick automaton finds the pieces that end at each character. The Viterbi pass of a
unigram tokenizer (Kudo, 2018) then tracks only the best score and its token count, so no lattice
or backtracking is needed.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tallyline.llm.tasks import apply_text_udf

# Limits for each Python worker's token count cache: number of entries and word length.
CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_CHARS = 32

# Normalization replaces spaces with ▁. A word is a run of these plus the text up to the next.
_WORD = re.compile("▁+[^▁]*|[^▁]+")

# Subtracted from the lowest piece score to get the score of an unknown character.
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces and their log probabilities.

    With `byte_fallback`, an unknown character counts as one token per UTF-8 byte; otherwise,
    consecutive unknown characters count as one token. `normalizer` is a serialized SentencePiece
    model used to normalize the text. If unset, spaces are replaced with ▁ and one is prepended.
    """

    pieces: tuple[tuple[str, float], ...]
    byte_fallback: bool = False
    normalizer: bytes | None = None

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> "Vocabulary":
        """Load a vocabulary from a SentencePiece model, excluding special pieces.

        Unigram scores are used unchanged. BPE models store merge ranks instead, which are converted
        to probabilities using Zipf's law, so the resulting counts only approximate BPE counts.
        """
        model_proto = Path(model_file).read_bytes()
        model = SentencePieceProcessor(model_proto=model_proto)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = [model.get_score(i) for i in ids]
        if all(score.is_integer() for score in scores):
            harmonic_sum = sum(1 / rank for rank in range(1, len(ids) + 1))
            scores = [-math.log(rank * harmonic_sum) for rank in range(1, len(ids) + 1)]
        pieces = tuple(zip(model.id_to_piece(ids), scores))
        return cls(pieces, any(map(model.is_byte, range(len(model)))), model_proto)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_tokens`, the token count of the highest-scoring segmentation of the full `text`.

    Ties go to the segmentation with the longest final piece, as in SentencePiece and
    ``tokenizers``. BOS and EOS tokens are not counted, so null or empty text has 0 tokens. Rows are
    processed independently, including duplicates and rows with nulls in other columns. An existing
    `n_tokens` column is overwritten. Empty input returns an empty DataFrame.
    """
    if not vocabulary.pieces:
        raise ValueError("the vocabulary has no pieces")
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_get_token_counter(vocab_bc.value).count, texts.to_pylist()), pa.int64()
        )

    return docs.withColumn(
        "n_tokens", apply_text_udf(docs.sparkSession, count_batch, "bigint")
    )


class TokenCounter(dict):
    """Token counter whose dict entries cache the counts of recently seen words."""

    def __init__(self, vocabulary: Vocabulary):
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._known = {piece for piece, _ in vocabulary.pieces if len(piece) == 1}
        self._unknown_score = (
            min(score for _, score in vocabulary.pieces) - UNKNOWN_PENALTY
        )
        self._byte_fallback = vocabulary.byte_fallback
        # If no piece spans a word boundary, words can be segmented independently.
        self._by_word = all(_WORD.fullmatch(piece) for piece, _ in vocabulary.pieces)
        self._normalize = _mark_spaces
        if vocabulary.normalizer:
            self._normalize = SentencePieceProcessor(
                model_proto=vocabulary.normalizer
            ).normalize

    def count(self, text: str) -> int:
        """Return the number of tokens in `text`."""
        text = self._normalize(text)
        if self._by_word:
            return sum(map(self.__getitem__, _WORD.findall(text)))
        return self._viterbi(text)

    def __missing__(self, word: str) -> int:
        n_tokens = self._viterbi(word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_CHARS:
            self[word] = n_tokens
        return n_tokens

    def _viterbi(self, text: str) -> int:
        best_scores = [0.0] + [-math.inf] * len(text)
        counts = [0] * (len(text) + 1)
        unknown_end = None
        all_known = self._known.issuperset(text)
        # Matches are ordered by end position, longest first. On a tie, the earlier match is kept.
        for pos, (length, score) in (
            self._automaton.iter(text) if all_known else self._all_steps(text)
        ):
            end = pos + 1
            start = end - length if length else pos
            score += best_scores[start]
            if score > best_scores[end]:
                best_scores[end] = score
                if length:
                    counts[end] = counts[start] + 1
                elif self._byte_fallback:
                    counts[end] = counts[start] + len(text[pos].encode())
                else:
                    counts[end], unknown_end = (
                        counts[start] + (unknown_end != start),
                        end,
                    )
        return counts[-1]

    def _all_steps(self, text: str) -> Iterator[tuple[int, tuple[int, float]]]:
        """Yield the automaton's matches, plus a zero-length match for each unknown character."""
        matches = self._automaton.iter(text)
        match = next(matches, None)
        for pos, character in enumerate(text):
            while match and match[0] == pos:
                yield match
                match = next(matches, None)
            if character not in self._known:
                yield pos, (0, self._unknown_score)


@lru_cache(maxsize=1)
def _get_token_counter(vocabulary: Vocabulary) -> TokenCounter:
    return TokenCounter(vocabulary)


def _mark_spaces(text: str) -> str:
    return text and "▁" + text.replace(" ", "▁")
