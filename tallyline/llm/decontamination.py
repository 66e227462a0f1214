"""Detect benchmark contamination in a corpus, including paraphrased benchmark items.

Every document passage is projected into a latent space and compared with the benchmark passages by
cosine similarity. Each candidate match is then verified against the surrounding words, using their
longest common subsequence with the item and whether they contain its answer.

Term frequencies are computed over the whole corpus. The latent space is fitted on the benchmark and
all corpus passages. Large benchmarks are processed in blocks, with a separate space per block.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    temp_column_name,
    join_findings,
)
from tallyline.llm.latent_space import (
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    to_term_ids,
    fit_latent_space,
    passage_frequencies,
)
from tallyline.llm.tasks import apply_text_udf, sanitized_text
from tallyline.storage import materialize

# Maximum number of frequent corpus terms in the latent space, in addition to the benchmark terms.
COMMON_TERMS = 4096

# Number of trailing words used as a fallback answer for items that have none.
CLOSING_WORDS = 3

_PASSAGE_BATCH_SIZE = 1024

_MATCH_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "overlap": pa.float64(),
        "answer_found": pa.bool_(),
    }
)
_MATCHES_SCHEMA = "array<struct<item_id: bigint, cosine: double, overlap: double, answer_found: boolean>>"


@dataclass(frozen=True)
class SearchConfig:
    """Settings for candidate search.

    `rank` is the number of latent dimensions, `min_cosine` is the minimum cosine similarity for a
    candidate passage, and `block_bytes` is the approximate size of each benchmark block.
    """

    rank: int = 128
    min_cosine: float = 0.3
    block_bytes: int = 256 * 2**10


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for classifying a candidate match as a leak.

    *Overlap* is the fraction of the item's words that appear in the document in the same order. It
    must reach `overlap` (`overlap_with_answer` if the answer is also present) and cover at least
    `min_words` words. Because common words can align by chance, the words present must also account
    for at least a `content` fraction of the item's total IDF. An exact match of `quoted_words`
    consecutive words is sufficient on its own, regardless of item length.
    """

    overlap: float = 0.7
    overlap_with_answer: float = 0.5
    content: float = 0.5
    min_words: int = 6
    quoted_words: int = 13


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig = SearchConfig(),
    thresholds: LeakThresholds = LeakThresholds(),
) -> DataFrame:
    """Add a `leaks` column listing the benchmark items found in each document.

    Each match has `item_id`, `cosine`, `overlap` and `answer_found`. `benchmark` must have
    `item_id` and `text` columns; `answer` is optional. Matching ignores case and punctuation.

    The full text is searched. Null or empty texts and items never match, nor do items shorter than
    `LeakThresholds.min_words`. Items with identical text all match, ordered by id, and duplicate
    items match once. Results depend on each row's own text, even for duplicate rows or null ids.
    An existing `leaks` column is overwritten. Empty input returns an empty DataFrame.
    """
    joined = join_findings(
        docs, _find_contaminated_documents(docs, benchmark, config, thresholds)
    )
    return joined.withColumn("leaks", F.coalesce("leaks", F.array()))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig = SearchConfig(),
    thresholds: LeakThresholds = LeakThresholds(),
) -> DataFrame:
    """Drop the rows that `find_leaks` would flag, leaving all columns unchanged."""
    contaminated = _find_contaminated_documents(docs, benchmark, config, thresholds)
    flag_col = temp_column_name()
    flags = contaminated.select(*DOCUMENT_KEY, F.lit(True).alias(flag_col))
    return join_findings(docs, flags).filter(F.isnull(flag_col)).drop(flag_col)


@dataclass
class BenchmarkItem:
    """A benchmark item and its answer as word hashes, with the `idf` of each item word."""

    item_id: int | None
    words: list[int]
    answer: list[int]
    idf: dict[int, float]

    def content_in(self, other: Sequence[int]) -> float:
        """Return the fraction of the item's total IDF covered by the words in `other`."""
        return sum(map(self.idf.get, self.idf.keys() & other)) / sum(self.idf.values())

    def common_subsequence(self, other: Sequence[int]) -> int:
        """Return the longest common subsequence length (bit-parallel algorithm; Hyyrö, 2004)."""
        full_mask = unmatched = (1 << len(self.words)) - 1
        for position_mask in filter(None, map(self._places.get, other)):
            matched = unmatched & position_mask
            unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
        return len(self.words) - unmatched.bit_count()

    @cached_property
    def _places(self) -> dict[int, int]:
        position_masks: dict[int, int] = {}
        for position, word in enumerate(self.words):
            position_masks[word] = position_masks.get(word, 0) | 1 << position
        return position_masks


class BenchmarkIndex:
    """A similarity search index over the passages of one benchmark block."""

    def __init__(self, block: pa.RecordBatch, space: LatentSpace):
        self.space = space
        self.passages = Passages.of(block["text"])
        answers = Passages.of(block["answer"])
        self.items = []
        for i, item_id in enumerate(block["item_id"].to_pylist()):
            words = self.passages.words(i).tolist()
            answer = answers.words(i).tolist() or words[-CLOSING_WORDS:]
            idf = space.idf[to_term_ids(self.passages.words(i))].tolist()
            self.items.append(
                BenchmarkItem(item_id, words, answer, dict(zip(words, idf)))
            )
        # Projection shrinks a vector by dropping its component outside the space. Rescaling only
        # the benchmark side gives exact copies a cosine of 1 without inflating unrelated passages.
        projected = space.project(self.passages.terms)
        squared_norms = np.square(projected).sum(axis=1, keepdims=True)
        self.directions = np.ascontiguousarray(
            (projected / np.maximum(squared_norms, 1e-12)).T
        )

    def leaks(
        self, texts: pa.Array, min_cosine: float, thresholds: LeakThresholds
    ) -> pa.Array:
        """Return the best match for each benchmark item found in each text."""
        passages = Passages.of(texts)
        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for doc_passage, item_passage, cosine in self._candidates(passages, min_cosine):
            doc_idx, item_idx = (
                passages.owners[doc_passage],
                self.passages.owners[item_passage],
            )
            item = self.items[item_idx]
            # Estimate the item's start offset, with a margin for misalignment and inserted words.
            start = passages.starts[doc_passage] - self.passages.starts[item_passage]
            margin = PASSAGE_WORDS + len(item.words) // 4 + len(item.answer)
            region = passages.words(doc_idx)[
                max(0, start - margin) : start + len(item.words) + margin
            ]
            if verified := _verify_candidate(item, region.tolist(), thresholds):
                best_matches[doc_idx][item_idx] = max(
                    best_matches[doc_idx].get(item_idx, ()), (*verified, cosine)
                )
        matches = [
            [
                (self.items[item_idx].item_id, cosine, overlap, answer_found)
                for item_idx, (overlap, answer_found, cosine) in doc_matches.items()
            ]
            for doc_matches in best_matches
        ]
        return pa.array(matches, pa.list_(_MATCH_TYPE))

    def _candidates(self, passages: Passages, min_cosine: float) -> Iterator[tuple]:
        for start in range(0, len(passages.terms), _PASSAGE_BATCH_SIZE):
            terms = passages.terms[start : start + _PASSAGE_BATCH_SIZE]
            cosines = self.space.project(terms) @ self.directions
            doc_passages, item_passages = np.divmod(
                np.flatnonzero(cosines >= min_cosine), cosines.shape[1]
            )
            rounded = np.minimum(
                cosines[doc_passages, item_passages].astype(float), 1
            ).round(3)
            yield from zip(
                (doc_passages + start).tolist(),
                item_passages.tolist(),
                rounded.tolist(),
            )


def _verify_candidate(
    item: BenchmarkItem, region: list[int], thresholds: LeakThresholds
) -> tuple[float, bool] | None:
    """Return ``(overlap, answer_found)`` if the region meets the leak thresholds, else None."""
    lcs_length = item.common_subsequence(region)
    if lcs_length < thresholds.min_words:
        return None
    overlap = lcs_length / len(item.words)
    answer_found = tuple(item.answer) in _ngrams(region, len(item.answer))
    min_overlap = thresholds.overlap_with_answer if answer_found else thresholds.overlap
    if overlap >= min_overlap and item.content_in(region) >= thresholds.content:
        return overlap, answer_found
    item_ngrams = set(_ngrams(item.words, thresholds.quoted_words))
    has_ngram_match = not item_ngrams.isdisjoint(
        _ngrams(region, thresholds.quoted_words)
    )
    return (overlap, answer_found) if has_ngram_match else None


def _ngrams(words: list[int], n: int) -> Iterator[tuple[int, ...]]:
    return zip(*(words[i:] for i in range(n)))


def _find_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig,
    thresholds: LeakThresholds,
) -> DataFrame:
    """Return a materialized table with the key and `leaks` of each contaminated document."""
    spark = docs.sparkSession
    frequencies = passage_frequencies(docs)
    corpus = docs.select(sanitized_text(), F.lit(1.0).alias("weight"))
    common_terms = np.argsort(-frequencies, kind="stable")[:COMMON_TERMS]
    common_terms = common_terms[frequencies[common_terms] > 0]

    def find_block_matches(block: pa.RecordBatch) -> DataFrame:
        terms = Passages.of(block["text"]).terms
        # Upweight the block to match the corpus, or the latent space would underrepresent it.
        weight = F.lit(max(1.0, int(frequencies[0]) / max(1, len(terms))))
        block_texts = spark.createDataFrame(
            pa.table({"text": block["text"]})
        ).withColumn("weight", weight)
        texts = corpus.union(block_texts.coalesce(1))
        space = fit_latent_space(
            texts, frequencies, np.union1d(terms, common_terms), config.rank
        )
        index_bc = spark.sparkContext.broadcast(BenchmarkIndex(block, space))

        def detect_leaks(texts: pa.Array) -> pa.Array:
            return index_bc.value.leaks(texts, config.min_cosine, thresholds)

        doc_leaks = docs.select(
            *document_key(),
            apply_text_udf(spark, detect_leaks, _MATCHES_SCHEMA).alias("leaks"),
        )
        contaminated = materialize(doc_leaks.filter(F.size("leaks") > 0))
        index_bc.destroy()
        return contaminated

    empty_matches = spark.createDataFrame(
        [], f"doc_id bigint, text_hash bigint, leaks {_MATCHES_SCHEMA}"
    )
    block_matches = map(
        find_block_matches, _iter_benchmark_blocks(benchmark, config.block_bytes)
    )
    matches = reduce(DataFrame.union, block_matches, empty_matches.limit(0))
    return materialize(
        matches.withColumn("leak", F.explode("leaks"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set("leak")).alias("leaks"))
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate the benchmark items and collect them to the driver one block at a time."""
    raw_answer = (
        F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None)
    )
    answer = F.make_valid_utf8(F.coalesce(raw_answer, F.lit(""))).alias("answer")
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitized_text(), answer
    ).distinct()
    items = materialize(items)
    n_bytes = items.agg(F.sum(F.octet_length(F.concat("text", "answer")) + 8)).first()[
        0
    ]
    n_blocks = math.ceil((n_bytes or 0) / block_bytes)
    for block_idx in range(n_blocks):
        table = items.filter(
            F.pmod(F.xxhash64("*"), F.lit(n_blocks)) == block_idx
        ).toArrow()
        if len(table):
            yield table.combine_chunks().to_batches()[0]
