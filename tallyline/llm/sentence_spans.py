"""Deduplicate passages across a corpus using sliding spans of sentences.

A *span* is a run of consecutive sentences that is long enough not to recur by chance. Spans are
hashed and joined on their hashes across the corpus, and every sentence in a span with an earlier
occurrence is removed. Finding the duplicates shuffles only hashes and offsets.

A passage may contain no such run if it has little punctuation or starts and ends mid-sentence. Only
those passages fall back to word spans. These are selected by winnowing (Schleimer, Wilkerson and
Aiken, 2003), so every copy of the passage yields the same span.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyline.llm.documents import DOCUMENT_KEY, document_key, join_findings
from tallyline.llm.tasks import (
    Batches,
    make_arrow_udf,
    slice_batches,
    map_batches,
    sanitized_text,
)
from tallyline.operators.joins import salted_join
from tallyline.storage import materialize, short_lived_scratch

# A sentence ends at a newline, a CJK terminator, or an ASCII terminator followed by optional
# closing quotes or brackets and then whitespace. The whitespace belongs to the preceding sentence.
_SENTENCE_END = re.compile(r"""[.!?。！？\n](?:(?<![.!?])|["'”’»)\]]*\s)\s*""")

_WORD = re.compile(r"\S+\s*")

# A passage that exceeds `SpanSize.ample_words` by this many words always contains a span.
SLACK_WORDS = 16

# Each task caches about this many spans and detects their duplicates locally, without the join.
MAX_CACHED_SPANS = 1_000_000

# Spans are compared on 96 bits of their hash, enough to distinguish well over a trillion spans.
_DIGEST = np.dtype([("hash", "<i8"), ("more_hash", "<i4"), ("unused", "<i4")])
_SPAN_KEY = ["hash", "more_hash"]
_SPAN_SCHEMA = """
    doc_id bigint, text_hash bigint, hash bigint, more_hash int, start int, stop int, again boolean
"""


@dataclass(frozen=True)
class SpanSize:
    """Minimum span size: either `sentences` sentences and `words` words, or `ample_words` words."""

    sentences: int = 3
    words: int = 25
    ample_words: int = 35


def remove_repeated_spans(
    docs: DataFrame, size: SpanSize = SpanSize(), cuts: str = "removed"
) -> DataFrame:
    """Remove sentences from `text` that belong to a span with an earlier occurrence.

    The column named by `cuts` lists the removed ranges as `start` and `stop` character offsets into
    the original text. All other characters are preserved. Span comparison ignores case and spacing,
    and "earlier" means in a document with a lower id, or earlier in the same text. Only repeated
    words are removed. At the default size, every later copy of a passage of over 50 words is at
    least partly removed, wherever it starts and ends.

    Texts are processed in full, and null or empty texts are unchanged. Null ids sort last. Rows
    with the same id, including null, are not deduplicated against each other, so duplicate rows
    get the same result. The new column overwrites any existing column of the same name, and empty
    input produces empty output.
    """

    def remove_spans(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), ranges.to_pylist())
        return pa.array(
            [text and _remove_ranges(text, doc_ranges) for text, doc_ranges in pairs],
            pa.string(),
        )

    affected_text = F.when(F.col(cuts).isNotNull(), sanitized_text())
    deduped_text = make_arrow_udf(docs.sparkSession, remove_spans, "string")(
        affected_text, cuts
    )
    ranges = find_repeated_ranges(docs, size).withColumnRenamed("removed", cuts)
    return join_findings(docs, ranges).withColumns(
        {"text": F.coalesce(deduped_text, "text"), cuts: F.coalesce(cuts, F.array())}
    )


def find_repeated_ranges(docs: DataFrame, size: SpanSize) -> DataFrame:
    """Return a materialized table with the key and `removed` ranges of each affected document."""

    def extract_spans(batches: Batches) -> Batches:
        min_doc_ids: dict[bytes, float] = {}
        for batch in slice_batches(batches):
            if len(min_doc_ids) > MAX_CACHED_SPANS:
                min_doc_ids.clear()
            yield _build_span_batch(batch, size, min_doc_ids)

    texts = docs.select(*document_key(), sanitized_text())
    columns = [*DOCUMENT_KEY, "start", "stop"]
    with short_lived_scratch(docs.sparkSession):
        spans = materialize(map_batches(texts, extract_spans, _SPAN_SCHEMA))
        candidates = spans.filter("not again").drop("again")
        duplicate_keys = materialize(
            candidates.groupBy(*_SPAN_KEY)
            .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
            .filter("n > 1 and first_id is not null")
            .drop("n")
        )
        joined = salted_join(candidates, duplicate_keys, _SPAN_KEY, "inner")
        duplicates = joined.filter("not (doc_id <=> first_id)").select(columns)
        ranges = _merge_ranges(duplicates.union(spans.filter("again").select(columns)))
        return materialize(ranges, outlive_block=True)


def sentence_bounds(text: str) -> list[int]:
    """Return the start offset of each sentence, followed by the end offset of the text."""
    start = len(text) - len(text.lstrip())
    bounds = [start, *(match.end() for match in _SENTENCE_END.finditer(text, start))]
    return bounds if bounds[-1] == len(text) else [*bounds, len(text)]


def _iter_spans(text: str, size: SpanSize) -> Iterator[tuple[bytes, int, int]]:
    """Yield each span's digest and its start and stop character offsets, in text order."""
    bounds = sentence_bounds(text)
    words, widths, word_offsets = [], [], [0]
    for start, stop in pairwise(bounds):
        sentence = text[start:stop]
        words += sentence.lower().split()
        widths += map(len, _WORD.findall(sentence))
        word_offsets.append(len(words))
    char_offsets = list(accumulate(widths, initial=bounds[0]))

    spans = _find_sentence_spans(word_offsets, size)
    fallback_spans = (
        (start, start + size.ample_words)
        for starts in _find_uncovered_passages(
            spans, len(words), size.ample_words + SLACK_WORDS
        )
        for start in _winnow(words, starts)
    )
    for start, stop in sorted({*spans, *fallback_spans}):
        yield xxh3_128_digest(" ".join(words[start:stop]).encode()), char_offsets[
            start
        ], char_offsets[stop]


def _find_sentence_spans(offsets: list[int], size: SpanSize) -> list[tuple[int, int]]:
    """Return the word ranges of the shortest spans that start or end at each sentence boundary.

    Any longer span is covered by the shortest spans it contains, so no duplicates are missed.
    `offsets` holds the word offset of each sentence, followed by the total word count.
    """
    spans = set()
    for i, offset in enumerate(offsets):
        stop = max(i + size.sentences, bisect_left(offsets, offset + size.words))
        spans.add((i, min(stop, bisect_left(offsets, offset + size.ample_words))))
        start = min(i - size.sentences, bisect_right(offsets, offset - size.words) - 1)
        spans.add((max(start, bisect_right(offsets, offset - size.ample_words) - 1), i))
    return sorted(
        (offsets[a], offsets[b]) for a, b in spans if 0 <= a < b < len(offsets)
    )


def _find_uncovered_passages(
    spans: list[tuple[int, int]], n_words: int, length: int
) -> Iterator[range]:
    """Yield ranges of start offsets for `length`-word passages with none of the sorted `spans`.

    A passage contains a span only with a one-word margin at each end. Otherwise the text around
    another copy could extend the span's first or last sentence.
    """
    cursor = 0
    for start, stop in spans:
        if covered := range(stop - length + 1, start):
            if covered.start > cursor:
                yield range(cursor, covered.start)
            cursor = covered.stop
    yield range(cursor, n_words - length + 1)


def _winnow(words: list[str], starts: range) -> Iterator[int]:
    """Yield span starts, picking each passage's lexicographically largest word where a span fits."""
    max_idx = -1
    for start in starts:
        last = start + SLACK_WORDS
        if max_idx < start or words[last] > words[max_idx]:
            max_idx = words.index(max(words[start : last + 1]), start)
            yield max_idx


def _build_span_batch(
    batch: pa.RecordBatch, size: SpanSize, min_doc_ids: dict[bytes, float]
) -> pa.RecordBatch:
    """Build one row per span, merging contiguous known duplicates into one row flagged `again`."""
    digests, span_fields = bytearray(), []
    for row, (doc_id, text) in enumerate(
        zip(batch["doc_id"].tolist(), batch["text"].tolist())
    ):
        rank = math.inf if doc_id is None else doc_id
        seen = set()
        duplicate_stop = -1
        for digest, start, stop in _iter_spans(text, size):
            is_duplicate = digest in seen or min_doc_ids.get(digest, rank) < rank
            if is_duplicate and start <= duplicate_stop:
                span_fields[-2] = duplicate_stop = max(duplicate_stop, stop)
                continue
            digests += digest
            span_fields += row, start, stop, is_duplicate
            duplicate_stop = stop if is_duplicate else -1
            if not is_duplicate:
                seen.add(digest)
                min_doc_ids[digest] = rank
    hashes = np.frombuffer(digests, _DIGEST)
    rows, starts, stops, is_duplicate = np.array(span_fields, np.int32).reshape(-1, 4).T
    return pa.record_batch(
        {name: batch[name].take(rows) for name in DOCUMENT_KEY}
        | {name: hashes[name] for name in _SPAN_KEY}
        | {"start": starts, "stop": stops, "again": is_duplicate.astype(bool)}
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping ranges and collect them into a sorted array per document."""
    window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.distinct()
        .withColumn("after_gap", F.col("start") > prev_max_stop)
        .withColumn("island", F.count_if("after_gap").over(window))
        .groupBy(*DOCUMENT_KEY, "island")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("removed"))
    )


def _remove_ranges(text: str, cuts: list[dict[str, int]]) -> str:
    starts = [0, *(cut["stop"] for cut in cuts)]
    stops = [*(cut["start"] for cut in cuts), None]
    return "".join(text[start:stop] for start, stop in zip(starts, stops))
