"""Jobs that run each corpus operator on the following tables in a data directory.

``documents``
    `doc_id`, `text`, `lang`, `source` and `n_chars`.
``labels``
    `toxic` (0 or 1) for a subset of `doc_id`s.
``benchmark``
    `item_id` and `text` of the items that must be excluded from training.
``pages``
    `page_id`, `url` and `html`.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.rows import explode_rows
from tallyline.llm.decontamination import find_leaks
from tallyline.llm.documents import held_out
from tallyline.llm.language_model import score_texts, train_language_model
from tallyline.llm.packing import pack_documents
from tallyline.llm.quality import (
    MINIMAL,
    apply_policy,
    build_metrics_table,
    rule_ablations,
)
from tallyline.llm.sentence_spans import remove_repeated_spans
from tallyline.llm.simhash import near_duplicate_groups
from tallyline.llm.token_counts import Vocabulary, count_tokens
from tallyline.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tallyline.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from tallyline.operators.joins import fits_broadcast, prefilter_by_keys
from tallyline.sources.dataset import Dataset
from tallyline.storage import materialize

# Number of folds for each model. One fold is held out from training.
TOXICITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10

# File names in the tokenizer directory, and the end-of-document token id used for packing.
COUNTING_VOCABULARY = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

URL_RULES = (
    {"host": "net", "path": "/", "verdict": BLOCK},
    {"host": "example.net", "path": "/en/", "verdict": ALLOW},
    {"host": "example.com", "path": "/de/", "verdict": BLOCK},
    {"host": "org", "path": "/fr/", "verdict": ALLOW},
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", held_out(TOXICITY_FOLDS).alias("held_out"), "text")
    return score_toxicity(docs, train_toxicity_model(spark, data_dir)).drop("text")


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate spans removed, along with the removed ranges."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    removed_chars = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.stop - span.start,
    )
    return remove_repeated_spans(docs).withColumn("removed_chars", removed_chars)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and whether it passes the filter."""
    return apply_policy(_build_quality_metrics(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~MINIMAL.keeps(F.col("failure_bits"))).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy",
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words that would be recovered by disabling each quality rule."""
    return rule_ablations(_build_quality_metrics(spark, data_dir))


def document_token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document."""
    vocabulary = Vocabulary.from_sentencepiece(
        _resolve_tokenizer_path(tokenizer_dir, COUNTING_VOCABULARY)
    )
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, vocabulary).select("doc_id", "n_tokens")


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_dir: str | None = None,
    sequences_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into training sequences and return a manifest of their contents."""
    return pack_and_list(
        read_table(spark, data_dir, "documents"), tokenizer_dir, sequences_dir
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a contamination flag and the matching benchmark items for each document."""
    docs = read_table(spark, data_dir, "documents")
    return find_leaks(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.coalesce(F.array_max("leaks.overlap"), F.lit(0.0)).alias("overlap"),
        "leaks",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on a 90% split of the documents, then score every document."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select(
        "doc_id", held_out(LANGUAGE_MODEL_FOLDS).alias("held_out"), "text"
    )
    return score_texts(docs, train_language_model(docs.filter("not held_out")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked according to the URL rules."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(
        pages, spark.range(0, 1, 1, 1).select(explode_rows(URL_RULES))
    ).drop("url")


JOBS = {
    job.__name__: job
    for job in (
        toxicity_scores,
        deduplicated_texts,
        quality_verdicts,
        quality_rule_ablations,
        document_token_counts,
        packed_sequences,
        benchmark_leaks,
        near_duplicates,
        language_model_scores,
        url_verdicts,
    )
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(Dataset(spark, data_dir).path(table_name))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labeled documents, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out(TOXICITY_FOLDS))
    labels = materialize(labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    if fits_broadcast(labels):
        return fit_toxicity(docs.join(F.broadcast(labels), "doc_id"))
    # Fitting reads the texts twice, so materialize the join to shuffle them only once.
    docs = prefilter_by_keys(docs, labels.select("doc_id"))
    return fit_toxicity(materialize(docs.join(labels, "doc_id")))


def pack_and_list(
    docs: DataFrame, tokenizer_dir: str | None = None, output: str | None = None
) -> DataFrame:
    """Write the packed sequences and return a manifest with checksums in place of token ids.

    Each sequence is a single chunk of one document, so its `offset` is always 0.
    """
    tokenizer_file = _resolve_tokenizer_path(tokenizer_dir, PACKING_TOKENIZER)
    return pack_documents(docs, tokenizer_file, END_OF_DOCUMENT, output=output).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("bigint").alias("offset"),
    )


def _build_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_metrics_table(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
