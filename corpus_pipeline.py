"""Pipeline that converts raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve their input columns, regardless of column names. Every stage processes the
full document text and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.cli import run_job_command
from tallyline.llm.decontamination import drop_contaminated
from tallyline.llm.documents import temp_column_name
from tallyline.llm.jobs import pack_and_list, read_table, train_toxicity_model
from tallyline.llm.sentence_spans import remove_repeated_spans
from tallyline.llm.simhash import drop_near_duplicates
from tallyline.llm.toxicity import drop_toxic
from tallyline.storage import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in `sf_dir`.

    Each row is classified on its text alone. Rows with null or empty text are kept.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near duplicates.

    Null and empty texts form one cluster. Identical rows are deduplicated, and null IDs sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages, update `n_chars`, and drop documents that become blank.

    Rows with null or empty input text are kept. Rows with the same ID are not deduplicated against
    each other.
    """
    spans_col = temp_column_name()
    is_modified = F.size(spans_col) > 0
    docs = remove_repeated_spans(docs, cuts=spans_col).filter(
        ~is_modified | F.col("text").rlike(r"(?U)\S")
    )
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        docs = docs.withColumn(
            "n_chars", F.when(is_modified, n_chars).otherwise(F.col("n_chars"))
        )
    return docs.drop(spans_col)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`.

    Each row is checked on its text alone. Rows with null or empty text are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Pack documents into sequences of power-of-two lengths, write them, and return a listing.

    Every row is packed. Null or empty text is encoded as just the end token.
    """
    return pack_and_list(docs, output=output)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, *, sequences_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return a listing of the sequences.

    Each stage's output is materialized as Parquet in the shared directory for the next stage to
    read. Sequences are written to the new directory `sequences_dir` (default: a scratch directory).
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir, sequences_dir)


if __name__ == "__main__":
    run_job_command("corpus_pipeline.py", {"run": run})
