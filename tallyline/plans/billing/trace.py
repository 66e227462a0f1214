"""Lineage from input CSV files to billed totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.summarizing import exact_summary
from tallyline.plans.billing.book import Book

# Composite key that identifies a single load of a file.
STAGED_FILE_KEYS = ["feed", "load_no", "path"]


def trace_file_lineage(book: Book) -> DataFrame:
    """Return each input file's ingestion `status` and its contribution to the merged table.

    `n_billed` counts its valid records that are still current, with their exact `debit` and
    `credit` totals. `n_displaced` counts those superseded by another version. The billed totals
    reconcile with the report.
    """
    billed_df = exact_summary(book.merged.read(), STAGED_FILE_KEYS)
    files_df = book.logged_files().join(billed_df, STAGED_FILE_KEYS, "left").fillna(0)
    return files_df.select(
        *STAGED_FILE_KEYS,
        "status",
        F.col("stt_count").alias("n_billed"),
        (F.col("n_kept") - F.col("stt_count")).alias("n_displaced"),
        "debit",
        "credit",
    )
