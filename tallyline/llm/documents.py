"""Helpers for joining results onto documents while minimizing shuffles of the text column.

Documents are keyed by `doc_id` and a hash of the text. Rows with null or non-unique ids therefore
still get the results for their own text, and duplicate rows get identical results.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.joins import fits_broadcast

DOCUMENT_KEY = ["doc_id", "text_hash"]


def document_key() -> list[Column]:
    """Return the column expressions for the composite document key."""
    return [F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash")]


def held_out(n_folds: int) -> Column:
    """Return a boolean column marking the one fold out of `n_folds` held out from training.

    Fold assignment depends only on `doc_id`. Rows with a null id are held out.
    """
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(True)
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting existing columns with the same names."""
    temp_name = temp_column_name()
    df = df.withColumn(temp_name, struct_col)
    field_names = df.schema[temp_name].dataType.names
    return df.withColumns(
        {field: F.col(temp_name)[field] for field in field_names}
    ).drop(temp_name)


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join `docs` to `findings`, a materialized table that is unique on `DOCUMENT_KEY`.

    The added columns are null for unmatched documents and overwrite existing columns with the same
    names. Document text is shuffled only if `findings` is too large to broadcast.
    """
    temp_name = temp_column_name()
    nested_findings = findings.select(F.struct("*").alias(temp_name))
    finding = F.col(temp_name)
    doc_id, text_hash = document_key()
    join_condition = finding.doc_id.eqNullSafe(doc_id) & (
        finding.text_hash == text_hash
    )
    strategy = "broadcast" if fits_broadcast(findings) else "merge"
    new_columns = {
        column: finding[column]
        for column in findings.columns
        if column not in DOCUMENT_KEY
    }
    return (
        docs.join(nested_findings.hint(strategy), join_condition, "left")
        .withColumns(new_columns)
        .drop(temp_name)
    )


def unpack_row(df: DataFrame) -> DataFrame:
    """Flatten the `row` struct, then add the other columns, overwriting fields of the same name."""
    temp_name = temp_column_name()
    extra_fields = F.struct(*(column for column in df.columns if column != "row"))
    return with_struct_fields(
        df.select("row.*", extra_fields.alias(temp_name)), F.col(temp_name)
    ).drop(temp_name)


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"
