"""Helpers for building small test corpora. All text in these tests is synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names that collide with operators' internal or output columns, or that need escaping.
CONFLICTING_COLUMN_NAMES = """
    row key tie stretch number partly text_hash hash fingerprint is_first count first root start
    stop length ids leak weight content original _salt a.b c`d
""".split()

_SYLLABLES = "ka lo mi né pu ra sö ti vu wa xe yo zi ba de fo gu".split()
_STOP_WORDS = "the of and to in a".split()


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with three partitions from (doc_id, text) rows."""
    return create_df(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that could break an operator: conflicting names and a map column."""
    extra_cols = (
        F.lit("extra").alias(name) for name in [*CONFLICTING_COLUMN_NAMES, *extra_names]
    )
    return df.select(
        "*", *extra_cols, F.create_map(F.lit("k"), F.lit(1)).alias("properties")
    )


def words(rng: Random, n: int) -> list[str]:
    """Generate n words, mixing synthetic words with stop words."""
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(n)
    ]


def sentences(rng: Random, n: int) -> list[str]:
    """Generate n sentences of 1 to 20 synthetic words each."""
    return [
        " ".join(words(rng, rng.randint(1, 20))).capitalize() + "." for _ in range(n)
    ]


def generate_prose(rng: Random, n_sentences: int) -> str:
    """Generate synthetic sentences and join them with spaces."""
    return " ".join(sentences(rng, n_sentences))
