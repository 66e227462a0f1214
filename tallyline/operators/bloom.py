"""A Bloom filter stored as a DataFrame, so that it can scale beyond a single machine.

Each key sets a few bits within one 64-bit word, as in Putze et al., "Cache-, Hash- and
Space-Efficient Bloom Filters" (2007). Building the filter therefore takes one aggregation by word,
and probing it takes one join.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_SCHEMA = "word bigint, bits bigint, n_words bigint"

# These values give a false positive rate of about 1 in 600.
KEYS_PER_WORD = 3
BITS_PER_KEY = 7

# Above this many keys per word, the filter saturates and most absent keys are false positives.
MAX_KEYS_PER_WORD = 16

# A broadcast filter packs this many words into each row to reduce per-row overhead.
_WORDS_PER_ROW = 64
_BYTES_PER_ROW = 8 * _WORDS_PER_ROW + 96


def build_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter over the values of `key`, sized by the row count."""
    n_words = max(1, math.ceil(df.count() / KEYS_PER_WORD))
    words = df.groupBy(_word_index(key, n_words).alias("word")).agg(
        F.bit_or(_bit_mask(key)).alias("bits")
    )
    return words.withColumn("n_words", F.lit(n_words).cast("bigint"))


def probe_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col`, which is true for every key in the filter and false for nearly all others.

    Only distinct keys are distributed evenly over the words, so `df` should not have hot keys.
    """
    first_row = bloom_filter.select("n_words").first()
    indexed = df.withColumn(
        "word", _word_index(key, first_row.n_words if first_row else 1)
    )
    might_contain = F.col("bits").bitwiseAND(_bit_mask(key)).eqNullSafe(_bit_mask(key))
    joined = indexed.join(bloom_filter.select("word", "bits"), "word", "left")
    return joined.select(*df.columns, might_contain.alias(output_col))


def prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], max_bytes: int
) -> DataFrame:
    """Keep rows whose `keys` are in `keys_df`, plus false positives, without shuffling `df`.

    The filter is broadcast and capped at `max_bytes`. At that cap, the false positive rate grows
    with the number of keys, until every row passes.
    """
    n_keys = keys_df.count()
    n_rows = min(
        math.ceil(n_keys / KEYS_PER_WORD / _WORDS_PER_ROW), max_bytes // _BYTES_PER_ROW
    )
    n_words = n_rows * _WORDS_PER_ROW
    if n_keys >= n_words * MAX_KEYS_PER_WORD:
        return df

    key_hash = F.xxhash64(*keys)
    word_index = _word_index(key_hash, n_words)
    row_index = F.floor(word_index / _WORDS_PER_ROW)
    offset = (word_index % _WORDS_PER_ROW).cast("int")
    by_word = keys_df.groupBy(row_index.alias("_row"), offset.alias("place"))
    sparse_words = F.map_from_entries(F.collect_list(F.struct("place", "bits"))).alias(
        "filled"
    )
    dense_words = F.transform(
        F.sequence(F.lit(0), F.lit(_WORDS_PER_ROW - 1)),
        lambda i: F.coalesce(F.try_element_at("filled", i), F.lit(0)),
    )
    packed = (
        by_word.agg(F.bit_or(_bit_mask(key_hash)).alias("bits"))
        .groupBy("_row")
        .agg(sparse_words)
    )
    packed = packed.select("_row", dense_words.alias("_words"))
    might_contain = F.get("_words", offset).bitwiseAND(
        _bit_mask(key_hash)
    ) == _bit_mask(key_hash)
    return df.join(
        F.broadcast(packed), (row_index == F.col("_row")) & might_contain, "left_semi"
    )


def _word_index(key: Column | str, n_words: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("word"), key), F.lit(n_words))


def _bit_mask(key: Column | str) -> Column:
    """Return the key's 64-bit mask. Each bit position comes from six bits of a single hash."""
    key_hash = F.xxhash64(F.lit("bits"), key)
    one = F.lit(1).cast("bigint")
    mask = F.lit(0).cast("bigint")
    for i in range(BITS_PER_KEY):
        bit_position = F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, bit_position))
    return mask
