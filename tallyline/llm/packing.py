"""Build training sequences by power-of-two decomposition.

See Pouransari et al., "Dataset Decomposition" (2024). A document of 2,600 tokens becomes sequences
of 2048, 512, 32 and 8 tokens. Sequences of equal length form a bucket, from which batches can be
sampled without padding or cross-document attention.
"""

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.encoding import BYTES_PER_ID, Encoder, packed
from tallyline.llm.tasks import Batches, slice_batches, map_batches, sanitized_text
from tallyline.storage import literal_glob, create_scratch_folder

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    max_length: int = 2048,
    output: str | None = None,
) -> DataFrame:
    """Split documents into sequences, write them to Parquet partitioned by length, and return them.

    Each text is encoded in full with the ``tokenizers`` file, and `eos_id` is appended. Each output
    row is one sequence: `doc_id`, `start` and `length` within the `doc_tokens` of its document,
    the token `ids` as little-endian 32-bit integers, and a unique `sequence_id`. Sequence ids are
    consecutive within a file but have gaps between files, which avoids a shuffle. `output` must be
    a new folder and defaults to a scratch folder.

    A null or empty text produces only `eos_id`. Every row is packed, including duplicates and rows
    with a null id. Other columns are ignored, and empty input produces empty output.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("the longest sequence must be a power of two")
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    eos_bytes = packed([eos_id])

    def tokenize_and_split(batches: Batches) -> Batches:
        encoder = Encoder(tokenizer_json.value)
        for batch in slice_batches(batches):
            rows = []
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                ids += eos_bytes
                n_tokens = len(ids) // BYTES_PER_ID
                for start, length in split_power_of_two(n_tokens, max_length):
                    sequence = ids[
                        start * BYTES_PER_ID : (start + length) * BYTES_PER_ID
                    ]
                    rows.append((doc_id, start, length, n_tokens, sequence))
            *int_columns, ids = zip(*rows)
            columns = [
                *(pa.array(column, pa.int64()) for column in int_columns),
                pa.array(ids),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    sequences = (
        map_batches(
            docs.select(F.col("doc_id").cast("bigint"), sanitized_text()),
            tokenize_and_split,
            _PIECE_SCHEMA,
        )
        .sortWithinPartitions("length", "doc_id", "start")
        .withColumn("sequence_id", F.monotonically_increasing_id())
    )
    output = output or f"{create_scratch_folder(spark, 'sequences')}/buckets"
    sequences.write.partitionBy("length").parquet(output)
    reader = spark.read.schema(sequences.schema).option("basePath", output)
    return reader.parquet(literal_glob(output)).select(*sequences.columns)


def split_power_of_two(n_tokens: int, max_length: int) -> Iterator[tuple[int, int]]:
    """Yield the start and length of each power-of-two sequence, longest first."""
    start = 0
    while start < n_tokens:
        length = min(max_length, 1 << ((n_tokens - start).bit_length() - 1))
        yield start, length
        start += length
