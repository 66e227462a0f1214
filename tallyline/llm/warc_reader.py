"""Read WARC archives into reassembled, decoded records.

A crawler may split a long record into segments, possibly across files. Segments are grouped by the
ID of the first segment, sorted by segment number, and validated against the total length declared
in the last one. Unsegmented records are decoded map-side, without a shuffle.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyline.llm.tasks import SLICE_BYTES, Batches, map_batches
from tallyline.llm.warc_format import (
    decode_chunks,
    parse_message,
    parse_records,
    payload_digest,
    parse_header_int,
)
from tallyline.operators.joins import look_up
from tallyline.storage import literal_glob, materialize, require_location

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_fields": pa.map_(pa.string(), pa.string()),
        "fault": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
    }
)

# Delimiter for streaming compressed files in parts. Any other delimiter would also work.
_PART_START = "WARC/1."


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files at `location`, one `RECORD_SCHEMA` row per record.

    `payload` is the dechunked body for HTTP messages, and the content block otherwise. WARC and
    HTTP header names are lowercased. Revisit records have no payload.

    Corrupt records are kept, with a null payload and a `fault`: ``truncated``,
    ``missing_segment``, ``conflicting_segments``, ``wrong_total_length``, ``broken_chunks`` or
    ``wrong_digest``. Missing fields are null. Identical segments are deduplicated, but unsegmented
    records are not. A directory without archives returns an empty DataFrame. Uncompressed files
    are loaded in full, so each must fit in a task's memory.
    """
    require_location(spark, location)

    def make_reader(pattern: str):
        return spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)

    compressed = make_reader("*.warc.gz").text(
        literal_glob(location), lineSep=_PART_START
    )
    uncompressed = (
        make_reader("*.warc").format("binaryFile").load(literal_glob(location))
    )
    parts = compressed.select(
        F.col("_metadata.file_path"), F.col("value").cast("binary")
    )
    parts = parts.union(uncompressed.select("path", "content"))

    # Scanning the files twice is cheaper than materializing every payload.
    segments = map_batches(parts, _read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    sorted_segments = segments.repartition("origin").sortWithinPartitions(
        "origin", "number"
    )
    schema = from_arrow_schema(RECORD_SCHEMA)
    return map_batches(parts, _read_unsegmented_records, schema).union(
        map_batches(sorted_segments, _reassemble_records, schema)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with the given columns of the record each revisit refers to.

    It is null for other record types and when the referenced record is missing. `records` is
    scanned more than once, so it should be materialized.
    """
    referenced_ids = (
        records.where(F.col("record_type") == "revisit").select("refers_to").distinct()
    )
    originals = materialize(
        records.select(
            F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
        )
        .join(referenced_ids, "refers_to", "left_semi")
        .dropDuplicates(["refers_to"])
    )
    is_revisit = (
        F.col("record_type").eqNullSafe("revisit") & F.col("refers_to").isNotNull()
    )
    resolved = look_up(records.where(is_revisit), originals, ["refers_to"], "left")
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _read_unsegmented_records(parts: Batches) -> Batches:
    records = (
        _build_record_row(
            fields, block, None if _is_complete(fields, block) else "truncated"
        )
        for fields, block in _parse_file_parts(parts)
        if not _get_origin_id(fields)
    )
    return _batch_rows(records, RECORD_SCHEMA)


def _read_segments(parts: Batches) -> Batches:
    segments = (
        (origin_id, parse_header_int(fields.get("warc-segment-number")), fields, block)
        for fields, block in _parse_file_parts(parts)
        if (origin_id := _get_origin_id(fields))
    )
    return _batch_rows(segments, _SEGMENT_SCHEMA)


def _reassemble_records(segments: Batches) -> Batches:
    rows = (row.as_py() for batch in segments for row in batch.to_struct_array())
    return _batch_rows(
        (_merge_segments(*group) for group in groupby(rows, itemgetter("origin"))),
        RECORD_SCHEMA,
    )


def _parse_file_parts(parts: Batches) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the records in a task's files.

    Assumes that files are not split across tasks and that each file's parts arrive in order.
    """
    rows = (row for batch in parts for row in zip(batch[0].to_pylist(), batch[1]))
    for _, file_rows in groupby(rows, itemgetter(0)):
        yield from parse_records(
            (_PART_START.encode() if i else b"") + part.as_py()
            for i, (_, part) in enumerate(file_rows)
        )


def _get_origin_id(fields: dict[str, str]) -> str | None:
    """Return the origin ID shared by a record's segments, or None for an unsegmented record."""
    if "warc-segment-number" in fields or fields.get("warc-type") == "continuation":
        return fields.get("warc-segment-origin-id") or fields.get("warc-record-id")
    return None


def _merge_segments(origin_id: str, segments: Iterable[dict]) -> tuple:
    """Merge segments, sorted by ascending segment number, into a single record row."""
    origin_fields = {"warc-record-id": origin_id}
    total_length = None
    fault = None
    blocks: dict[int | None, bytes] = {}
    for segment in segments:
        number = segment["number"]
        fields = dict(segment["fields"])
        block = segment["block"]
        if number == 1:
            origin_fields = fields
        if not _is_complete(fields, block):
            fault = "truncated"
        if blocks.setdefault(number, block) != block:
            fault = fault or "conflicting_segments"
        total_length = fields.get("warc-segment-total-length")
    merged_block = b"".join(blocks.values())
    if total_length is None or list(blocks) != list(range(1, len(blocks) + 1)):
        fault = fault or "missing_segment"
    elif parse_header_int(total_length) != len(merged_block):
        fault = fault or "wrong_total_length"
    return _build_record_row(origin_fields, merged_block, fault)


def _build_record_row(fields: dict[str, str], block: bytes, fault: str | None) -> tuple:
    """Decode and validate a record, returning a row that matches `RECORD_SCHEMA`."""
    record_type = fields.get("warc-type")
    http_fields = {}
    body = block
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_fields, body = parse_message(block)
    payload, digest = None, None
    if not fault and record_type != "revisit":
        is_chunked = (
            http_fields.get("transfer-encoding", "").lower().endswith("chunked")
        )
        payload = decode_chunks(body) if is_chunked else body
        if payload is None:
            fault = "broken_chunks"
        elif not _digest_matches(fields, digest := payload_digest(payload), body):
            payload = None
            digest = None
            fault = "wrong_digest"
    url = fields.get("warc-target-uri")
    refers_to = fields.get("warc-refers-to")
    return (
        fields.get("warc-record-id"),
        record_type,
        url,
        refers_to,
        fields,
        http_fields,
        fault,
        digest,
        payload,
    )


def _digest_matches(fields: dict[str, str], digest: str, body: bytes) -> bool:
    """Verify the declared Base32 SHA-1, if any. Some crawlers hash the body before dechunking."""
    expected = fields.get("warc-payload-digest", "").upper()
    if not expected.startswith("SHA1:") or len(expected) != len(digest):
        return True
    return expected == digest.upper() or expected == payload_digest(body).upper()


def _is_complete(fields: dict[str, str], block: bytes) -> bool:
    return parse_header_int(fields.get("content-length")) == len(block)


def _batch_rows(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    """Group rows into size-limited batches, assuming the last column dominates row size."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += len(row[-1] or b"") + 1000
        if n_bytes >= SLICE_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)
