"""Write captured pages to WARC archives, deduplicating payloads."""

import gzip
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.tasks import Batches, map_batches
from tallyline.llm.warc_format import (
    format_record,
    format_response,
    escape_header_url,
    payload_digest,
)
from tallyline.operators.joins import look_up
from tallyline.storage import to_arrow_uri, list_names, make_folder, materialize

# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

HTTP_RESPONSE = "application/http; msgtype=response"


@dataclass(frozen=True)
class ArchiveLayout:
    """Options for serializing captures as WARC records.

    Blocks longer than `segment_bytes` are split into continuation records. If `chunk_bytes` is set,
    bodies use chunked transfer encoding. Payloads below `min_revisit_bytes` are not deduplicated.
    """

    segment_bytes: int = 2**20
    chunk_bytes: int | None = None
    min_revisit_bytes: int = 0
    content_type: str = "text/html; charset=utf-8"


def write_archives(
    captures: DataFrame, output_dir: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write `capture_id`, `url` and `payload` rows to a new or empty directory, one file per task.

    Among captures with identical payloads, the one with the highest ID is written as the response
    and the rest as revisits of it. Each record is a separate gzip member, with the ID in its
    ``Capture-ID`` field. Returns the `path` and `n_records` of each file.

    Null payloads and URLs are treated as empty. A capture with a null ID is always a response.
    Duplicate rows are all written, with the same record ID. Other columns are ignored, and empty
    input produces no files.
    """
    spark = captures.sparkSession
    if list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    output_dir = make_folder(spark, output_dir)
    uri = to_arrow_uri(output_dir)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    url = F.make_valid_utf8(F.coalesce(F.col("url").cast("string"), F.lit("")))
    # Deduplicate on SHA-256 because SHA-1, used for WARC digests, has known collisions.
    captures = captures.select(
        F.col("capture_id").cast("bigint"),
        url.alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    duplicate_groups = materialize(
        captures.filter(F.octet_length("payload") >= layout.min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("capture_id", "url")).alias("original"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
        .drop("n")
    )
    original = F.when(
        F.col("capture_id") < F.col("original.capture_id"), F.col("original")
    )
    with_originals = look_up(
        captures, duplicate_groups, ["content"], "left"
    ).withColumn("original", original)

    def write_partition(batches: Batches) -> Batches:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        if first_row := next(rows, None):
            records = (
                record
                for row in chain([first_row], rows)
                for record in _records(row, layout, date)
            )
            filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
            n_records = _write_file(uri, filename, records)
            yield pa.record_batch(
                {"path": [f"{output_dir}/{filename}"], "n_records": [n_records]}
            )

    return materialize(
        map_batches(
            with_originals.drop("content"),
            write_partition,
            "path string, n_records bigint",
        )
    )


def _write_file(output_uri: str, filename: str, records: Iterator[bytes]) -> int:
    """Write to a temporary file and rename it on completion, making task retries idempotent."""
    fs, output_dir = FileSystem.from_uri(output_uri)
    temp_path = f"{output_dir}/_draft-{uuid.uuid4().hex}"
    n_records = 0
    with fs.open_output_stream(temp_path, buffer_size=2**20) as stream:
        for n_records, record in enumerate(records, 1):
            stream.write(gzip.compress(record, compresslevel=1, mtime=0))
    fs.move(temp_path, f"{output_dir}/{filename}")
    return n_records


def _records(capture: dict, layout: ArchiveLayout, date: str) -> Iterator[bytes]:
    digest = payload_digest(capture["payload"])
    record_id = _record_id(capture["capture_id"], capture["url"], digest)
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": escape_header_url(capture["url"]),
    }
    capture_fields = common_fields | {
        "WARC-Record-ID": record_id,
        "WARC-Payload-Digest": digest,
        "Capture-ID": capture["capture_id"],
    }
    if original := capture["original"]:
        revisit_fields = {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(
                original["capture_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": escape_header_url(original["url"]),
            "WARC-Refers-To-Date": date,
        }
        yield format_record(
            {"WARC-Type": "revisit"} | capture_fields | revisit_fields, b""
        )
        return

    block = format_response(capture["payload"], layout.content_type, layout.chunk_bytes)
    fields = (
        {"WARC-Type": "response"} | capture_fields | {"Content-Type": HTTP_RESPONSE}
    )
    if len(block) <= layout.segment_bytes:
        yield format_record(fields, block)
        return
    for number, start in enumerate(range(0, len(block), layout.segment_bytes), 1):
        if number > 1:
            fields = {
                "WARC-Type": "continuation",
                **common_fields,
                "WARC-Record-ID": _record_id(record_id, number),
                "WARC-Segment-Origin-ID": record_id,
            }
        stop = start + layout.segment_bytes
        total_length = len(block) if stop >= len(block) else None
        segment_fields = {
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": total_length,
        }
        yield format_record(fields | segment_fields, block[start:stop])


def _record_id(*key_parts: object) -> str:
    """Return a deterministic record ID that is consistent across tasks."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"
