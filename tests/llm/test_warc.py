"""Tests for lossless WARC round trips and parsing of handcrafted records, some deliberately corrupted."""

import gzip
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyline.llm.warc_format import decode_chunks, format_record, parse_records
from tallyline.llm.warc_reader import read_archives, resolve_revisits
from tallyline.llm.warc_writer import ArchiveLayout, write_archives
from tallyline.storage import materialize
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, sort_rows, collect_sorted_rows

CAPTURE_SCHEMA = "capture_id bigint, url string, payload binary"
CAPTURE_ID_EXPR = "cast(fields['capture-id'] as bigint) as capture_id"

HTTP_MESSAGE = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    b"5;note=x\r\nHello\r\nA\r\n, archive!\r\n0\r\nTrailer: y\r\n\r\n"
)
WARC_RESPONSE_HEADERS = {
    "WARC-Type": "response",
    "Content-Type": "application/http; msgtype=response",
}


def build_segments(record_id: str, total: int = len(HTTP_MESSAGE)) -> list[bytes]:
    """Split `HTTP_MESSAGE` into three WARC segments, with boundaries mid-header and mid-chunk."""
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Segment-Origin-ID": record_id,
    }
    final_headers = {"WARC-Segment-Number": 3, "WARC-Segment-Total-Length": total}
    return [
        format_record(
            WARC_RESPONSE_HEADERS
            | {"WARC-Record-ID": record_id, "WARC-Segment-Number": 1},
            HTTP_MESSAGE[:25],
        ),
        format_record(
            continuation_headers | {"WARC-Segment-Number": 2}, HTTP_MESSAGE[25:60]
        ),
        format_record(continuation_headers | final_headers, HTTP_MESSAGE[60:]),
    ]


@pytest.mark.parametrize(
    ("body", "payload"),
    [
        (b"0\r\n\r\n", b""),
        (b"4\r\n0\r\n\r\r\n0\r\n", b"0\r\n\r"),
        (b"2\r\nabc\r\n0\r\n\r\n", None),
        (b"2\r\nab\r\n", None),
        (b"plain", None),
    ],
)
def test_decode_chunks_returns_payload_or_none_if_malformed(body, payload):
    assert decode_chunks(body) == payload


def test_records_are_parsed_regardless_of_buffer_size():
    nested_record = format_record({"WARC-Type": "resource"}, b"inner")
    folded_header_record = (
        b"WARC/1.0\r\nNote: one\r\n two\r\ncontent-length: 0\r\n\r\n\r\n\r\n"
    )
    data = (
        format_record({"WARC-Type": "metadata"}, nested_record)
        + b"litter"
        + folded_header_record
    )
    for size in (1, 7, len(data)):
        records = list(
            parse_records(data[n : n + size] for n in range(0, len(data), size))
        )
        assert [block for _, block in records] == [nested_record, b""]
        assert records[1][0]["note"] == "one two"


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    records = (
        build_segments("sound")
        + build_segments("sound")[1:2]
        + build_segments("longer", total=999)
    )
    records += (
        build_segments("gap")[::2]
        + build_segments("headless")[1:]
        + build_segments("endless")[:2]
    )
    records += [
        *build_segments("torn"),
        build_segments("torn")[1].replace(b"Chunked", b"CHUNKED"),
    ]
    records.append(
        format_record(
            WARC_RESPONSE_HEADERS | {"WARC-Record-ID": "framing"}, HTTP_MESSAGE[:-25]
        )
    )
    bad_digest_headers = {
        "WARC-Record-ID": "forged",
        "WARC-Payload-Digest": "sha1:" + "A" * 32,
    }
    records.append(
        format_record(WARC_RESPONSE_HEADERS | bad_digest_headers, HTTP_MESSAGE)
    )
    Random(1).shuffle(records)
    truncated_record = format_record(
        WARC_RESPONSE_HEADERS | {"WARC-Record-ID": "cut"}, HTTP_MESSAGE
    )[:-9]
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]) + truncated_record)
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    assert collect_sorted_rows(
        read_archives(spark, str(tmp_path)).select("record_id", "fault", "payload")
    ) == [
        ("cut", "truncated", None),
        ("endless", "missing_segment", None),
        ("forged", "wrong_digest", None),
        ("framing", "broken_chunks", None),
        ("gap", "missing_segment", None),
        ("headless", "missing_segment", None),
        ("longer", "wrong_total_length", None),
        ("sound", None, b"Hello, archive!"),
        ("torn", "conflicting_segments", None),
    ]


@pytest.mark.parametrize(
    "layout", [ArchiveLayout(), ArchiveLayout(segment_bytes=500, chunk_bytes=33)]
)
def test_round_trip_preserves_payloads(spark, no_broadcasts, tmp_path, layout):
    rng = Random(2)
    archive_dir = str(tmp_path / "crawl [1] 100%")
    payloads = [None, b"", b"".join(build_segments("nested")), rng.randbytes(2_500_000)]
    payloads += [rng.randbytes(n) for n in range(300, 480)] + [b"same"] * 200
    rows = [
        (n, f"http://example.org/{n}", payload) for n, payload in enumerate(payloads)
    ]
    captures_df = with_conflicting_columns(
        create_df(spark, rows, CAPTURE_SCHEMA).repartition(3)
    )
    assert not write_archives(captures_df, archive_dir, layout).isEmpty()

    records_df = materialize(
        read_archives(spark, archive_dir).selectExpr("*", CAPTURE_ID_EXPR)
    )
    resolved_df = resolve_revisits(records_df, "capture_id", "payload").select(
        "capture_id",
        "url",
        "original.capture_id",
        F.coalesce("original.payload", "payload"),
    )
    last_id_by_payload = {payload or b"": n for n, _, payload in rows}
    original_ids = [last_id_by_payload[payload or b""] for payload in payloads]
    assert collect_sorted_rows(resolved_df) == sort_rows(
        (n, url, None if original_ids[n] == n else original_ids[n], payload or b"")
        for n, url, payload in rows
    )


def test_write_archives_handles_edge_cases_and_empty_input(spark, tmp_path):
    rows = [(1, None, b"tiny"), (2, "a b\r\n", b"tiny"), (None, "c", b"larger")]
    rows += [(3, "d", b"larger"), (4, "e", b"larger"), (4, "e", b"larger")]
    write_archives(
        create_df(spark, rows, CAPTURE_SCHEMA),
        str(tmp_path / "odd"),
        ArchiveLayout(min_revisit_bytes=5),
    )
    records_df = read_archives(spark, str(tmp_path / "odd"))
    assert collect_sorted_rows(
        records_df.selectExpr(CAPTURE_ID_EXPR, "url", "record_type")
    ) == [
        (1, "", "response"),
        (2, "a%20b%0D%0A", "response"),
        (3, "d", "revisit"),
        (4, "e", "response"),
        (4, "e", "response"),
        (None, "c", "response"),
    ]
    with pytest.raises(FileExistsError):
        write_archives(create_df(spark, rows, CAPTURE_SCHEMA), str(tmp_path / "odd"))
    assert write_archives(
        create_df(spark, [], CAPTURE_SCHEMA), str(tmp_path / "none")
    ).isEmpty()
    assert read_archives(spark, str(tmp_path / "none")).isEmpty()
