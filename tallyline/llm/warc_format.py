"""Parse and serialize WARC records (ISO 28500) and the HTTP messages they contain (RFC 9112)."""

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping

# Terminates WARC headers, HTTP headers and WARC content blocks.
BLANK_LINE = b"\r\n\r\n"

_RECORD_START = re.compile(rb"WARC/\d+\.\d+\r\n")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CONTROL = re.compile(r"[\x00-\x20\x7f]")


def payload_digest(payload: bytes) -> str:
    """Return the payload's Base32 SHA-1 digest in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def escape_header_url(url: str) -> str:
    """Percent-encode spaces and control characters so that the URL stays on one header line."""
    return _CONTROL.sub(lambda match: f"%{ord(match[0]):02X}", url)


def parse_header_int(value: str | None) -> int | None:
    """Parse a header value as a non-negative integer of up to 18 digits, or return None."""
    return int(value) if value and value.isdecimal() and len(value) < 19 else None


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def parse_records(parts: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and block of each record in a file streamed in parts of any size.

    Bytes between records are skipped. A truncated block is returned as is, and a record without a
    valid Content-Length gets an empty block.
    """
    parts, buffer = iter(parts), bytearray()

    def read_next_part() -> bool:
        part = next(parts, None)
        buffer.extend(part or b"")
        return part is not None

    while True:
        start_match = _RECORD_START.search(buffer)
        header_end = buffer.find(BLANK_LINE, start_match.start()) if start_match else -1
        if header_end < 0:
            if read_next_part():
                continue
            if not start_match:
                return
            header_end = len(buffer)
        fields = _parse_fields(buffer[start_match.end() : header_end])
        del buffer[: header_end + len(BLANK_LINE)]
        length = parse_header_int(fields.get("content-length")) or 0
        while len(buffer) < length and read_next_part():
            pass
        yield fields, bytes(buffer[:length])
        del buffer[:length]


def format_response(
    payload: bytes, content_type: str, chunk_bytes: int | None
) -> bytes:
    """Serialize an HTTP response, using chunked transfer encoding if `chunk_bytes` is set."""
    header = f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\n".encode()
    if not chunk_bytes:
        return header + b"Content-Length: %d\r\n\r\n%b" % (len(payload), payload)
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    body = b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])
    return header + b"Transfer-Encoding: chunked\r\n\r\n" + body


def parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Return the header fields and raw body of an HTTP message."""
    header, _, body = message.partition(BLANK_LINE)
    return _parse_fields(header.partition(b"\r\n")[2]), body


def decode_chunks(body: bytes) -> bytes | None:
    """Decode a chunked body, discarding extensions and trailers. Return None if it is malformed."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        chunk_end = size_match.end() + int(size_match[1], 16)
        if chunk_end == size_match.end():
            return b"".join(chunks)
        if body[chunk_end : chunk_end + 2] != b"\r\n":
            break
        chunks.append(body[size_match.end() : chunk_end])
        offset = chunk_end + 2
    return None


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name, unfolding continuation lines."""
    text = header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    pairs = (line.partition(":") for line in text.split("\r\n"))
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}
