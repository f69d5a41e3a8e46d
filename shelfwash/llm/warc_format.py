"""Serialization and parsing of WARC 1.1 records and the HTTP responses they contain."""

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"

_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record, omitting fields whose value is None."""
    all_fields = {**fields, "Content-Length": len(block)}
    header = "".join(
        f"{name}: {value}\r\n"
        for name, value in all_fields.items()
        if value is not None
    )
    return b"".join([b"WARC/1.1\r\n", header.encode(), CRLF, block, CRLF, CRLF])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and content block of each record, with field names lowercased.

    Raises ValueError if the record framing is invalid.
    """
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {line[:40]!r}")
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and name:
                fields[name] += " " + line.strip(" \t")
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip(" \t")
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError(f"WARC record {fields.get('warc-record-id')} is cut short")
        yield fields, block


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response that carries the payload with chunked transfer encoding."""
    chunks = (payload[i : i + chunk_bytes] for i in range(0, len(payload), chunk_bytes))
    return _HTTP_HEADER + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def extract_response_payload(response: bytes) -> bytes | None:
    """Return the HTTP response body with any chunked encoding removed, or None if malformed."""
    if not (header_end := _HEADER_END_PATTERN.search(response)):
        return None
    offset, chunks = header_end.end(), []
    if not _CHUNKED_ENCODING_PATTERN.search(response, 0, header_end.start()):
        return response[offset:]
    while size_line := _CHUNK_SIZE_PATTERN.match(response, offset):
        if not (size := int(size_line[1], 16)):
            return b"".join(chunks)
        end = size_line.end() + size
        if response[end : end + 2] != CRLF:
            break
        chunks.append(response[size_line.end() : end])
        offset = end + 2
    return None
