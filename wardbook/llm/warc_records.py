"""Serialize and parse WARC records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

RECORD_TERMINATOR = b"\r\n\r\n"
MAGIC = b"WARC/"
# Delimiter between records; it can also occur inside a content block. It uses only the last byte of
# RECORD_TERMINATOR because Hadoop's line reader can miss a delimiter with a repeating prefix.
RECORD_BOUNDARY = RECORD_TERMINATOR[-1:] + MAGIC

_HTTP_STATUS_PATTERN = re.compile(rb"HTTP/[\d.]+ (\d{3})")
_FOLDED_LINE_PATTERN = re.compile(r"\r\n[ \t]+")
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")


class WarcRecord(NamedTuple):
    """A parsed record. ``fields`` is set for metadata records; ``fault`` describes any error."""

    record_id: str | None
    record_type: str | None
    target_uri: str | None
    date: str | None
    concurrent_to: list[str]
    refers_to: str | None
    status: int | None
    http_head: str | None
    fields: list[tuple[str, str]] | None
    payload: bytes | None
    payload_bytes: int
    payload_digest: str
    fault: str | None


def digest(data: bytes) -> str:
    """Return the base32-encoded SHA-1 digest, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def compress_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member so it can be read independently."""
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    header = f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n"
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=31)
    return (
        compressor.compress(header.encode() + block + RECORD_TERMINATOR)
        + compressor.flush()
    )


def parse_records(chunks: Iterable[bytes]) -> Iterator[WarcRecord]:
    """Parse records from an archive split on :data:`RECORD_BOUNDARY`.

    A block containing the delimiter is reassembled using its Content-Length. If the chunks do not
    add up to that length, the record is flagged as corrupt and parsing continues.
    """
    chunks = iter(chunks)
    pushback: list[bytes] = []

    def read_chunk() -> bytes | None:
        return pushback.pop() if pushback else next(chunks, None)

    while (chunk := read_chunk()) is not None:
        header = chunk.partition(RECORD_TERMINATOR[:-1])[0]
        version, _, header_lines = header.removeprefix(MAGIC).partition(b"\r\n")
        headers = _parse_named_fields(header_lines)
        start = len(header) + len(RECORD_TERMINATOR)
        content_length = "".join(headers["content-length"][:1])
        if not version[:1].isdigit() or not _CONTENT_LENGTH_PATTERN.fullmatch(
            content_length
        ):
            yield _build_record(headers, chunk[start:], "bad header")
            continue
        end = start + int(content_length)
        parts = [chunk]
        size = len(chunk)
        while size < end and (next_chunk := read_chunk()) is not None:
            parts.append(next_chunk)
            size += len(RECORD_BOUNDARY) + len(next_chunk)
        record_bytes = RECORD_BOUNDARY.join(parts)
        if size >= end and not record_bytes[end:].strip(RECORD_TERMINATOR):
            yield _build_record(headers, record_bytes[start:end], None)
        else:
            pushback += reversed(parts[1:])
            yield _build_record(headers, chunk[start:], "wrong length")


def _parse_named_fields(lines: bytes) -> dict[str, list[str]]:
    fields = defaultdict(list)
    for line in _FOLDED_LINE_PATTERN.sub(" ", lines.decode(errors="replace")).split(
        "\r\n"
    ):
        name, colon, value = line.partition(":")
        if colon:
            fields[name.lower()].append(value.strip())
    return fields


def _build_record(
    headers: dict[str, list[str]], block: bytes, error: str | None
) -> WarcRecord:
    get_header = {name: values[0] for name, values in headers.items() if values}.get
    record_type = get_header("warc-type")
    content_type = get_header("content-type", "")
    status = http_head = fields = None
    payload = block
    if content_type.startswith("application/http"):
        head_bytes, _, payload = block.partition(RECORD_TERMINATOR)
        http_head = head_bytes.decode("latin-1")
        status = _HTTP_STATUS_PATTERN.match(head_bytes)
    elif content_type.startswith("application/warc-fields"):
        fields = [
            (name, ", ".join(values))
            for name, values in _parse_named_fields(block).items()
        ]
    payload_digest = digest(payload)
    algorithm, _, declared_digest = (
        get_header("warc-payload-digest", "").upper().partition(":")
    )
    if algorithm == "SHA1" and len(declared_digest) == len(payload_digest):
        if record_type == "revisit":
            payload_digest = declared_digest
        elif declared_digest != payload_digest:
            error = error or "wrong digest"
    uri = get_header("warc-target-uri")
    return WarcRecord(
        get_header("warc-record-id"),
        record_type,
        uri and uri.strip("<>"),
        get_header("warc-date"),
        headers["warc-concurrent-to"],
        get_header("warc-refers-to"),
        status and int(status[1]),
        http_head,
        fields,
        payload,
        len(payload),
        payload_digest,
        error,
    )
