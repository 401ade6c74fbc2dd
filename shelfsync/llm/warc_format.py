"""Streaming WARC 1.1 (ISO 28500) reader and writer. Records are processed in chunks, never buffered in full."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

CHUNK_SCHEMA = """
    record_id string, record_type string, captured_at string, url string, page_id string, refers_to string,
    profile string, declared_digest string, content_type string, http_head binary, payload_bytes long,
    chunk_no int, is_last boolean, running_digest string, data binary"""

# WARC header names for the leading columns of a chunk, in order. WARC-Page-ID is an extension field.
_HEADER_FIELDS = (
    "WARC-Record-ID",
    "WARC-Type",
    "WARC-Date",
    "WARC-Target-URI",
    "WARC-Page-ID",
    "WARC-Refers-To",
    "WARC-Profile",
    "WARC-Payload-Digest",
    "Content-Type",
)
_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 16 << 20
_INVALID_FIELD_PATTERN = re.compile(r"[\x00-\x1f\x7f]|^ | $")
_HEX_SHA256 = re.compile("sha256:[0-9a-f]{64}")
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class CorruptRecordError(ValueError):
    """Raised when a record is truncated, has out-of-order chunks, or fails digest validation."""


class Chunk(NamedTuple):
    """One row of the chunk table: a slice of a record's payload, along with the record's header fields."""

    record_id: str
    record_type: str
    captured_at: str
    url: str | None
    page_id: str | None
    refers_to: str | None
    profile: str | None
    declared_digest: str | None
    content_type: str | None
    http_head: bytes
    payload_bytes: int
    chunk_no: int
    is_last: bool
    running_digest: str | None
    """The SHA-256 of the payload up to the end of this chunk."""
    data: bytes


def write_record(
    stream: BinaryIO, first_chunk: Chunk, remaining_chunks: Iterator[Chunk]
) -> None:
    """Write one record as a gzip member, starting at `first_chunk` and consuming `remaining_chunks` as needed."""
    fields = [
        (name, value)
        for name, value in zip(_HEADER_FIELDS, first_chunk)
        if value is not None
    ]
    fields.append(
        ("Content-Length", str(len(first_chunk.http_head) + first_chunk.payload_bytes))
    )
    lines = (
        f"{name}: {_INVALID_FIELD_PATTERN.sub(lambda match: quote(match[0]), value)}\r\n"
        for name, value in fields
    )
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    digest = hashlib.sha256()
    stream.write(
        compressor.compress(
            f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + first_chunk.http_head
        )
    )
    chunk, chunk_no, bytes_written = first_chunk, 0, 0
    while True:
        if chunk is None or (chunk.record_id, chunk.chunk_no) != (
            first_chunk.record_id,
            chunk_no,
        ):
            raise CorruptRecordError(
                f"Chunk {chunk_no} of {first_chunk.record_id} is missing or out of order."
            )
        stream.write(compressor.compress(chunk.data))
        digest.update(chunk.data)
        bytes_written += len(chunk.data)
        if chunk.is_last:
            break
        chunk = next(remaining_chunks, None)
        chunk_no = chunk_no + 1
    if bytes_written != first_chunk.payload_bytes:
        raise CorruptRecordError(
            f"{first_chunk.record_id} has {bytes_written} bytes and not {first_chunk.payload_bytes}."
        )
    _check_digest(first_chunk, digest.hexdigest())
    stream.write(compressor.compress(_RECORD_END) + compressor.flush())


def read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of every record in an uncompressed stream. An empty payload yields one empty chunk."""
    while version := stream.readline(64):
        if not version.startswith(b"WARC/1."):
            raise CorruptRecordError(f"A record begins with {version!r}.")
        fields = _parse_fields(_read_header(stream, _MAX_HEADER_BYTES))
        if not fields.get("content-length", "").isdecimal():
            raise CorruptRecordError("A record has no length.")
        block_bytes = int(fields["content-length"])
        is_http = fields.get("content-type", "").lower().startswith("application/http")
        http_head = (
            _read_header(stream, min(block_bytes, _MAX_HEADER_BYTES))
            if is_http
            else b""
        )
        header = (
            *(fields.get(name.lower()) for name in _HEADER_FIELDS),
            http_head,
            block_bytes - len(http_head),
        )
        yield from _read_payload(stream, header, chunk_bytes)
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise CorruptRecordError(f"{header[0]} does not end where its length says.")


def _read_payload(stream: BinaryIO, header: tuple, chunk_bytes: int) -> Iterator[Chunk]:
    payload_bytes = header[-1]
    digest = hashlib.sha256()
    for chunk_no, offset in enumerate(range(0, max(payload_bytes, 1), chunk_bytes)):
        expected_bytes = min(chunk_bytes, payload_bytes - offset)
        data = stream.read(expected_bytes)
        if len(data) < expected_bytes:
            raise CorruptRecordError(f"{header[0]} is cut off.")
        digest.update(data)
        chunk = Chunk(
            *header,
            chunk_no,
            offset + expected_bytes == payload_bytes,
            digest.hexdigest(),
            data,
        )
        if chunk.is_last:
            _check_digest(chunk, chunk.running_digest)
        yield chunk


def _check_digest(chunk: Chunk, digest: str) -> None:
    """Validate the declared digest if it is hex SHA-256. Skip revisits, whose digest is of another record's payload."""
    declared = chunk.declared_digest or ""
    if (
        chunk.record_type != "revisit"
        and _HEX_SHA256.fullmatch(declared)
        and declared != f"sha256:{digest}"
    ):
        raise CorruptRecordError(
            f"The payload of {chunk.record_id} does not have its declared digest."
        )


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, stopping at `max_bytes`."""
    header = bytearray()
    while len(header) < max_bytes and (
        line := stream.readline(max_bytes - len(header))
    ):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(rb"\r?\n[ \t]+", b" ", header)
    parts = (line.partition(b":") for line in unfolded.splitlines() if line)
    return {
        name.decode("latin-1").lower(): value.strip().decode(errors="replace")
        for name, _, value in parts
    }
