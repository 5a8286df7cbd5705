"""Parse WARC records (ISO 28500) from a byte stream."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"

_MAX_HEADER_BYTES = 16 << 20
_READ_CHUNK_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when a stream contains malformed or truncated WARC data."""


@dataclass(frozen=True)
class WarcRecord:
    """A record's raw `header`, its `fields` keyed by lowercase name, and its content `block`.

    The block is streamed in chunks and must be fully consumed before the next record is read.
    """

    header: bytes
    fields: dict[str, str]
    block: Iterator[bytes]


def iter_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records from an uncompressed stream, delimiting blocks by Content-Length only."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"Expected a record, but found {line[:20]!r}")
        header = bytearray(line)
        while line.strip():
            line = stream.readline(_MAX_HEADER_BYTES - len(header))
            if not line.endswith(b"\n"):
                raise CorruptArchiveError("The header of a record does not end")
            header += line
        fields = parse_header_fields(header)
        length = fields.get("content-length", "")
        if not length.isdecimal():
            raise CorruptArchiveError("A record has no valid Content-Length")
        yield WarcRecord(bytes(header), fields, _read_chunks(stream, int(length)))


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse WARC or HTTP header fields, skipping the first line and unfolding continuations."""
    text = header.decode(errors="replace").replace("\r\n", "\n")
    lines = text.replace("\n ", " ").replace("\n\t", " ").split("\n")[1:]
    pairs = (line.split(":", 1) for line in lines if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def _read_chunks(stream: BinaryIO, length: int) -> Iterator[bytes]:
    while length:
        chunk = stream.read(min(length, _READ_CHUNK_BYTES))
        if not chunk:
            raise CorruptArchiveError("The archive ends within a record")
        length -= len(chunk)
        yield chunk
