"""Serialize and parse WARC records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

_CRLF = b"\r\n"
_BLANK_LINE = _CRLF + _CRLF


@dataclass(frozen=True)
class WarcRecord:
    """A WARC record: its raw header (``head``), parsed header ``fields`` and content ``block``."""

    head: bytes
    fields: Mapping[str, str]
    block: bytes

    def __bytes__(self) -> bytes:
        return b"".join((self.head, self.block, _BLANK_LINE))

    def content(self) -> tuple[Mapping[str, str], bytes]:
        """Return the HTTP header fields and payload. A non-HTTP block is treated as the payload."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return {}, self.block
        header, _, payload = self.block.partition(_BLANK_LINE)
        return _parse_fields(header), payload


def build_http_record(
    fields: Mapping[str, str], payload: bytes, content_length: int
) -> bytes:
    """Serialize a WARC record containing an HTML response that declares ``content_length``.

    A revisit record declares the original length but has an empty payload.
    """
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": content_length,
    }
    block = _build_header("HTTP/1.1 200 OK", http_fields) + payload
    content_fields = {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return b"".join(
        (_build_header("WARC/1.1", {**fields, **content_fields}), block, _BLANK_LINE)
    )


def encode_header_uri(url: str | None) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters to make a URL header-safe."""
    return quote(url or "about:blank", safe=string.punctuation)


def parse_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of a decompressed stream, holding one in memory at a time.

    Raises:
        ValueError: On the first malformed or truncated record.
    """
    for first_line in stream:
        if not first_line.strip():
            continue
        if not first_line.startswith(b"WARC/"):
            raise ValueError(f"expected a record, found {first_line[:20]!r}")
        lines = [first_line]
        while lines[-1].strip():
            lines.append(stream.readline())
        header = b"".join(lines)
        fields = _parse_fields(header)
        content_length = fields.get("content-length", "")
        if not lines[-1] or not content_length.isdecimal():
            raise ValueError("a record's head is cut off or lacks its length")
        block = _read_up_to(stream, int(content_length))
        if len(block) < int(content_length):
            raise ValueError("a record's content is cut off")
        yield WarcRecord(header, fields, block)


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot cause a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, 2**24))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _build_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse the header fields after the first line into a dict keyed by lowercase name."""
    pairs = (
        line.partition(":") for line in header.decode(errors="replace").split("\n")[1:]
    )
    return {name.lower(): value.strip() for name, colon, value in pairs if colon}
