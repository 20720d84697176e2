"""Parse and serialize WARC 1.1 records (ISO 28500) and the HTTP messages they contain (RFC 9112)."""

from __future__ import annotations

import base64
import hashlib
import io
import re
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:[^\n]*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_MAX_VERSION_LINE_BYTES = 64
_PART_BYTES = 1 << 20


class FramingError(ValueError):
    """Raised when a WARC record or HTTP message is malformed."""


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers set to None and percent-encoding control characters."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    lines = [
        (
            line
            if line.isprintable()
            else _CONTROL_CHARS.sub(lambda match: quote(match[0]), line)
        )
        for line in lines
    ]
    header_text = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
    )
    return b"".join([header_text.encode(), block, b"\r\n\r\n"])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """Yield each record's headers (with lowercase names) and block parts. Consume the parts before advancing."""
    while version := stream.readline(_MAX_VERSION_LINE_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise FramingError("no record starts here")
        headers = _parse_fields(stream)
        if not headers.get("content-length", "").isdecimal():
            raise FramingError("a record has no length")
        parts = _read_block(stream, int(headers["content-length"]))
        yield headers, parts
        drain_parts(parts)


def drain_parts(parts: Iterable[bytes]) -> None:
    deque(parts, maxlen=0)


def encode_chunks(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(
        [*(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks), b"0\r\n\r\n"]
    )


def decode_chunks(body: bytes) -> bytes:
    """Decode a body with chunked transfer encoding, ignoring chunk extensions and trailer fields."""
    chunks, position = [], 0
    while chunk_header := _CHUNK_HEADER.match(body, position):
        size = int(chunk_header[1], 16)
        if not size:
            return b"".join(chunks)
        end = chunk_header.end() + size
        if end > len(body) or not (line_end := _LINE_END.match(body, end)):
            break
        chunks.append(body[chunk_header.end() : end])
        position = line_end.end()
    raise FramingError(f"no whole chunk at byte {position}")


def http_payload(message: bytes) -> bytes:
    """Return the HTTP message body, dechunked if needed. Content encodings such as gzip are not decoded."""
    header_end = _HEADER_END.search(message)
    if not header_end:
        raise FramingError("the HTTP header does not end")
    body = message[header_end.end() :]
    return (
        decode_chunks(body) if _CHUNKED.search(message, 0, header_end.start()) else body
    )


def stream_http_payload(parts: Iterable[bytes]) -> Iterator[bytes]:
    """Yield the HTTP message body in parts, using bounded memory. Streaming version of `http_payload`."""
    stream = io.BufferedReader(_PartsReader(parts))
    chunked = _CHUNKED.match(_read_line(stream))
    while not _LINE_END.fullmatch(line := _read_line(stream)):
        chunked = chunked or _CHUNKED.match(line)
    if not chunked:
        yield from iter(lambda: stream.read(_PART_BYTES), b"")
        return
    while chunk_header := _CHUNK_HEADER.match(_read_line(stream)):
        if not (remaining := int(chunk_header[1], 16)):
            return
        while remaining and (part := stream.read(min(remaining, _PART_BYTES))):
            remaining -= len(part)
            yield part
        if not _LINE_END.fullmatch(stream.readline(2)):
            break
    raise FramingError("a chunk is not whole")


class _PartsReader(io.RawIOBase):
    def __init__(self, parts: Iterable[bytes]) -> None:
        self._parts = filter(None, parts)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        pending = self._rest or memoryview(next(self._parts, b""))
        size = min(len(buffer), len(pending))
        buffer[:size], self._rest = pending[:size], pending[size:]
        return size


def _read_line(stream: BinaryIO) -> bytes:
    """Read a line with its terminator. Multi-megabyte lines keep only their head and tail, which determine framing."""
    head, tail = stream.readline(_PART_BYTES), b""
    while not (tail or head).endswith(b"\n"):
        if not (part := stream.readline(_PART_BYTES)):
            raise FramingError("a line does not end")
        tail = tail[-_PART_BYTES:] + part
    return head + tail


def _parse_fields(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name is not None and line[0] in " \t":
            headers[name] = f"{headers[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            headers[name] = value.strip(" \t")
    return headers


def _read_block(stream: BinaryIO, length: int) -> Iterator[bytes]:
    """Yield a block in one or more bounded parts, so that a corrupt length cannot cause an oversized allocation."""
    for start in range(0, max(length, 1), _PART_BYTES):
        size = min(length - start, _PART_BYTES)
        if len(part := stream.read(size)) < size:
            raise EOFError("the file ends within a record")
        yield part
