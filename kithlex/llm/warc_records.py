"""WARC records (ISO 28500) and the HTTP responses they contain."""

import base64
import codecs
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import BinaryIO

# A blank line terminates record and response headers, and the same four bytes follow every record.
BLANK_LINE = b"\r\n\r\n"

# Chunk size for decompressing and decoding payloads.
_PIECE_BYTES = 1 << 20

_END_OF_HEAD = re.compile(rb"\r?\n\r?\n")
_FOLD = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[^\n]*\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII)

# An HTML charset declaration, if present, must appear within this many bytes.
_DECLARATION_BYTES = 1_024


class WarcParseError(ValueError):
    """Raised when a record or its payload is malformed. The message gives the cause."""


class Headers:
    """Header fields with order and duplicates preserved. Lookups are case-insensitive and return the first match."""

    def __init__(self, fields: Iterable[tuple[str, str | None]]) -> None:
        self.fields = [(name, value) for name, value in fields if value is not None]
        self._first = {name.lower(): value for name, value in reversed(self.fields)}

    def get(self, name: str, default: str | None = None) -> str | None:
        return self._first.get(name.lower(), default)


def _split_message(raw: bytes, protocol: str) -> tuple[str, Headers, bytes]:
    """Split a WARC record or HTTP response into its start line, headers and body."""
    match = (
        _END_OF_HEAD.search(raw) if raw.startswith(f"{protocol}/".encode()) else None
    )
    if match is None:
        raise WarcParseError(f"no {protocol} headers")
    start_line, *lines = (
        _FOLD.sub(" ", raw[: match.start()].decode(errors="replace"))
        .replace("\r", "")
        .split("\n")
    )
    fields = (line.partition(":") for line in lines)
    return (
        start_line,
        Headers((name.strip(), value.strip()) for name, _, value in fields),
        raw[match.end() :],
    )


def _declared_length(headers: Headers) -> int:
    length = headers.get("Content-Length", "")
    if not (length.isdecimal() and len(length) < 19):
        raise WarcParseError("no valid Content-Length")
    return int(length)


@dataclass(frozen=True)
class Record:
    headers: Headers
    block: bytes

    @classmethod
    def parse(cls, raw: bytes) -> "Record":
        _, headers, body = _split_message(raw, "WARC")
        length = _declared_length(headers)
        if len(body) < length:
            raise WarcParseError("the block is cut off")
        return cls(headers, body[:length])

    def to_bytes(self) -> bytes:
        """Serialize the record without the ``BLANK_LINE`` that follows it in a file."""
        lines = [
            "WARC/1.1",
            *(f"{name}: {value}" for name, value in self.headers.fields),
        ]
        return "\r\n".join(lines).encode() + BLANK_LINE + self.block


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks: decompressing streams preallocate reads, and the length may be corrupt."""
    chunks = []
    while chunk := stream.read(min(length, 1 << 20)):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield the raw records of a file. Unexpected data between records is also yielded and will fail to parse."""
    header_lines: list[bytes] = []
    for line in stream:
        if line.startswith(b"WARC/") and header_lines:
            yield b"".join(header_lines)
            header_lines = []
        if header_lines or line.strip():
            header_lines.append(line)
        if header_lines and header_lines[0].startswith(b"WARC/") and not line.strip():
            raw, header_lines = b"".join(header_lines), []
            try:
                raw += _read_up_to(
                    stream, _declared_length(_split_message(raw, "WARC")[1])
                )
            except WarcParseError:
                pass
            yield raw
    if header_lines:
        yield b"".join(header_lines)


def digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def is_digest_mismatch(labelled_digest: str | None, content: bytes) -> bool:
    """Return whether a base32 or hex digest uses a supported algorithm and does not match ``content``."""
    algorithm, _, expected = (labelled_digest or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, content).digest()
    return expected != actual.hex() and expected.rstrip("=") != base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked body. Unchunked bodies pass through, since crawlers often dechunk but keep the header."""
    chunks, position = [], 0
    while header := _CHUNK_SIZE.match(body, position):
        if not (size := int(header[1], 16)):
            return b"".join(chunks)
        position = header.end() + size
        chunks.append(body[header.end() : position])
    return body


def _iter_body_slices(body: bytes) -> Iterator[bytes]:
    return (
        body[start : start + _PIECE_BYTES]
        for start in range(0, len(body), _PIECE_BYTES)
    )


def _decompress_body(body: bytes) -> Iterator[bytes]:
    # Try gzip and zlib first, then fall back to raw deflate.
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        has_output = False
        try:
            for compressed in _iter_body_slices(body):
                while not decompressor.eof and (
                    chunk := decompressor.decompress(compressed, _PIECE_BYTES)
                ):
                    compressed, has_output = decompressor.unconsumed_tail, True
                    yield chunk
            return
        except zlib.error:
            if has_output:
                break
    raise WarcParseError("the compressed payload is damaged")


@dataclass(frozen=True)
class Response:
    status_line: str
    headers: Headers
    payload: bytes

    @classmethod
    def parse(cls, block: bytes) -> "Response":
        return cls(*_split_message(block, "HTTP"))

    @property
    def media_type(self) -> str:
        return self.headers.get("Content-Type", "").partition(";")[0].strip().lower()

    def entity(self) -> bytes:
        """Return the payload with its transfer encoding removed."""
        is_chunked = "chunked" in self.headers.get("Transfer-Encoding", "").lower()
        return _decode_chunked(self.payload) if is_chunked else self.payload

    def _content(self) -> Iterator[bytes]:
        encoding = self.headers.get("Content-Encoding", "").lower()
        if encoding in ("gzip", "x-gzip", "deflate"):
            return _decompress_body(self.entity())
        if encoding not in ("", "identity"):
            raise WarcParseError(f"the content encoding {encoding} is not supported")
        return _iter_body_slices(self.entity())

    def _charset(self, head: bytes) -> str:
        if head.startswith((codecs.BOM_UTF8, codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
            return "utf-8-sig" if head.startswith(codecs.BOM_UTF8) else "utf-16"
        for match in _CHARSET.finditer(
            f"{self.headers.get('Content-Type', '')} {head.decode('latin-1')}"
        ):
            try:
                name = codecs.lookup(match[1]).name
                # This fails for non-text codecs and those that cannot replace invalid bytes.
                b"text".decode(name, "replace")
            except (LookupError, UnicodeError):
                continue
            # Without a byte order mark (BOM), an incremental decoder needs an explicit byte order.
            needs_byte_order = name in ("utf-16", "utf-32") and not head.startswith(
                codecs.BOM_UTF32_BE
            )
            return f"{name}-le" if needs_byte_order else name
        return "utf-8"

    def text_pieces(self) -> Iterator[str]:
        """Yield decoded text chunks, using the charset from the BOM, headers or markup and defaulting to UTF-8."""
        content, head = self._content(), b""
        while len(head) < _DECLARATION_BYTES and (chunk := next(content, b"")):
            head += chunk
        charset = self._charset(head[:_DECLARATION_BYTES])
        decoder = codecs.getincrementaldecoder(charset)("replace")
        for chunk, next_chunk in pairwise(chain([head], content, [None])):
            try:
                text = decoder.decode(chunk, next_chunk is None)
            except UnicodeError as error:
                raise WarcParseError(f"the payload is not valid {charset}") from error
            # Some codecs emit unpaired surrogates, which cannot be stored in a table.
            yield text.encode(errors="replace").decode()
