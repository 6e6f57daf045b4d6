"""Memory-efficient buffering for derived text of any length."""

import zlib
from collections.abc import Iterable, Iterator

# Compress the buffer whenever it reaches this many characters.
_OPEN_CHARS = 1 << 20


class Spool:
    """An append-only text buffer that is read back as UTF-8 chunks.

    Everything except the tail is stored compressed. Only a compressed payload can expand to far more text than its
    record size, and that text compresses as well as the payload did.
    """

    def __init__(self, chunks: Iterable[str] = ()) -> None:
        self._closed: list[bytes] = []
        self._open: list[str] = []
        self._open_chars = 0
        for chunk in chunks:
            self.write(chunk)

    def write(self, text: str) -> None:
        self._open.append(text)
        self._open_chars += len(text)
        if self._open_chars >= _OPEN_CHARS:
            self._closed.append(zlib.compress("".join(self._open).encode(), 1))
            self._open, self._open_chars = [], 0

    def __bool__(self) -> bool:
        return bool(self._closed or self._open_chars)

    def __iter__(self) -> Iterator[bytes]:
        yield from map(zlib.decompress, self._closed)
        yield "".join(self._open).encode()


def iter_segments(
    chunks: Iterable[bytes], segment_bytes: int
) -> Iterator[tuple[bytes, bool]]:
    """Split a byte stream into ``(segment, is_last)`` pairs of up to ``segment_bytes``. Always yields at least one."""
    buffer, remaining = [], segment_bytes
    for chunk in chunks:
        while len(chunk) > remaining:
            segment = b"".join([*buffer, chunk[:remaining]])
            buffer = []
            yield segment, False
            chunk = chunk[remaining:]
            remaining = segment_bytes
        buffer.append(chunk)
        remaining -= len(chunk)
    segment, buffer = b"".join(buffer), []
    yield segment, True
