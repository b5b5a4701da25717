"""Serialise and parse WARC 1.1 records (ISO 28500), uncompressed or as gzip members."""

import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing
from gzip import GzipFile
from io import SEEK_CUR, BufferedReader
from typing import BinaryIO

# Gzip header with the "sl" extra field, where crawlers store the compressed and uncompressed sizes.
_GZIP_HEADER_FORMAT = "<4s6s6sII"
_GZIP_HEADER_BYTES = struct.calcsize(_GZIP_HEADER_FORMAT)
_GZIP_FEXTRA_PREFIX = b"\x1f\x8b\x08\x04"
_GZIP_MTIME_XFL_OS = b"\0\0\0\0\0\xff"
_GZIP_SIZE_FIELD_PREFIX = b"\x0c\0sl\x08\0"
_BLANK_LINE = b"\r\n\r\n"
_HEADER_READ_BYTES = 512
_LINE_BREAK_ESCAPES = str.maketrans({"\r": "%0D", "\n": "%0A"})

# A record's headers, keyed by lower-case name, and a function that reads its block on demand.
LazyRecord = tuple[dict[str, str], Callable[[], bytes]]


def serialise_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise a record, omitting null headers and percent-encoding line breaks in headers."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    lines = [line.translate(_LINE_BREAK_ESCAPES) for line in lines]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([head.encode(), _BLANK_LINE, block, _BLANK_LINE])


def build_gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member with its size in the header, so readers can skip it."""
    body = zlib.compress(record, level, -zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    size = _GZIP_HEADER_BYTES + len(body) + len(trailer)
    header = (
        _GZIP_FEXTRA_PREFIX,
        _GZIP_MTIME_XFL_OS,
        _GZIP_SIZE_FIELD_PREFIX,
        size,
        len(record),
    )
    return b"".join([struct.pack(_GZIP_HEADER_FORMAT, *header), body, trailer])


def scan_records(stream: BufferedReader) -> Iterator[LazyRecord]:
    """Yield an archive's records lazily. A block is readable only until the iterator advances.

    Unread blocks are skipped, which still requires decompressing them if the gzip headers lack
    member sizes. A corrupt archive raises ``ValueError`` or a decompression error.
    """
    if stream.peek(1)[:1] != _GZIP_FEXTRA_PREFIX[:1]:
        yield from _scan_uncompressed(stream)
        return
    while header := stream.read(_GZIP_HEADER_BYTES):
        magic, _, field_prefix, size, _ = struct.unpack(
            _GZIP_HEADER_FORMAT, header.ljust(_GZIP_HEADER_BYTES)
        )
        start = stream.seek(-len(header), SEEK_CUR)
        if (magic, field_prefix) != (_GZIP_FEXTRA_PREFIX, _GZIP_SIZE_FIELD_PREFIX):
            with closing(GzipFile(fileobj=stream)) as decompressed:
                yield from _scan_uncompressed(decompressed)
            return
        yield _open_gzip_member(stream, start + size)
        _skip_to_offset(stream, start + size)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into head and body, dropping the blank line between them."""
    head, separator, body = block.partition(_BLANK_LINE)
    if not separator or b"\n\n" in head:
        head, _, body = block.partition(b"\n\n")
    return head, body


def join_http(head: bytes, body: bytes) -> bytes:
    """Join an HTTP head and body; the inverse of ``split_http``."""
    return head + _BLANK_LINE + body


def _scan_uncompressed(stream: BinaryIO) -> Iterator[LazyRecord]:
    while line := stream.readline():
        if line.isspace():
            continue
        lines = [line]
        while (line := stream.readline()).rstrip(b"\r\n"):
            lines.append(line)
        headers, length = _parse_headers(b"".join(lines))
        end = stream.tell() + length
        yield headers, lambda length=length: stream.read(length)
        _skip_to_offset(stream, end)


def _open_gzip_member(stream: BinaryIO, end: int) -> LazyRecord:
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    decompressed = b""
    while _BLANK_LINE not in decompressed:
        if not (chunk := stream.read(min(_HEADER_READ_BYTES, end - stream.tell()))):
            raise ValueError("A record's headers do not end")
        decompressed += decompressor.decompress(chunk)
    head, _, block_prefix = decompressed.partition(_BLANK_LINE)
    headers, length = _parse_headers(head)

    def read_block() -> bytes:
        remainder = decompressor.decompress(stream.read(end - stream.tell()))
        if not decompressor.eof:
            raise ValueError("A record's gzip member does not end where it should")
        return (block_prefix + remainder)[:length]

    return headers, read_block


def _skip_to_offset(stream: BinaryIO, offset: int) -> None:
    if stream.tell() < offset:
        stream.seek(offset - 1)
        if not stream.read(1):
            raise ValueError("The archive ends inside a record")


def _parse_headers(head: bytes) -> tuple[dict[str, str], int]:
    text = head.decode(errors="replace").replace("\r\n", "\n")
    version, *lines = (
        text.replace("\n ", " ").replace("\n\t", " ").rstrip("\n").split("\n")
    )
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    length = headers.get("content-length", "")
    if not (version.startswith("WARC/") and length.isascii() and length.isdigit()):
        raise ValueError(f"Not the start of a WARC record: {head[:60]!r}")
    return headers, int(length)
