"""Serialize and parse WARC records (ISO 28500), uncompressed or as skippable gzip members."""

import gzip
import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

from skyledger.functions.cards import GZIP_MAGIC

Fields = dict[str, str]

# A gzip header whose only extra field, `sl`, holds the member's compressed and uncompressed sizes.
_SIZED_HEADER = "<4s6s6sII"
_SIZED_HEADER_BYTES = 24
_WITH_EXTRA = b"\x1f\x8b\x08\x04"
_NO_TIME = b"\0\0\0\0\0\xff"
_LENGTHS_FIELD = b"\x0c\0sl\x08\0"

_HEADER_CHUNK_BYTES = 512
_COMPRESSED_CHUNK_BYTES = 1 << 14
_MAX_LINE_BYTES = 1 << 24

# Percent-encode control characters, since a line break in a value would start a new field.
_ESCAPES = {code: f"%{code:02X}" for code in [*range(32), 127]}


def serialize_record(fields: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize a record, adding Content-Length. With `compress`, return it as one gzip member."""
    lines = [f"{name}: {value}".translate(_ESCAPES) for name, value in fields.items()]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    record = b"".join([header.encode(), block, b"\r\n\r\n"])
    if not compress:
        return record
    body = zlib.compress(record, level=1, wbits=-zlib.MAX_WBITS)
    body += struct.pack("<II", zlib.crc32(record), len(record))
    lengths = (_SIZED_HEADER_BYTES + len(body), len(record))
    return (
        struct.pack(_SIZED_HEADER, _WITH_EXTRA, _NO_TIME, _LENGTHS_FIELD, *lengths)
        + body
    )


def scan_records(stream: BinaryIO) -> Iterator[tuple[Fields, Callable[[], bytes]]]:
    """Yield each record's header fields, keyed by lowercase name, and a lazy content block reader.

    The reader is only valid until the iterator advances. Unread blocks are skipped, and are not
    decompressed if their gzip member declares its length; otherwise decompression is needed to find
    the end of the member. Corrupt input raises an error.
    """
    while header := stream.read(_SIZED_HEADER_BYTES):
        offset = stream.seek(-len(header), io.SEEK_CUR)
        flags, _, extra, length, _ = struct.unpack(
            _SIZED_HEADER, header.ljust(_SIZED_HEADER_BYTES)
        )
        if (flags, extra) != (_WITH_EXTRA, _LENGTHS_FIELD) or length <= len(header):
            yield from _scan_uncompressed(
                gzip.open(stream) if header.startswith(GZIP_MAGIC) else stream
            )
            return
        member = io.BufferedReader(_GzipMember(stream, length), _HEADER_CHUNK_BYTES)
        fields = _read_fields(member)
        if fields is None:
            raise ValueError("a gzip member holds no record")
        yield fields, lambda: _require_complete_block(member.read(), fields)
        stream.seek(offset + length - 1)
        if not stream.read(1):
            raise EOFError("the file ends inside a record")


def _scan_uncompressed(
    stream: BinaryIO,
) -> Iterator[tuple[Fields, Callable[[], bytes]]]:
    while fields := _read_fields(stream):
        length = int(fields["content-length"])
        end = stream.tell() + length
        yield fields, lambda: _require_complete_block(stream.read(length), fields)
        stream.seek(end)
        if not stream.readline(2).endswith(b"\n"):
            raise EOFError("a record does not end where its length says")


def _read_fields(stream: BinaryIO) -> Fields | None:
    lines = iter(lambda: stream.readline(_MAX_LINE_BYTES), b"")
    version = next((line for line in lines if line.strip()), None)
    if version is None:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError(f"no record starts with {version[:20]!r}")
    fields, name = {}, ""
    for line in lines:
        if not line.strip():
            break
        text = line.strip().decode(errors="replace")
        if line.startswith((b" ", b"\t")) and name:
            fields[name] += f" {text}"
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            value = value.lstrip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record has no length")
    return fields


def _require_complete_block(data: bytes, fields: Fields) -> bytes:
    length = int(fields["content-length"])
    if len(data) < length:
        raise EOFError("the file ends inside a record")
    return data[:length]


class _GzipMember(io.RawIOBase):
    """A readable stream that lazily decompresses a single gzip member."""

    def __init__(self, stream: BinaryIO, length: int):
        self._stream, self._left = stream, length
        self._unpacker = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._unpacker.eof:
            compressed = self._unpacker.unconsumed_tail or self._more(
                _COMPRESSED_CHUNK_BYTES
            )
            if data := self._unpacker.decompress(compressed, len(buffer)):
                buffer[: len(data)] = data
                return len(data)
            if not compressed:
                raise EOFError("the file ends inside a record")
        return 0

    def readall(self) -> bytes:
        data = self._unpacker.decompress(
            self._unpacker.unconsumed_tail + self._more(self._left)
        )
        if not self._unpacker.eof:
            raise EOFError("a gzip member ends before its checksum")
        return data

    def _more(self, n_bytes: int) -> bytes:
        data = self._stream.read(min(n_bytes, self._left))
        self._left -= len(data)
        return data
