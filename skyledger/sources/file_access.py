"""Executor-side file and directory I/O. Images are streamed, never fully loaded into memory."""

import gzip
import hashlib
import os
import posixpath
import uuid
import zlib
from collections.abc import Callable, Iterator
from contextlib import suppress
from typing import BinaryIO, NamedTuple

from pyarrow import fs

from skyledger.functions.cards import (
    BLOCK_BYTES,
    CARD_BYTES,
    GZIP_MAGIC,
    KEYWORD_BYTES,
    encode_keyword,
)
from skyledger.sources.file_errors import (
    BAD_PATH,
    IO_ERROR,
    VANISHED,
    StorageError,
    Result,
    RetryPolicy,
    classify_error,
)

_CHUNK_BYTES = 1 << 18
_SIMPLE = encode_keyword("SIMPLE")
_END = encode_keyword("END")

# String columns require valid UTF-8, so invalid bytes in names map to private-use characters.
_SURROGATE_TO_PRIVATE_USE = {
    0xDC00 + byte: 0x10FF00 + byte for byte in range(0x80, 0x100)
}
_PRIVATE_USE_TO_SURROGATE = {
    private_use: surrogate
    for surrogate, private_use in _SURROGATE_TO_PRIVATE_USE.items()
}


class CopyResult(NamedTuple):
    """A copy's outcome, the target's current checksum, and the error reason if it `failed`."""

    outcome: str
    dst_md5: str | None
    problem: str | None = None


class ChecksumResult(NamedTuple):
    """A file's checksum, or the reason the read failed. Both are None if the file is missing."""

    md5sum: str | None = None
    problem: str | None = None


class DirectoryEntry(NamedTuple):
    name: str
    is_folder: bool
    info: fs.FileInfo | None = None


class Volume:
    """File access under `root`, a path mounted on every executor or a URI supported by Arrow.

    `info` and `open` are not retried. All other I/O methods use `RetryPolicy` and document how
    they handle persistent storage errors.
    """

    def __init__(self, root: str):
        self._files, self._root = file_system_of(root)
        self._attempt = RetryPolicy().attempt

    def locate(self, path: str) -> str:
        return self._root + path

    def info(self, path: str) -> fs.FileInfo:
        return self._files.get_file_info(self.locate(path))

    def open(self, path: str) -> BinaryIO:
        return self._files.open_input_file(self.locate(path))

    def look_up(self, path: str) -> fs.FileInfo | None:
        """Return file metadata, or None if missing. Raises `StorageError` if the lookup fails."""
        try:
            info = is_within_root(path) and self._attempt(lambda: self.info(path))
        except StorageError as error:
            if error.reason in (VANISHED, BAD_PATH):
                return None
            raise
        return info if info and info.is_file else None

    def size_at(self, path: str) -> int | None:
        """Return the file size in bytes, or None if the file is missing or the lookup fails."""
        with suppress(StorageError):
            return (info := self.look_up(path)) and info.size
        return None

    def holds(self, path: str) -> bool:
        return self.size_at(path) is not None

    def read(self, path: str, reader: Callable[[BinaryIO], Result]) -> Result:
        """Open the file and return the result of `reader`. Raises `StorageError` on I/O failure."""

        def read_once() -> Result:
            with self.open(path) as stream:
                return reader(stream)

        return self._attempt(read_once)

    def content_at(self, path: str) -> ChecksumResult:
        try:
            return ChecksumResult(self.look_up(path) and self.read(path, checksum))
        except StorageError as error:
            return (
                ChecksumResult()
                if error.reason == VANISHED
                else ChecksumResult(problem=error.reason)
            )

    def entries(self, folder: str) -> Iterator[DirectoryEntry]:
        """Yield a folder's files and subfolders. `info` is None where the lookup is deferred.

        Directory symlinks are not followed. A missing folder yields nothing, and an unreadable
        one raises `StorageError`.
        """
        is_local = isinstance(self._files, fs.LocalFileSystem)
        try:
            yield from (
                self._local_entries(folder)
                if is_local
                else self._remote_entries(folder)
            )
        except OSError as error:
            raise StorageError(classify_error(error)) from error
        except StorageError as storage_error:
            if storage_error.reason != VANISHED:
                raise

    def copy(
        self,
        source: str,
        target: str,
        md5sum: str | None = None,
        overwrite_md5: str | None = None,
    ) -> CopyResult:
        """Idempotently copy `source` to `target`, verify the checksum and return the outcome.

        An existing target is `present` if it has the expected checksum, and otherwise `occupied`
        unless it matches `overwrite_md5`. The expected checksum is `md5sum`, defaulting to that
        of the source. An unreadable target is never overwritten.
        """
        target_md5, reason = self.content_at(target)
        if target_md5 is not None and target_md5 == (
            md5sum or self.content_at(source).md5sum
        ):
            return CopyResult("present", target_md5)
        if target_md5 is not None and target_md5 != overwrite_md5:
            return CopyResult("occupied", target_md5)
        if not is_within_root(target):
            reason = BAD_PATH
        if not reason and self.holds(source):
            try:
                if written_md5 := self._attempt(
                    lambda: self._put(source, target, md5sum)
                ):
                    target_md5, reason = self.content_at(target)
                    if target_md5 == written_md5:
                        return CopyResult("copied", target_md5)
            except StorageError as error:
                reason = error.reason
        source_result = self.content_at(source)
        if source_result == ChecksumResult():
            return CopyResult("source_missing", target_md5)
        if source_result.md5sum and md5sum not in (None, source_result.md5sum):
            return CopyResult("source_changed", target_md5)
        return CopyResult(
            "failed", target_md5, source_result.problem or reason or IO_ERROR
        )

    def _put(self, source: str, target: str, md5sum: str | None) -> str | None:
        """Copy to a hidden temporary file, then rename it once it is complete and verified."""
        folder = self.locate(posixpath.dirname(target))
        # Even a no-op create or delete locks the parent directory.
        if self._files.get_file_info(folder).type != fs.FileType.Directory:
            self._files.create_dir(folder)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
        is_committed = False
        try:
            with self.open(source) as src, self._files.open_output_stream(
                temp_path, None
            ) as dst:
                written_md5 = checksum(src, copy_to=dst)
            if md5sum not in (None, written_md5):
                return None
            self._files.move(temp_path, self.locate(target))
            is_committed = True
            return written_md5
        finally:
            if not is_committed:
                with suppress(OSError):
                    self._files.delete_file(temp_path)

    def _remote_entries(self, folder: str) -> Iterator[DirectoryEntry]:
        selector = fs.FileSelector(self.locate(folder))
        for info in self._attempt(lambda: self._files.get_file_info(selector)):
            yield DirectoryEntry(info.base_name, not info.is_file, info)

    def _local_entries(self, folder: str) -> Iterator[DirectoryEntry]:
        local_path = self.locate(folder.translate(_PRIVATE_USE_TO_SURROGATE)) + "/"
        with self._attempt(lambda: os.scandir(local_path)) as entries:
            for entry in entries:
                name = entry.name.translate(_SURROGATE_TO_PRIVATE_USE)
                if entry.is_dir(follow_symlinks=False):
                    yield DirectoryEntry(name, True)
                elif is_valid_name(folder + name):
                    yield DirectoryEntry(name, False)
                elif entry.is_file():
                    with suppress(FileNotFoundError):
                        stats = {
                            "size": entry.stat().st_size,
                            "mtime_ns": entry.stat().st_mtime_ns,
                        }
                        yield DirectoryEntry(
                            name, False, fs.FileInfo(name, fs.FileType.File, **stats)
                        )


def is_uri(root: str) -> bool:
    return "://" in root or root.startswith("file:")


def file_system_of(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI or mounted path to a file system and the path within it."""
    filesystem, path = (
        fs.FileSystem.from_uri(location) if is_uri(location) else (None, location)
    )
    return filesystem or fs.LocalFileSystem(), path.rstrip("/")


def is_within_root(path: str) -> bool:
    """Guard against path traversal before a write, since paths come from hand-edited rows."""
    return path.startswith("/") and {"", ".", ".."}.isdisjoint(path.split("/")[1:])


def is_valid_name(path: str) -> bool:
    """Return whether a listed path is valid UTF-8 on disk. Jobs only open files with such paths."""
    return path.isascii() or path == path.translate(_PRIVATE_USE_TO_SURROGATE)


def checksum(stream: BinaryIO, copy_to: BinaryIO | None = None) -> str:
    """Return the hex MD5 digest of the whole stream, optionally copying its bytes to `copy_to`."""
    digest = hashlib.md5(usedforsecurity=False)
    stream.seek(0)
    while chunk := stream.read(_CHUNK_BYTES):
        digest.update(chunk)
        if copy_to is not None:
            copy_to.write(chunk)
    return digest.hexdigest()


def read_header(stream: BinaryIO) -> bytes | None:
    """Read the header like `extract_header`, decompressing if needed; None for corrupt gzip."""
    is_gzipped = stream.read(len(GZIP_MAGIC)) == GZIP_MAGIC
    stream.seek(0)
    if not is_gzipped:
        return _read_header_cards(stream)
    try:
        with gzip.GzipFile(fileobj=stream, mode="rb") as decompressed:
            header = _read_header_cards(decompressed)
            # Read to the end, since corruption may only be detected by the trailing checksum.
            while decompressed.read(_CHUNK_BYTES):
                pass
    except (gzip.BadGzipFile, EOFError, zlib.error):
        return None
    return header


def _read_header_cards(stream: BinaryIO) -> bytes:
    block = stream.read(BLOCK_BYTES)
    first_field, offset = block[:KEYWORD_BYTES], 0
    while block and first_field == _SIMPLE:
        for start in range(0, len(block) - CARD_BYTES + 1, CARD_BYTES):
            if block.startswith(_END, start):
                stream.seek(0)
                return stream.read(offset + start)
        offset += len(block)
        block = stream.read(BLOCK_BYTES)
    return first_field
