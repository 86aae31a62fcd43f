"""Executor-side file access for any file system supported by Arrow."""

import gzip
import io
import os
import posixpath
import re
import stat
import uuid
from collections.abc import Iterator
from contextlib import suppress
from typing import BinaryIO, NamedTuple

from pyarrow import fs

# File name suffix for each compression codec.
COMPRESSION_SUFFIXES = {"none": "", "gzip": ".gz"}
_GZIP_LEVEL = 6
_OBJECT_STORES = ("s3", "gcs", "abfs")
_BUFFER_BYTES = 1 << 20


class FileEntry(NamedTuple):
    """A directory entry with optional metadata. Timestamps are in microseconds.

    ``changed_at`` (ctime) is only available on local file systems. It changes even when a file is
    restored with its original modification time.
    """

    file_path: str
    is_folder: bool
    n_bytes: int | None = None
    modified_at: int | None = None
    changed_at: int | None = None


class Folder:
    """A directory, identified by URI, that supports atomic file writes."""

    def __init__(self, uri: str) -> None:
        self._system, root = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
        self._root = root.rstrip("/")
        self._last_made = None

    def entries(self, subfolder: str) -> Iterator[FileEntry]:
        """List the direct children of a subfolder, including hidden ones.

        Local listings are streamed and have no metadata. Other file systems return the whole
        listing at once.
        """
        if self._system.type_name == "local":
            with os.scandir(f"{self._root}/{subfolder}") as dir_entries:
                for entry in dir_entries:
                    yield FileEntry(
                        posixpath.join(subfolder, entry.name), entry.is_dir()
                    )
        else:
            for info in self._system.get_file_info(
                fs.FileSelector(f"{self._root}/{subfolder}")
            ):
                yield _to_file_entry(posixpath.join(subfolder, info.base_name), info)

    def has(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return (
            self._system.get_file_info(f"{self._root}/{path}").type
            != fs.FileType.NotFound
        )

    def details(self, path: str) -> FileEntry | None:
        """Return a file's metadata without opening it, or None if there is no such file."""
        if self._system.type_name != "local":
            info = self._system.get_file_info(f"{self._root}/{path}")
            return _to_file_entry(path, info) if info.is_file else None
        with suppress(FileNotFoundError):
            if stat.S_ISREG((file_stat := os.stat(f"{self._root}/{path}")).st_mode):
                timestamps = (
                    file_stat.st_mtime_ns // 1000,
                    file_stat.st_ctime_ns // 1000,
                )
                return FileEntry(path, False, file_stat.st_size, *timestamps)
        return None

    def open(self, path: str) -> BinaryIO:
        """Open a file for random-access reads."""
        stream = self._system.open_input_file(f"{self._root}/{path}")
        return io.BufferedReader(stream, _BUFFER_BYTES)

    def read(self, path: str) -> bytes:
        with self._system.open_input_stream(
            f"{self._root}/{path}", compression=None
        ) as stream:
            return stream.read()

    def write(self, path: str, content: bytes) -> None:
        """Atomically create or overwrite a file. Task retries are idempotent."""
        target = self._with_parents(path)
        if self._system.type_name in _OBJECT_STORES:
            self._put(target, content)
            return
        temp_path = f"{posixpath.dirname(target)}/.{uuid.uuid4().hex}.part"
        self._put(temp_path, content)
        self._system.move(temp_path, target)

    def create(self, path: str) -> BinaryIO:
        """Open an output stream. Not atomic, so use a path that is not read until complete."""
        return self._system.open_output_stream(
            self._with_parents(path), compression=None
        )

    def make_way(self, path: str) -> None:
        """Create the parent directories of a move destination, and fail if it is a directory."""
        if self._system.type_name in _OBJECT_STORES:
            return
        if (
            self._system.get_file_info(self._with_parents(path)).type
            == fs.FileType.Directory
        ):
            raise IsADirectoryError(path)

    def move(self, path: str, target: "Folder", new_path: str) -> None:
        """Rename a file within one file system, overwriting any file at the destination."""
        self._system.move(f"{self._root}/{path}", target._with_parents(new_path))

    def remove(self) -> None:
        """Delete this directory on a best-effort basis, as tasks may still be writing to it."""
        with suppress(OSError):
            self._system.delete_dir(self._root)

    def _with_parents(self, path: str) -> str:
        target = f"{self._root}/{path}"
        parent = posixpath.dirname(target)
        if parent != self._last_made and self._system.type_name not in _OBJECT_STORES:
            self._system.create_dir(parent)
            self._last_made = parent
        return target

    def _put(self, path: str, content: bytes) -> None:
        with self._system.open_output_stream(path, compression=None) as stream:
            stream.write(content)


def compressed(content: bytes, compression: str) -> bytes:
    """Apply the compression codec. The timestamp is omitted so task retries are deterministic."""
    return (
        gzip.compress(content, _GZIP_LEVEL, mtime=0)
        if compression == "gzip"
        else content
    )


def _to_file_entry(path: str, info: fs.FileInfo) -> FileEntry:
    modified_at = info.mtime_ns and info.mtime_ns // 1000
    return FileEntry(path, info.type == fs.FileType.Directory, info.size, modified_at)
