"""Executor-side file system access. Paths are bytes because names may not be valid UTF-8."""

import os
from collections.abc import Iterator
from stat import S_ISDIR, S_ISREG
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs

from mailgauge.session import register_module_by_value

register_module_by_value(__name__)

LOCAL_SCHEME = "file:"


class Entry(NamedTuple):
    """Metadata for a file or folder."""

    path: bytes
    is_folder: bool
    length: int | None
    modified_ms: int


class MountedStore:
    """A file system mounted on all executors. Folders of any size are listed lazily."""

    def at(self, path: bytes) -> Iterator[Entry]:
        """Yield the file or folder at a path, if it exists, following symlinks."""
        if os.path.exists(path):
            status = os.stat(path)
            if (is_folder := S_ISDIR(status.st_mode)) or S_ISREG(status.st_mode):
                yield Entry(
                    path, is_folder, status.st_size, status.st_mtime_ns // 1_000_000
                )

    def inside(self, folder: bytes) -> Iterator[Entry]:
        """Yield the immediate children of a folder."""
        with os.scandir(folder) as children:
            for child in children:
                yield from self.at(child.path)

    def read(self, path: bytes) -> bytes:
        """Read the full contents of a file."""
        with open(path, "rb", buffering=0) as file:
            return file.read()


class ArrowStore:
    """The ``MountedStore`` interface for a PyArrow file system, opened by scheme and authority."""

    def __init__(self, name: str):
        self._filesystem, root = fs.FileSystem.from_uri(f"{name}/")
        self._root = root.rstrip("/")

    def at(self, path: bytes) -> Iterator[Entry]:
        yield from self._entries([self._root + path.decode()])

    def inside(self, folder: bytes) -> Iterator[Entry]:
        yield from self._entries(fs.FileSelector(self._root + folder.decode()))

    def read(self, path: bytes) -> bytes:
        with self._filesystem.open_input_file(self._root + path.decode()) as file:
            return file.read()

    def _entries(self, paths: list[str] | fs.FileSelector) -> Iterator[Entry]:
        for info in self._filesystem.get_file_info(paths):
            if info.type in (fs.FileType.File, fs.FileType.Directory):
                path = info.path.removeprefix(self._root).encode()
                yield Entry(
                    path, not info.is_file, info.size, (info.mtime_ns or 0) // 1_000_000
                )


Store = MountedStore | ArrowStore


def open_store(name: str) -> Store:
    """Open a store by name, such as ``file:`` or ``hdfs://host:8020``."""
    return MountedStore() if name == LOCAL_SCHEME else ArrowStore(name)


def can_open(name: str) -> bool:
    """Check if this process has the libraries and permissions to access a store without Spark."""
    try:
        return any(open_store(name).at(b"/"))
    except (OSError, pa.ArrowException):
        return False
