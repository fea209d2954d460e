"""Multi-member gzip files with random access to each member by offset and length."""

import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import Any, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

from mailgauge.session import register_module_by_value

register_module_by_value(__name__)

# Roll over to a new file at either limit. Member metadata is buffered in memory until then.
MAX_FILE_BYTES = 1 << 30
MAX_FILE_MEMBERS = 50_000

_COMPRESSION_LEVEL = 3
_BUFFER_BYTES = 1 << 20


class Extent(NamedTuple):
    """The file and byte range of a gzip member."""

    filename: str
    offset: int
    length: int


EXTENT_COLUMNS = "filename STRING, offset LONG, length LONG"


class MemberFolder:
    """A folder of multi-member gzip files on any filesystem that Arrow can access from a task."""

    def __init__(self, uri: str):
        self._filesystem, self._path = FileSystem.from_uri(quote(uri, safe=":/@"))

    def write(
        self, members: Iterable[tuple[bytes, dict[str, Any]]], suffix: str
    ) -> Iterator[list[dict[str, Any]]]:
        """Write (content, metadata) pairs, yielding the metadata and extents per completed file.

        Each file is written to a hidden temporary path and then renamed to its content hash, so
        one task attempt cannot change the output that another has reported.
        """
        members = iter(members)
        for first_member in members:
            self._filesystem.create_dir(self._path)
            temp_path = f"{self._path}/.{uuid.uuid4().hex}.open"
            digest, entries, size = hashlib.sha256(), [], 0
            with self._filesystem.open_output_stream(
                temp_path, None, _BUFFER_BYTES
            ) as stream:
                for content, metadata in chain([first_member], members):
                    compressed = gzip.compress(content, _COMPRESSION_LEVEL, mtime=0)
                    stream.write(compressed)
                    digest.update(compressed)
                    entries.append(
                        {**metadata, "offset": size, "length": len(compressed)}
                    )
                    size += len(compressed)
                    if size >= MAX_FILE_BYTES or len(entries) >= MAX_FILE_MEMBERS:
                        break
            filename = digest.hexdigest()[:32] + suffix
            self._filesystem.move(temp_path, f"{self._path}/{filename}")
            yield [{**entry, "filename": filename} for entry in entries]

    def read(self, extents: Iterable[Extent]) -> Iterator[bytes]:
        """Yield each member's decompressed content, using one range read per member.

        The file handle is reused for consecutive members of the same file.
        """
        file: pa.NativeFile | None = None
        current_filename = None
        try:
            for filename, offset, length in extents:
                if filename != current_filename:
                    if file:
                        file.close()
                    file = self._filesystem.open_input_file(f"{self._path}/{filename}")
                    current_filename = filename
                yield gzip.decompress(file.read_at(length, offset))
        finally:
            if file:
                file.close()
